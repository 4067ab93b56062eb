"""Source, sink and trigger configuration for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from farelens.session import session_setting
from farelens.sources.stored_table import StoredTable
from farelens.sources.tables import get_table_schema
from farelens.sources.workspace import temporary_tables

BatchHandler = Callable[[DataFrame, int], None]

# These aggregations keep a few state rows per day or vintage, and rows are partially aggregated
# before the shuffle. More state partitions would only add files to commit in every batch.
STATE_PARTITIONS = 4


@dataclass(frozen=True)
class StreamRunner:
    """Configuration and I/O helpers for a single streaming job.

    Attributes:
        spark: The Spark session.
        landing_dir: Input root. Parquet files arrive in ``<landing_dir>/<table>/``.
        output_dir: Root for the job's tables and checkpoint. Restarting with the same folder
            resumes the job. Keep them together: batch IDs are meaningless without the checkpoint.
        files_per_batch: Maximum number of files read from each table per micro-batch.
        interval: Processing-time trigger interval, such as ``"5 minutes"``. If unset, the job
            processes all available files and then stops.
    """

    spark: SparkSession
    landing_dir: str
    output_dir: str
    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, table: str) -> DataFrame:
        """Read a table's landing folder as a stream, with its declared schema."""
        return (
            self._reader()
            .schema(get_table_schema(table))
            .parquet(f"{self.landing_dir}/{table}")
        )

    def read_text(self, folder: str) -> DataFrame:
        """Read the text files in a landing folder as a stream of lines."""
        return self._reader().text(f"{self.landing_dir}/{folder}")

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.output_dir}/{name}"

    def table(self, name: str, partition_by: Sequence[str] = ()) -> StoredTable:
        """Return the named output table."""
        return StoredTable(self.spark, self.path(name), partition_by)

    def to_folder(self, stream: DataFrame, name: str) -> StreamingQuery:
        """Append the stream to a Parquet folder using Spark's exactly-once file sink."""
        return self._writer(stream).start(self.path(name), format="parquet")

    def for_each_batch(
        self, stream: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Call ``handler`` on each micro-batch. The last batch may be replayed after a restart."""

        def handle_with_cleanup(batch: DataFrame, batch_id: int) -> None:
            with temporary_tables(self.spark):
                handler(batch, batch_id)

        return self._writer(stream).foreachBatch(handle_with_cleanup).start()

    def for_each_update(
        self, aggregate: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Call ``handler`` on the rows of a streaming aggregation updated by each micro-batch."""
        with session_setting(
            self.spark, "spark.sql.shuffle.partitions", STATE_PARTITIONS
        ):
            return (
                self._writer(aggregate)
                .outputMode("update")
                .foreachBatch(handler)
                .start()
            )

    def _reader(self) -> DataStreamReader:
        # By default Spark skips files that are a week older than the newest one it has seen.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if self.files_per_batch:
            return reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = stream.writeStream.option(
            "checkpointLocation", self.path("checkpoint")
        )
        if self.interval:
            return writer.trigger(processingTime=self.interval)
        return writer.trigger(availableNow=True)
