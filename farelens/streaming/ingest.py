"""Streaming ingestion of raw trip files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelens.operators.lookup import Lookup
from farelens.operators.merge import upsert_by_key, merge_into
from farelens.operators.reshape import union_by_name
from farelens.plans.raw_files import LINES, TRIP_PARTITIONS, RawTrips, add_file_metadata
from farelens.session import run_concurrently
from farelens.sources.raw_lines import add_line_location
from farelens.streaming.runner import BatchHandler, StreamRunner


def start_csv_ingest(runner: StreamRunner) -> StreamingQuery:
    """Ingest files that arrive as rows of ``csv_lines``, quarantining malformed lines.

    A file's lines may span multiple batches and arrive out of order. The ``headers`` table stores
    each file's header, and ``waiting`` buffers the lines whose header hasn't arrived yet.
    """
    load_batch = _make_batch_handler(runner)
    headers = runner.table("headers")
    pending = runner.table("waiting")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # The buffer is overwritten last, so a replayed batch sees the same pending lines.
        if pending.has_batch(batch_id):
            return
        merge_into(headers, batch.filter("line_no = 1"), upsert_by_key(["file_name"]))
        lines = union_by_name([batch, pending.read()]) if pending.exists() else batch
        batch_headers = headers.read().join(
            lines.select("file_name").distinct(), "file_name", "left_semi"
        )
        header_lookup = Lookup(
            batch_headers.withColumn("is_headed", F.lit(True)), ["file_name"]
        )
        flagged_lines = header_lookup.attach(
            lines.filter("line_no != 1"), ["is_headed"]
        )
        load_batch(
            union_by_name([header_lookup.table, flagged_lines.filter("is_headed")]),
            batch_id,
        )
        pending.replace(
            flagged_lines.filter("is_headed IS NULL").drop("is_headed"), batch_id
        )

    return runner.for_each_batch(runner.read(LINES), process_batch)


def start_raw_file_ingest(runner: StreamRunner) -> StreamingQuery:
    """Ingest the text files that arrive in ``raw_files``, quarantining malformed lines."""
    load_batch = _make_batch_handler(runner)
    lines = add_line_location(runner.read_text("raw_files"))
    return runner.for_each_batch(
        lines, lambda batch, batch_id: load_batch(add_file_metadata(batch), batch_id)
    )


def _make_batch_handler(runner: StreamRunner) -> BatchHandler:
    """Build a handler that appends records to ``trips`` and malformed lines to ``quarantine``.

    The handler is idempotent: each table tracks its committed batches, so a batch replayed after
    a restart is written only to the tables that missed it.
    """
    trips = runner.table("trips", TRIP_PARTITIONS)
    quarantine = runner.table("quarantine")

    def load_batch(lines: DataFrame, batch_id: int) -> None:
        raw_trips = RawTrips(lines)
        appends = [
            partial(table.append, df, batch_id)
            for table, df in [
                (trips, raw_trips.records()),
                (quarantine, raw_trips.malformed()),
            ]
            if not table.has_batch(batch_id)
        ]
        run_concurrently(runner.spark, appends)

    return load_batch


def ingest_report(runner: StreamRunner) -> DataFrame:
    """Count the ingested files and records per fleet, vintage and file role."""
    keys = ["fleet", "vintage", "file_role"]
    is_complete = "passenger_count IS NOT NULL AND trip_distance IS NOT NULL"
    trips = runner.table("trips").read()
    return trips.groupBy(*keys).agg(
        F.count_distinct("file_name").alias("n_files"),
        F.count("*").alias("n_records"),
        F.count_if(F.expr(is_complete)).alias("n_complete"),
        F.sum("trip_distance").alias("total_distance"),
    )
