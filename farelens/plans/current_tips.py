"""Deduplicate redelivered trips to keep one current tip prediction per vintage and id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.values import signed_log_bin, nan_to_null
from farelens.operators.merge import keep_max_by_key, merge_into
from farelens.operators.models import Models
from farelens.operators.reshape import union_by_name
from farelens.plans.tip_models import fit_tip_models
from farelens.sources.stored_table import StoredTable
from farelens.sources.tables import make_table_reader

KEYS = ("vintage", "id")
# Deduplication keeps each key's greatest row, comparing these columns in order.
PRECEDENCE = ("pickup_datetime", "trip_distance", "passenger_count")

# A batch rewrites only the id-range partitions it touches. The first range holds about a million
# ids and each subsequent one 9% more, so even random ids produce only a few hundred partitions.
_ID_UNIT = 10_000_000
_RANGES_PER_DOUBLING = 8

_deduplicate_by_precedence = keep_max_by_key(KEYS, PRECEDENCE)


def _score_candidates(trips: DataFrame, models: Models) -> DataFrame:
    trips_with_id = trips.filter("id IS NOT NULL").withColumn(
        "trip_distance", nan_to_null("trip_distance")
    )
    return models.score(trips_with_id.select(*KEYS, *PRECEDENCE), "tip_amount")


class CurrentTips:
    """A stored table of current predictions, partitioned by vintage and id range.

    Each key keeps the maximum of all rows received for it, so upserts are order-independent and
    idempotent: a batch can safely be replayed after an interruption.
    """

    def __init__(self, spark: SparkSession, path: str, models: Models) -> None:
        self.predictions = StoredTable(
            spark, f"{path}/predictions", ["vintage", "id_range"]
        )
        self.without_id = StoredTable(spark, f"{path}/without_id", ["batch"])
        self._models = models

    def upsert(self, trips: DataFrame, batch_id: str) -> None:
        """Score and upsert a batch of trips, quarantining those with a null id."""
        trips_without_id = trips.filter("id IS NULL").withColumn(
            "batch", F.lit(batch_id)
        )
        self.without_id.replace_partitions(trips_without_id)
        id_range = signed_log_bin(F.col("id") / _ID_UNIT, _RANGES_PER_DOUBLING)
        candidates = _score_candidates(trips, self._models).withColumn(
            "id_range", id_range
        )
        merge_into(self.predictions, candidates, _deduplicate_by_precedence)

    def read(self) -> DataFrame:
        """Return each key's latest pickup time and its predicted tip."""
        return self.predictions.read().select(*KEYS, "pickup_datetime", "tip_amount")


def current_tip_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each scoring row to its key's current prediction, so duplicates get the same value."""
    reader = make_table_reader(spark, data_dir)
    trips = reader("yellow_scoring")
    current = _deduplicate_by_precedence(
        _score_candidates(trips, fit_tip_models(reader))
    ).select(*KEYS, "tip_amount")
    keys = trips.select(*KEYS)
    has_id = F.col("id").isNotNull()
    return union_by_name(
        [keys.filter(has_id).join(current, list(KEYS), "left"), keys.filter(~has_id)]
    )
