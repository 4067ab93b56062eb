"""Persistence of fitted models between runs, as a table with one row per group."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from farelens.operators.merge import upsert_by_key, merge_into
from farelens.operators.models import Formula, Models
from farelens.sources.stored_table import StoredTable


def save_models(models: Models, path: str) -> None:
    """Upsert the models with their feature names and row counts, leaving other groups unchanged."""
    formula_columns = {
        "response": F.lit(models.formula.response),
        "feature_names": F.lit(list(models.formula.features)).cast("array<string>"),
    }
    table = StoredTable(models.table.sparkSession, path)
    merge_into(
        table, models.table.withColumns(formula_columns), upsert_by_key(models.by)
    )


def load_models(
    spark: SparkSession, path: str, formula: Formula, by: Sequence[str]
) -> Models:
    """Load stored models, raising ``ValueError`` if any was fitted with a different formula."""
    table = StoredTable(spark, path).read()
    features = F.lit(list(formula.features))
    is_mismatch = (F.col("response") != formula.response) | (
        F.col("feature_names") != features
    )
    if not table.filter(is_mismatch).isEmpty():
        raise ValueError(f"The models at {path} weren't all fitted as {formula}")
    return Models(table.drop("response", "feature_names"), formula, by)


def load_or_fit_models(
    spark: SparkSession,
    path: str,
    formula: Formula,
    by: Sequence[str],
    fit: Callable[[], Models],
) -> Models:
    """Load the models at ``path``, fitting and saving them first if none exist."""
    if not StoredTable(spark, path).exists():
        save_models(fit(), path)
    return load_models(spark, path, formula, by)
