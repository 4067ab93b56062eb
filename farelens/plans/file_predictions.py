"""Compute both fleets' predictions from raw files and publish them as CSV to a fixed path.

The caller configures each vintage's paths and column aliases, so a new vintage needs no code change.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.csv_text import parse_field, parse_integer
from farelens.operators.linear import fit_linear
from farelens.operators.reshape import union_by_name
from farelens.plans.fleets import (
    CARD,
    CASH,
    TIP_FORMULA,
    format_coefficients,
    with_cash_label,
)
from farelens.plans.payment_models import fit_payment_models, predict_payment_types
from farelens.plans.raw_files import NUMBER_TYPES, incomplete_files
from farelens.plans.tip_models import predict_tips
from farelens.plans.vintages import SCORE, TRAIN
from farelens.session import run_concurrently
from farelens.sources import raw_lines
from farelens.sources.csv_files import InputError
from farelens.sources.published import publish
from farelens.sources.stored_table import store_reports
from farelens.sources.workspace import materialize_to_parquet

# The path alone isn't unique: a file may be used in both roles or by several vintages.
_FILE_KEYS = ("fleet", "vintage", "file_role", "file_path")


@dataclass(frozen=True)
class Vintage:
    """One year's input paths, column aliases and payment codes.

    Attributes:
        year: The vintage. Its model scores only its own trips.
        train: Files or directories of training trips. If empty, predictions are null.
        score: Files or directories of trips to score.
        spellings: The case-insensitive header name of each column that differs from its canonical
            name: ``id``, ``passenger_count``, ``trip_distance``, ``payment_type`` or ``tip_amount``.
        card_code: The payment type of a card trip: a number, or a string that must match exactly.
        cash_code: The payment type of a cash trip, matched in the same way.
    """

    year: int
    train: Sequence[str] = ()
    score: Sequence[str] = ()
    spellings: Mapping[str, str] = field(default_factory=dict)
    card_code: int | str = CARD
    cash_code: int | str = CASH


def publish_tip_predictions(
    spark: SparkSession,
    vintages: Sequence[Vintage],
    output_dir: str,
    column: str = "tip_amount",
) -> DataFrame:
    """Fit each yellow vintage's tip model to its card trips and predict all its scoring trips.

    Overwrites ``<output_dir>/predictions`` with CSV files of ``vintage``, ``ID`` and ``column``,
    and returns the rows read back from them. Writes ``coefficients``, ``quarantine`` (malformed
    lines) and ``incomplete_files`` under ``<output_dir>/reports``.
    """

    def fit_predict(
        training: DataFrame, scoring: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        card_trips = training.filter(F.col("payment_type") == CARD)
        models = fit_linear(card_trips, TIP_FORMULA, ["vintage"]).computed()
        return predict_tips(scoring, models), format_coefficients(models)

    return _publish_predictions(
        spark, "yellow", vintages, fit_predict, output_dir, column
    )


def publish_payment_predictions(
    spark: SparkSession,
    vintages: Sequence[Vintage],
    output_dir: str,
    column: str = "payment_type",
) -> DataFrame:
    """Fit each green vintage's payment model and predict card (1) or cash (2) for its trips.

    The output layout matches that of ``publish_tip_predictions``.
    """

    def fit_predict(
        training: DataFrame, scoring: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        models = fit_payment_models(with_cash_label(training))
        return predict_payment_types(scoring, models), models.coefficient_table()

    return _publish_predictions(
        spark, "green", vintages, fit_predict, output_dir, column
    )


def _publish_predictions(
    spark: SparkSession,
    fleet: str,
    vintages: Sequence[Vintage],
    fit_predict: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]],
    output_dir: str,
    column: str,
) -> DataFrame:
    if not vintages or len({vintage.year for vintage in vintages}) < len(vintages):
        raise InputError("Describe at least one vintage, and each year only once.")
    lines_with_location = union_by_name(
        raw_lines.read_lines_with_location(spark, paths).withColumns(
            {
                "fleet": F.lit(fleet),
                "vintage": F.lit(vintage.year),
                "file_role": F.lit(role),
            }
        )
        for vintage in vintages
        for role, paths in ((TRAIN, vintage.train), (SCORE, vintage.score))
    )
    lines = raw_lines.number_lines(lines_with_location, _FILE_KEYS)

    aliases = {
        name: _column_aliases(vintages, name)
        for name in (*NUMBER_TYPES, "payment_type")
    }
    values = [
        parse_field(F.col(name), data_type).alias(name)
        for name, data_type in NUMBER_TYPES.items()
    ]
    values.append(_by_vintage(vintages, _payment_code).alias("payment_type"))
    lineage_columns = [*_FILE_KEYS, "file_name", "line_no"]
    classified = raw_lines.classify_lines(lines, aliases, _FILE_KEYS)
    parsed = materialize_to_parquet(
        raw_lines.select_parsed_values(classified, lineage_columns, values), "trips"
    )

    trips = raw_lines.records(parsed)
    role = F.col("file_role")
    predictions, coefficients = fit_predict(
        trips.filter(role == TRAIN), trips.filter(role == SCORE)
    )
    reports = {
        "coefficients": lambda: coefficients,
        "quarantine": partial(raw_lines.malformed, parsed, lineage_columns),
        "incomplete_files": partial(incomplete_files, lines, aliases),
    }
    writes = [
        partial(
            publish,
            predictions.toDF("vintage", "ID", column),
            f"{output_dir}/predictions",
        ),
        partial(store_reports, spark, f"{output_dir}/reports", reports),
    ]
    return run_concurrently(spark, writes)[0]


def _by_vintage(
    vintages: Sequence[Vintage], get_value: Callable[[Vintage], Column | str]
) -> Column:
    return F.coalesce(
        *[F.when(F.col("vintage") == v.year, get_value(v)) for v in vintages]
    )


def _column_aliases(vintages: Sequence[Vintage], name: str) -> list[Column | str]:
    return [
        _by_vintage(vintages, lambda v: v.spellings.get(name, name).strip().lower()),
        name,
    ]


def _payment_code(vintage: Vintage) -> Column:
    def matches_code(code: int | str) -> Column:
        raw_value = F.col("payment_type")
        return (
            raw_value if isinstance(code, str) else parse_integer(raw_value)
        ) == code

    return F.when(matches_code(vintage.card_code), CARD).when(
        matches_code(vintage.cash_code), CASH
    )
