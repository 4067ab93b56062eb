"""The two prediction jobs. Each reads delivered CSV files, writes reports and returns predictions.

Each trip's id is carried through on its row, so predictions can't be paired with the wrong ids. The
vintage is kept because ids are reused across vintages.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from farelens.operators.describe import describe
from farelens.plans.fleets import PAYMENT_FORMULA, TIP_FORMULA, format_coefficients
from farelens.plans.payment_models import (
    fit_payment_models,
    read_labelled_trips,
    predict_payment_types,
)
from farelens.plans.tip_models import fit_tip_models, predict_tips
from farelens.plans.vintages import GREEN_TRAINING, YELLOW_TRAINING
from farelens.session import run_concurrently
from farelens.sources.stored_table import store_reports
from farelens.sources.tables import CsvDelivery
from farelens.sources.workspace import materialize_to_parquet

TIP_PREDICTION_REQUIRED_COLUMNS = {
    **{
        source.table: (*TIP_FORMULA.columns, "payment_type")
        for source in YELLOW_TRAINING
    },
    "yellow_scoring": ("id", *TIP_FORMULA.features),
}
PAYMENT_PREDICTION_REQUIRED_COLUMNS = {
    **{
        source.table: (*PAYMENT_FORMULA.features, "payment_type")
        for source in GREEN_TRAINING
    },
    "green_scoring": ("id", *PAYMENT_FORMULA.features),
}


def yellow_tip_predictions(delivery: CsvDelivery, report_dir: str) -> DataFrame:
    """Fit one tip model per yellow vintage and predict the tip for each scoring trip."""
    spark = delivery.spark
    write_reports = partial(store_reports, spark, report_dir)

    def load_table(table: str) -> tuple[str, DataFrame]:
        return table, materialize_to_parquet(delivery.read_vintages(table), table)

    tables = dict(
        run_concurrently(
            spark,
            [partial(load_table, table) for table in TIP_PREDICTION_REQUIRED_COLUMNS],
        )
    )

    def fit_and_predict() -> DataFrame:
        models = fit_tip_models(tables.get).computed()
        write_reports({"coefficients": lambda: format_coefficients(models)})
        return predict_tips(tables["yellow_scoring"], models)

    summary_reports = {
        f"{table}_description": partial(describe, df, ["vintage"], columnar=True)
        for table, df in tables.items()
    }
    predictions, _ = run_concurrently(
        spark, [fit_and_predict, partial(write_reports, summary_reports)]
    )
    return predictions


def green_payment_predictions(delivery: CsvDelivery, report_dir: str) -> DataFrame:
    """Fit one payment model per green vintage and predict each scoring trip's payment type."""
    tasks = [
        lambda: fit_payment_models(read_labelled_trips(delivery.read_vintages)),
        partial(delivery.read_vintages, "green_scoring"),
    ]
    models, scoring_trips = run_concurrently(delivery.spark, tasks)
    store_reports(
        delivery.spark, report_dir, {"coefficients": models.coefficient_table}
    )
    return predict_payment_types(scoring_trips, models)
