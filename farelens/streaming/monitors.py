"""Running counts and summary statistics for incoming trips.

None of these jobs uses a watermark. Records can arrive weeks late and a few have timestamps
decades in the future, so a watermark would drop valid trips. Counts by pickup time are kept in
the output table rather than the state store: each batch increments the affected rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelens.functions.clock import (
    truncate_to_day,
    truncate_to_hour,
    truncate_to_month,
)
from farelens.operators.describe import describe_values
from farelens.operators.merge import sum_by_key, upsert_by_key, merge_into
from farelens.operators.models import Models
from farelens.operators.reshape import melt
from farelens.plans import payment_classifier
from farelens.plans.fleets import CASH, MEASURES, union_fleet_trips, prepare_study_trips
from farelens.plans.for_hire import RIDES, company, is_shared
from farelens.session import run_concurrently
from farelens.sources.model_store import load_or_fit_models
from farelens.sources.tables import TableReader
from farelens.streaming.runner import StreamRunner

LATE_AFTER_HOURS = 24


def start_for_hire_mix(runner: StreamRunner) -> StreamingQuery:
    """Maintain hourly ride counts per company, updating past hours for late-arriving rides.

    Rides with a null pickup time are written to ``undated_rides``.
    """
    hourly_table = runner.table("hourly_mix", ["pickup_month"])
    undated_table = runner.table("undated_rides")
    add_counts = sum_by_key(
        ["pickup_month", "pickup_hour", "company"], ["n", "n_shared", "n_late"]
    )
    pickup = F.col("pickup_datetime")
    is_late = F.expr(
        f"received_at > pickup_datetime + INTERVAL {LATE_AFTER_HOURS} HOURS"
    )

    def update_counts(rides: DataFrame, batch_id: int) -> None:
        increments = rides.filter(pickup.isNotNull()).select(
            truncate_to_month(pickup).alias("pickup_month"),
            truncate_to_hour(pickup).alias("pickup_hour"),
            company(),
            F.lit(1).alias("n"),
            is_shared().cast("int").alias("n_shared"),
            is_late.cast("int").alias("n_late"),
        )
        writes = [
            (
                hourly_table,
                partial(merge_into, hourly_table, increments, add_counts, batch_id),
            ),
            (
                undated_table,
                partial(undated_table.append, rides.filter(pickup.isNull()), batch_id),
            ),
        ]
        run_concurrently(
            runner.spark, [write for t, write in writes if not t.has_batch(batch_id)]
        )

    return runner.for_each_batch(runner.read(RIDES), update_counts)


def hourly_mix(runner: StreamRunner) -> DataFrame:
    """Return the total, shared and late ride counts per pickup hour and company."""
    return runner.table("hourly_mix").read().drop("pickup_month")


def start_fleet_description(runner: StreamRunner) -> StreamingQuery:
    """Maintain summary statistics for both fleets' measures per ingestion date."""
    keys = ["fleet", "received_day", "column_name"]
    trips = union_fleet_trips(runner.read).withColumn(
        "received_day", truncate_to_day(F.col("received_at"))
    )
    stats = describe_values(melt(trips, ["fleet", "received_day"], MEASURES), keys)
    daily_table = runner.table("daily_description")
    return runner.for_each_update(
        stats,
        lambda updates, batch_id: merge_into(
            daily_table, updates, upsert_by_key(keys), batch_id
        ),
    )


def daily_description(runner: StreamRunner) -> DataFrame:
    """Return the counts, mean, stddev, min and max per fleet, ingestion date and measure."""
    return runner.table("daily_description").read()


def start_payment_monitor(
    runner: StreamRunner, training: TableReader
) -> StreamingQuery:
    """Track the payment classifier's daily accuracy on incoming test trips.

    The classifier is fitted on the ``training`` tables on the first run and persisted, so a
    restarted job reuses the same model.
    """

    def fit() -> Models:
        trips = prepare_study_trips(union_fleet_trips(training)).filter("is_training")
        return payment_classifier.PaymentClassifier(trips).models

    formula = payment_classifier.FORMULA
    models = load_or_fit_models(
        runner.spark, runner.path("models"), formula, ["fleet"], fit
    )
    test_trips = prepare_study_trips(union_fleet_trips(runner.read)).filter(
        "NOT is_training"
    )
    outcomes = (
        payment_classifier.predict_payment(test_trips, models)
        .filter("prediction IS NOT NULL")
        .select(
            "fleet",
            truncate_to_day(F.col("pickup_datetime")).alias("pickup_day"),
            F.lit(1).alias("n"),
            (F.col("prediction") == CASH).cast("int").alias("n_predicted_cash"),
            (F.col("prediction") == F.col("payment_type"))
            .cast("int")
            .alias("n_correct"),
        )
    )
    daily_table = runner.table("daily_outcomes")
    add_counts = sum_by_key(
        ["fleet", "pickup_day"], ["n", "n_predicted_cash", "n_correct"]
    )

    def update_counts(batch: DataFrame, batch_id: int) -> None:
        if not daily_table.has_batch(batch_id):
            merge_into(daily_table, batch, add_counts, batch_id)

    return runner.for_each_batch(outcomes, update_counts)


def daily_accuracy(runner: StreamRunner) -> DataFrame:
    """Return the classifier's counts and accuracy per fleet and pickup day."""
    return (
        runner.table("daily_outcomes")
        .read()
        .withColumn("accuracy", F.expr("n_correct / n"))
    )
