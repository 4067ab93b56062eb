"""Models with additional zone and time features, each using an 80/20 train/test split."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.values import clamp, signed_log_bin, nan_to_null
from farelens.operators.cleaning import drop_missing, filter_by_values
from farelens.operators.level_effects import LevelEffects
from farelens.operators.reshape import union_with_label
from farelens.plans.fleets import CARD, CASH, FLEETS, STUDY_COLUMNS, is_training
from farelens.plans.for_hire import RIDES, is_shared
from farelens.session import run_concurrently
from farelens.sources.tables import read_table

TRAINING_SHARE = 0.8
# Higher bills are treated as meter errors and capped at this value when modelling tips.
PLAUSIBLE_BILL = 120.0


def _zone_and_time_features() -> dict[str, Column]:
    return {
        "pickup_zone": F.col("pickup_zone_id"),
        "hour": F.hour("pickup_datetime"),
        "quarter": F.quarter("pickup_datetime"),
    }


def _train_test_split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_training_row = is_training(TRAINING_SHARE)
    return rows.filter(is_training_row), rows.filter(~is_training_row)


def predict_held_out_tips(trips: DataFrame) -> DataFrame:
    """Fit a tip model on one fleet's card trips and predict tips for the test set.

    Riders tip a percentage of the bill, so the model predicts the tip rate from the fare, pickup
    zone and time. Clamping both the bill and the tip rate limits the influence of outliers without
    dropping those trips.
    """
    trips = filter_by_values(drop_missing(trips, STUDY_COLUMNS), "payment_type", [CARD])
    extras = sum(
        F.zeroifnull(nan_to_null(name)) for name in ("extra_amount", "tolls_amount")
    )
    bill = clamp(F.col("fare_amount") + extras, -PLAUSIBLE_BILL, PLAUSIBLE_BILL)
    train_df, test_df = _train_test_split(
        trips.withColumn("bill", F.when(F.abs(bill) < 1, 1.0).otherwise(bill))
    )

    features = {
        "bill": signed_log_bin(F.col("fare_amount"), 2),
        **_zone_and_time_features(),
    }
    tip_rate = clamp(F.col("tip_amount") / F.col("bill"), -1.0, 1.0)
    score = LevelEffects(features, prior_rows=8).fit_mean(train_df, tip_rate)
    return score(test_df, "share").selectExpr(
        "record_id", "tip_amount", "share * bill AS predicted_tip"
    )


def predict_held_out_payments(trips: DataFrame) -> DataFrame:
    """Fit a cash vs. card classifier for one fleet and score the test set."""
    train_df, test_df = _train_test_split(
        filter_by_values(trips, "payment_type", [CARD, CASH])
    )
    distance = nan_to_null("trip_distance")
    # Coarse distance bins provide a fallback estimate for fine bins with few trips.
    features = {
        "wide_distance": signed_log_bin(distance, 1),
        "distance": signed_log_bin(distance, 3),
        "party": F.col("passenger_count") > 2,
        **_zone_and_time_features(),
    }
    is_cash = F.col("payment_type") == CASH
    score = LevelEffects(features, prior_rows=10).fit_probability(train_df, is_cash)
    return score(test_df, "cash_probability").select(
        "record_id", "payment_type", "cash_probability"
    )


def predict_held_out_sharing(rides: DataFrame) -> DataFrame:
    """Fit a shared-ride classifier on for-hire rides and score the test set."""
    train_df, test_df = _train_test_split(rides.withColumn("is_shared", is_shared()))
    features = {
        "licence": F.upper(F.trim("hvfhs_license_num")),
        "base": F.xxhash64(F.upper(F.trim("dispatching_base_num"))),
        **_zone_and_time_features(),
    }
    score = LevelEffects(features, prior_rows=20).fit_probability(
        train_df, F.col("is_shared")
    )
    return score(test_df, "shared_probability").select(
        "record_id", "is_shared", "shared_probability"
    )


def _for_each_fleet(
    spark: SparkSession, data_dir: str, predict: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    tasks = [
        partial(predict, read_table(spark, data_dir, f"{fleet}_trips"))
        for fleet in FLEETS
    ]
    return union_with_label(
        dict(zip(FLEETS, run_concurrently(spark, tasks), strict=True)), "fleet"
    )


def tip_nonlinear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tips for held-out card trips from the bill, pickup zone and time."""
    return _for_each_fleet(spark, data_dir, predict_held_out_tips)


def payment_rich_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict cash vs. card, excluding the total amount to avoid target leakage through the tip."""
    return _for_each_fleet(spark, data_dir, predict_held_out_payments)


def shared_ride_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the shared-ride probability of held-out rides from company, pickup zone and time."""
    return predict_held_out_sharing(read_table(spark, data_dir, RIDES))
