"""Tests that streaming jobs match batch results after a mid-batch failure and restart."""

import os
from dataclasses import replace
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farelens.plans import payment_models
from farelens.plans.raw_files_sql import CSV_TRIP_LOAD
from farelens.plans.vintages import YELLOW_TRAINING
from farelens.sources.tables import make_table_reader
from farelens.streaming import ingest, models, monitors
from farelens.streaming import results_sql as sql
from farelens.streaming.runner import StreamRunner
from tests.awkward_data import to_line_rows, raw_files
from tests.support import (
    assert_matches_sql,
    assert_rows,
    compute_log_loss,
    fit_reference_logistic,
    stop_at_write,
    write_rows,
)

FLEET_TABLES = ("yellow_trips", "green_trips")
MONTH_SECONDS = 30 * 86400


@pytest.fixture
def runner(spark, tmp_path):
    return StreamRunner(
        spark, f"{tmp_path}/landing", f"{tmp_path}/output", files_per_batch=1
    )


def land(runner, source_dir, tables, part_index, num_parts=2):
    """Write one part of each table to the landing dir, backdating later parts to mimic a backfill."""
    for table in tables:
        arrow_table = pq.read_table(f"{source_dir}/{table}.parquet")
        if table == "csv_lines":
            # Index from 1 so that the first file, which has the malformed lines, arrives second.
            split_keys = (
                arrow_table["file_name"]
                .dictionary_encode()
                .combine_chunks()
                .indices.to_numpy()
                + 1
            )
        else:
            split_keys = np.arange(arrow_table.num_rows)
        path = Path(runner.landing_dir, table, f"{part_index}.parquet")
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(arrow_table.filter(split_keys % num_parts == part_index), path)
        os.utime(path, (0, path.stat().st_mtime - part_index * MONTH_SECONDS))


def run_with_restart(start_query, runner, source_dir, tables, failing_table, published):
    """Process the first half of the input, fail while writing the second, then restart."""
    land(runner, source_dir, tables, 0)
    start_query(runner).awaitTermination()
    land(runner, source_dir, tables, 1)
    with stop_at_write(failing_table, published):
        start_query(runner).awaitTermination()
    start_query(runner).awaitTermination()


def make_read_once_reader(spark, source_dir):
    """Return a table reader that fails the test if a restarted stream rereads the training data."""
    seen = set()

    def read(table):
        assert table not in seen
        seen.add(table)
        return make_table_reader(spark, source_dir)(table)

    return read


def test_raw_files_are_loaded_exactly_once(runner, awkward_dir):
    start_query = ingest.start_csv_ingest
    run_with_restart(
        start_query, runner, awkward_dir, ["csv_lines"], "quarantine", published=False
    )
    assert_matches_sql(runner.table("trips").read(), CSV_TRIP_LOAD, awkward_dir)
    assert_matches_sql(ingest.ingest_report(runner), sql.INGEST_REPORT, awkward_dir)
    assert runner.table("quarantine").read().count() == 6
    pending_df = runner.table("waiting").read().select("file_name", "line_no")
    assert_rows(
        pending_df, [("green_2017_score_6.csv", 2), ("green_2017_score_6.csv", 3)]
    )


@pytest.mark.parametrize("published", [False, True])
def test_csv_ingest_handles_file_split_across_out_of_order_batches(runner, published):
    file_name = "green_2019_score_1.csv"
    lines = to_line_rows(
        {file_name: ["id,trip_distance", *(f"{n},1.5" for n in range(3000))]}
    )

    def ingest_chunk(offset):
        path = Path(runner.landing_dir, "csv_lines", f"{offset}.parquet")
        write_rows(path, "csv_lines", lines[offset : offset + 1001])
        ingest.start_csv_ingest(runner).awaitTermination()

    ingest_chunk(1001)
    with stop_at_write("waiting", published):
        ingest_chunk(0)
    ingest_chunk(2002)
    assert_rows(runner.table("trips").read().select("id"), [(n,) for n in range(3000)])
    assert (
        runner.table("quarantine").read().isEmpty()
        and runner.table("waiting").read().isEmpty()
    )


def test_text_files_are_ingested_from_landing_dir(runner):
    landing_dir = Path(runner.landing_dir, "raw_files")
    landing_dir.mkdir(parents=True)
    for file_name, lines in raw_files().items():
        (landing_dir / file_name).write_text("\n".join(lines))
    ingest.start_raw_file_ingest(replace(runner, files_per_batch=3)).awaitTermination()
    assert runner.table("quarantine").read().count() == 6
    assert_rows(
        ingest.ingest_report(runner),
        [
            ("green", 2015, "train", 1, 2, 1, 1.0),
            ("yellow", 2009, "score", 1, 4, 3, 5.5),
            ("yellow", 2009, "train", 1, 17, 14, 74.5),
            ("yellow", 2018, "score", 1, 3, 0, None),
        ],
    )


@pytest.mark.parametrize("published", [False, True])
def test_hourly_mix_counts_each_ride_once_including_late_data(
    runner, awkward_dir, published
):
    start_query = monitors.start_for_hire_mix
    run_with_restart(
        start_query, runner, awkward_dir, ["for_hire_rides"], "hourly_mix", published
    )
    assert_matches_sql(monitors.hourly_mix(runner), sql.HOURLY_MIX, awkward_dir)
    null_pickup_count = pq.read_table(f"{awkward_dir}/for_hire_rides.parquet")[
        "pickup_datetime"
    ].null_count
    assert runner.table("undated_rides").read().count() == null_pickup_count > 0


def test_daily_statistics_match_batch_result(spark, runner, awkward_dir):
    start_query = monitors.start_fleet_description
    run_with_restart(
        start_query,
        runner,
        awkward_dir,
        FLEET_TABLES,
        "daily_description",
        published=True,
    )
    assert_matches_sql(
        monitors.daily_description(runner), sql.DAILY_DESCRIPTION, awkward_dir
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_payment_monitor_reuses_stored_model_after_restart(spark, runner, awkward_dir):
    start_query = partial(
        monitors.start_payment_monitor,
        training=make_read_once_reader(spark, awkward_dir),
    )
    run_with_restart(
        start_query, runner, awkward_dir, FLEET_TABLES, "daily_outcomes", published=True
    )
    assert_matches_sql(monitors.daily_accuracy(runner), sql.DAILY_ACCURACY, awkward_dir)


def test_tip_scoring_writes_each_row_exactly_once(
    spark, runner, awkward_dir, as_if_large
):
    training_reader = make_read_once_reader(spark, awkward_dir)
    for part_index in (0, 1):
        land(runner, awkward_dir, ["yellow_scoring"], part_index)
        models.start_tip_scoring(runner, training_reader).awaitTermination()
    # Simulate a crash after writing the second batch but before committing it to the checkpoint.
    for file_name in ("1", ".1.crc"):
        Path(runner.path("checkpoint"), "commits", file_name).unlink()
    restarted_query = models.start_tip_scoring(runner, training_reader)
    restarted_query.awaitTermination()
    assert restarted_query.recentProgress[0].batchId == 1
    assert_matches_sql(models.scored_tips(runner), sql.SCORED_TIPS, awkward_dir)


def test_refreshed_tip_models_match_batch_fit(runner, awkward_dir):
    start_query = models.start_tip_model_refresh
    tables = [source.table for source in YELLOW_TRAINING]
    run_with_restart(
        start_query, runner, awkward_dir, tables, "tip_models", published=False
    )
    assert_matches_sql(
        models.current_tip_models(runner), sql.CURRENT_TIP_MODELS, awkward_dir
    )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_online_payment_models_approximate_batch_fit(spark, runner, request, folder):
    folder = request.getfixturevalue(folder)
    start_query = models.start_payment_learning
    run_with_restart(
        start_query, runner, folder, ["green_train"], "payment_models", published=False
    )

    trips_df = payment_models.read_labelled_trips(make_table_reader(spark, folder))
    batch_models = {
        row.vintage: row
        for row in payment_models.fit_payment_models(trips_df).table.collect()
    }
    online_models = models.current_payment_models(runner).collect()
    assert {row.vintage for row in online_models} == set(batch_models)
    for vintage, n, n_cash, *coefficients in online_models:
        assert (n, n_cash) == (batch_models[vintage].n, batch_models[vintage].n_true)
        assert np.isfinite(coefficients).all()
        if batch_models[vintage].converged:
            trips_pdf = (
                trips_df.where(F.col("vintage") == vintage).toArrow().to_pandas()
            )
            log_odds = (
                np.c_[np.ones(n), trips_pdf.trip_distance, trips_pdf.passenger_count]
                @ coefficients
            )
            loss = np.logaddexp(
                0, np.where(trips_pdf.is_cash, -log_odds, log_odds)
            ).mean()
            assert loss - batch_models[vintage].deviance / (2 * n) < 1e-4


def test_online_models_stay_accurate_within_single_distance_bin(runner):
    rng = np.random.default_rng(1)
    datasets = {}
    rows = []
    scenarios = [(0.01, 0.03, 0), (0.01, 0.03, 20), (50.1, 0.03, 0), (50.1, 0.03, 4)]
    for vintage, (min_distance, width, slope) in enumerate(scenarios):
        scaled_distances, passenger_counts = rng.random(4000), rng.integers(1, 3, 4000)
        is_cash = rng.logistic(size=4000) < slope * (scaled_distances - 0.5)
        datasets[vintage] = (
            np.c_[
                np.ones(4000), min_distance + width * scaled_distances, passenger_counts
            ],
            is_cash,
        )
        rows += [
            {
                "vintage": vintage,
                "trip_distance": x,
                "passenger_count": n,
                "payment_type": 1 + y,
            }
            for x, n, y in zip(
                min_distance + width * scaled_distances,
                passenger_counts,
                is_cash,
                strict=True,
            )
        ]
    for part_index in (0, 1):
        path = Path(runner.landing_dir, "green_train", f"{part_index}.parquet")
        write_rows(path, "green_train", rows[part_index::2])
    models.start_payment_learning(runner).awaitTermination()

    assert runner.table("histogram").read().count() < 600
    for vintage, n, n_cash, *coefficients in models.current_payment_models(
        runner
    ).collect():
        design_matrix, is_cash = datasets[vintage]
        reference_loss = compute_log_loss(
            design_matrix, is_cash, fit_reference_logistic(design_matrix, is_cash)
        )
        assert (n, n_cash) == (4000, is_cash.sum())
        assert (
            compute_log_loss(design_matrix, is_cash, coefficients) - reference_loss
        ) / n < 0.002
