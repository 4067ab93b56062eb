"""Tests for the output and rerun behavior of jobs that persist tables."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from farelens.operators.sampling import split
from farelens.plans import (
    cleaning,
    for_hire,
    payment_models,
    raw_files,
    tip_models,
    vintages,
)
from farelens.plans.current_tips import CurrentTips
from farelens.plans.current_tips_sql import DEDUPLICATED_PREDICTIONS
from farelens.plans.fleets import TIP_FORMULA
from farelens.plans.tip_models_sql import TIP_PREDICTIONS
from farelens.sources.model_store import load_models
from farelens.sources.stored_table import StoredTable
from farelens.sources.tables import get_table_schema, make_table_reader
from tests.awkward_data import trips
from tests.support import (
    NAN,
    assert_matches_sql,
    assert_rows,
    frame,
    collect_rows,
    stop_at_write,
    write_tables,
)


def read_stored_table(spark, path):
    return StoredTable(spark, str(path)).read()


def test_clean_trips_are_partitioned_by_fleet(spark, awkward_dir, tmp_path):
    cleaning.clean_trips(spark, awkward_dir, str(tmp_path))
    assert {path.name for path in tmp_path.glob("*/fleet=*")} == {
        "fleet=green",
        "fleet=yellow",
    }


def test_reload_vintage_overwrites_only_target_partition(spark, awkward_dir, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/vintages")
    before_df = vintages.harmonize_vintages(spark, awkward_dir, table.path)
    original_dirs = set(table.folders())
    corrected_dir = write_tables(
        tmp_path / "corrected",
        green_train=trips(3, 1, vintage=2020) + trips(3, 2, vintage=2015),
    )
    after_df = vintages.reload_vintage(spark, corrected_dir, table.path, "green", 2020)

    is_reloaded = (F.col("fleet") == "green") & (F.col("vintage") == 2020)
    assert after_df.filter(is_reloaded).count() == 3
    assert (
        after_df.filter(~is_reloaded).count() == before_df.filter(~is_reloaded).count()
    )
    assert len(original_dirs - set(table.folders())) == 1


def test_malformed_lines_and_incomplete_files_are_reported(
    spark, awkward_dir, tmp_path
):
    raw_files.csv_trip_load(spark, awkward_dir, f"{tmp_path}/load")
    raw_files.csv_tip_predictions(spark, awkward_dir, f"{tmp_path}/tips")
    reasons = ["wrong_field_count"] * 2 + ["bad_quoting"] * 3 + ["wrong_field_count"]
    expected_yellow = [
        ("yellow_2009_train_1.csv", line_no, reason)
        for line_no, reason in enumerate(reasons, 22)
    ]
    expected_green = [("green_2017_score_6.csv", 2, "file_without_header")]

    assert_rows(
        read_stored_table(spark, tmp_path / "load/quarantine").drop("line_text"),
        expected_yellow + expected_green,
    )
    assert_rows(
        read_stored_table(spark, tmp_path / "tips/quarantine").drop("line_text"),
        expected_yellow,
    )
    assert_rows(
        read_stored_table(spark, tmp_path / "tips/incomplete_files"),
        [
            ("yellow_2011_train_4.csv", "payment_type,tip_amount"),
            ("yellow_2018_score_3.csv", "passenger_count,trip_distance"),
        ],
    )


def test_prediction_export_overwrites_previous_output(spark, awkward_dir, tmp_path):
    tip_models.export_tip_predictions(spark, awkward_dir, str(tmp_path))
    rerun_df = tip_models.export_tip_predictions(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(rerun_df, TIP_PREDICTIONS, awkward_dir)
    csv_df = spark.read.csv(str(tmp_path), rerun_df.schema, header=True)
    assert_matches_sql(csv_df, TIP_PREDICTIONS, awkward_dir)


def test_csv_repartition_overwrites_previous_output(spark, awkward_dir, tmp_path):
    first_run_rows = collect_rows(
        for_hire.for_hire_csv_repartition(spark, awkward_dir, str(tmp_path), files=5)
    )
    assert_rows(
        for_hire.for_hire_csv_repartition(spark, awkward_dir, str(tmp_path), 3),
        first_run_rows,
    )
    assert len(list(tmp_path.rglob("*.csv"))) == 3


def test_sampled_for_hire_mix_writes_summary_statistics(spark, data_dir, tmp_path):
    mix_rows = for_hire.sampled_for_hire_mix(spark, data_dir, str(tmp_path)).collect()
    counts = {
        r.column_name: r.n
        for r in read_stored_table(spark, tmp_path / "sample_description").collect()
    }
    assert len(counts) == 9 and 2 * counts["record_id"] == sum(
        row.n_sample for row in mix_rows
    )


def test_refitting_a_vintage_replaces_only_its_stored_model(
    spark, awkward_dir, tmp_path
):
    path = f"{tmp_path}/models"
    payment_models.train_stored_models(make_table_reader(spark, awkward_dir), path)
    models_before = {
        row.vintage: row for row in read_stored_table(spark, path).collect()
    }
    updated_dir = write_tables(
        tmp_path / "newer",
        green_train=trips(90, 1, vintage=2017) + trips(90, 2, vintage=2015),
    )
    payment_models.train_stored_models(
        make_table_reader(spark, updated_dir), path, vintage=2017
    )
    models_after = {
        row.vintage: row for row in read_stored_table(spark, path).collect()
    }

    old_model = models_before.pop(2017)
    new_model = models_after.pop(2017)
    assert (
        old_model.coefficients is None
        and new_model.coefficients
        and new_model.n > old_model.n
    )
    assert new_model.feature_names == ["trip_distance", "passenger_count"]
    assert models_after == models_before
    with pytest.raises(ValueError, match="tip_amount ~"):
        load_models(spark, path, TIP_FORMULA, ["vintage"])


@pytest.fixture
def current(spark, awkward_dir, tmp_path):
    models = tip_models.fit_tip_models(make_table_reader(spark, awkward_dir))
    return CurrentTips(spark, str(tmp_path), models)


def test_upserts_are_resumable_idempotent_and_order_independent(
    spark, awkward_dir, current
):
    scoring_df = make_table_reader(spark, awkward_dir)("yellow_scoring")
    batches = split(scoring_df, dict.fromkeys("abc", 1), seed=0, key="pickup_datetime")
    current.upsert(batches["c"], "c")
    with stop_at_write("predictions"):
        current.upsert(batches["a"], "a")
    for batch_id in "abc":
        current.upsert(batches[batch_id], batch_id)
    assert_matches_sql(current.read(), DEDUPLICATED_PREDICTIONS, awkward_dir)
    assert (
        current.without_id.read().count() == scoring_df.filter("id IS NULL").count() > 0
    )


def test_upsert_rewrites_only_affected_partitions(spark, current):
    def upsert_ids(*ids):
        rows = [(key, 2009, None, 1, 2.0, None) for key in ids]
        current.upsert(
            frame(spark, get_table_schema("yellow_scoring"), rows), str(len(ids))
        )
        return set(current.predictions.folders())

    dirs_before = upsert_ids(-(2**63), 1, 10**9, 2**63 - 1)
    dirs_after = upsert_ids(10**9, 10**9 + 1)
    assert len(dirs_before) == 4 and len(dirs_before & dirs_after) == 3
    assert current.read().count() == 5


def test_deduplication_ranks_null_and_nan_lowest(spark, current):
    noon = datetime(2009, 5, 1, 12)
    input_rows = [
        (1, 2009, noon, 1, 0.5, None),
        (1, 2009, noon, 6, NAN, None),
        (1, 2009, None, 6, 99.0, None),
        (2, 2009, noon, 2, None, None),
        (2, 2009, noon, 1, NAN, None),
    ]
    current.upsert(frame(spark, get_table_schema("yellow_scoring"), input_rows), "only")
    deduplicated_df = current.predictions.read().select("id", "passenger_count")
    assert_rows(deduplicated_df, [(1, 1), (2, 2)])
