"""Tests for the physical plan properties that jobs rely on to scale to large inputs."""

import re

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from farelens.catalog import REPORTS
from farelens.operators import newton
from farelens.plans import studies
from farelens.plans.raw_files import LINES, RawTrips
from farelens.session import session_setting
from farelens.sources.tables import CsvDelivery, read_table
from tests.support import get_physical_plan


def get_report_plan(spark, input_dir, name):
    return get_physical_plan(REPORTS[name](spark, input_dir))


def operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    [
        "complete_trips",
        "for_hire_labels",
        "holdout_linear_predictions",
        "outlier_trips",
        "payment_predictions",
        "tip_predictions",
        "train_test_split",
    ],
)
def test_row_level_reports_avoid_shuffles_and_python_udfs(spark, awkward_dir, name):
    nodes = operators(get_report_plan(spark, awkward_dir, name))
    assert "Scan" in nodes and "Exchange" not in nodes
    assert not [
        node for node in nodes if re.search("Python|Pandas|Cartesian|NestedLoop", node)
    ]


def test_tip_models_use_column_pruning_filter_pushdown_and_single_shuffle(
    spark, awkward_dir
):
    plan = get_report_plan(spark, awkward_dir, "tip_model_coefficients")
    assert operators(plan).count("Scan") == 3 and operators(plan).count("Exchange") == 1
    assert plan.count("EqualTo(payment_type,") == 3
    assert [len(line.split(",")) for line in re.findall("ReadSchema.*", plan)] == [
        5,
        5,
        5,
    ]
    assert "partial_covar_pop" in plan


@pytest.mark.parametrize("name", ["preview_trips", "tip_influential_trips"])
def test_top_n_reports_avoid_global_sort(spark, awkward_dir, name):
    assert (
        operators(get_report_plan(spark, awkward_dir, name)).count(
            "TakeOrderedAndProject"
        )
        == 2
    )


def test_quartile_windows_are_partitioned_by_range(spark, awkward_dir):
    plan = get_report_plan(spark, awkward_dir, "zone_total_quartiles")
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all("_range" in window for window in windows)


def test_for_hire_split_uses_single_scan(spark, awkward_dir):
    assert (
        operators(get_report_plan(spark, awkward_dir, "for_hire_split")).count("Scan")
        == 1
    )


def test_current_tips_use_single_join_and_null_keys_bypass_it(spark, awkward_dir):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        plan = get_report_plan(spark, awkward_dir, "current_tip_per_row")
    assert operators(plan).count("SortMergeJoin") == 1
    assert plan.count("IsNotNull(id)") == 2 and plan.count("IsNull(id)") == 1


def test_valid_and_malformed_records_reuse_materialized_classification(
    spark, awkward_dir
):
    raw_trips = RawTrips(read_table(spark, awkward_dir, LINES))
    for df in (raw_trips.records(), raw_trips.malformed()):
        assert set(operators(get_physical_plan(df))) <= {
            "Scan",
            "ColumnarToRow",
            "Filter",
            "Project",
        }


def test_study_scans_csv_input_once(spark, tmp_path, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    (tmp_path / "for_hire_rides").mkdir()
    (tmp_path / "for_hire_rides/a.csv").write_text(
        "hvfhs_license_num,SR_Flag\nHV0004,1\n"
    )
    mix_df = studies.for_hire_study(
        CsvDelivery(spark, str(tmp_path)), f"{tmp_path}/reports"
    )
    assert (
        len(plans) == 2
        and sum("Scan csv" in plan for plan in [*plans, get_physical_plan(mix_df)]) == 1
    )


def test_blockwise_fit_uses_partition_pruning(spark, awkward_dir, monkeypatch):
    block_dfs = []
    original_fit_block = newton._fit_block

    def capture_block_and_fit(counts_df, *args):
        block_dfs.append(counts_df)
        return original_fit_block(counts_df, *args)

    monkeypatch.setattr(newton, "_fit_block", capture_block_and_fit)
    with session_setting(spark, newton.GROUPS_SETTING, 1):
        REPORTS["fleet_payment_models"](spark, awkward_dir)
    assert len(block_dfs) == 4
    assert all(
        re.search("PartitionFilters: .*block_", get_physical_plan(df))
        for df in block_dfs
    )
