"""End-to-end tests for the study and prediction jobs, from CSV files to stored results."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from farelens.plans import analysis
from farelens.plans.for_hire_sql import FOR_HIRE_MIX
from farelens.plans.payment_models_sql import (
    PAYMENT_MODEL_COEFFICIENTS,
    PAYMENT_PREDICTIONS,
)
from farelens.plans.profiling_sql import DESCRIBE_COLUMNS, TRAINING_CORRELATIONS
from farelens.plans.studies_sql import GREEN_STUDY_RESULTS, YELLOW_STUDY_RESULTS
from farelens.plans.tip_models_sql import TIP_MODEL_COEFFICIENTS, TIP_PREDICTIONS
from farelens.sources.csv_files import (
    MalformedLineError,
    InputError,
    MissingColumnsError,
)
from farelens.sources.published import PublishedCsv
from farelens.sources.stored_table import StoredTable
from farelens.sources.tables import CsvDelivery
from tests.support import assert_matches_sql, assert_rows, stop_at_write

DESCRIPTION = (
    f"SELECT * EXCLUDE table_name FROM ({DESCRIBE_COLUMNS}) WHERE table_name ="
)

EXPECTED = {
    "green_fleet_study/result": GREEN_STUDY_RESULTS,
    "green_fleet_study/reports/input_description": f"{DESCRIPTION} 'green_trips'",
    "yellow_fleet_study/result": YELLOW_STUDY_RESULTS,
    "yellow_fleet_study/reports/correlations": (
        f"FROM ({TRAINING_CORRELATIONS}) WHERE fleet = 'yellow'"
    ),
    "for_hire_study/result": FOR_HIRE_MIX,
    "for_hire_study/reports/input_description": f"{DESCRIPTION} 'for_hire_rides'",
    "yellow_tip_predictions/result": TIP_PREDICTIONS,
    "yellow_tip_predictions/reports/coefficients": TIP_MODEL_COEFFICIENTS,
    "green_payment_predictions/result": PAYMENT_PREDICTIONS,
    "green_payment_predictions/reports/coefficients": PAYMENT_MODEL_COEFFICIENTS,
}


def write_file(path, header, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="") as file:
        csv.writer(file, quoting=csv.QUOTE_STRINGS).writerows([header, *rows])


@pytest.fixture(scope="module")
def delivery(spark, awkward_dir, tmp_path_factory):
    """Write the edge-case tables as CSV, varying header format and column order in odd years."""
    input_dir = tmp_path_factory.mktemp("delivery")
    multiline_tables = set()
    for table in (table for job in analysis.JOBS for table in job.needs):
        rows = pq.read_table(f"{awkward_dir}/{table}.parquet").to_pylist()
        if any("\n" in str(value) for row in rows for value in row.values()):
            multiline_tables.add(table)
        for vintage in {row.get("vintage", 0) for row in rows}:
            columns = sorted(set(rows[0]) - {"vintage"}, reverse=vintage % 2)
            header = [f" {name.title()}" if vintage % 2 else name for name in columns]
            path = (
                input_dir
                / table
                / (f"vintage={vintage}" if vintage else "")
                / "trips.csv"
            )
            partition_rows = (row for row in rows if row.get("vintage", 0) == vintage)
            write_file(
                path,
                header,
                [[row[name] for name in columns] for row in partition_rows],
            )
    return CsvDelivery(spark, str(input_dir), multiline_tables)


@pytest.fixture(scope="module")
def resumed_run(spark, delivery, tmp_path_factory):
    """Return the output directory of a run resumed after one job failed at its final commit."""
    output_dir = str(tmp_path_factory.mktemp("analysis"))
    with stop_at_write("yellow_tip_predictions/result"):
        analysis.run_analysis(delivery, output_dir)
    completed_jobs = [
        job.name for job in analysis.JOBS if job.result(spark, output_dir).exists()
    ]
    assert len(completed_jobs) == 4 and "yellow_tip_predictions" not in completed_jobs
    analysis.run_analysis(delivery, output_dir)
    return output_dir


@pytest.mark.parametrize("table", EXPECTED)
def test_resumed_run_writes_expected_tables(spark, resumed_run, awkward_dir, table):
    table_cls = PublishedCsv if table.endswith("predictions/result") else StoredTable
    stored_df = table_cls(spark, f"{resumed_run}/{table}").read()
    assert_matches_sql(stored_df, EXPECTED[table], awkward_dir)


def test_fleet_study_writes_all_reports(spark, resumed_run):
    report_dirs = list(Path(resumed_run, "yellow_fleet_study", "reports").iterdir())
    assert len(report_dirs) == 10
    assert not any(
        StoredTable(spark, str(path)).read().isEmpty() for path in report_dirs
    )


def test_rerun_preserves_completed_results(delivery, resumed_run):
    files = set(Path(resumed_run).rglob("*"))
    summaries = {
        row.job: row for row in analysis.run_analysis(delivery, resumed_run).collect()
    }
    assert set(Path(resumed_run).rglob("*")) == files
    assert len(list(Path(resumed_run).glob("*/result/**/*.json"))) == 5
    assert not list(Path(resumed_run).glob("green*/result/_superseded/*"))
    assert [
        summaries[f"{fleet}_fleet_study"].n_rows for fleet in ("green", "yellow")
    ] == [13, 11]
    tip_summary = summaries["yellow_tip_predictions"]
    files = [
        path.read_text().splitlines()
        for path in Path(tip_summary.location).glob("*.csv")
    ]
    assert {lines[0] for lines in files} == {"vintage,id,tip_amount"}
    assert sum(len(lines) - 1 for lines in files) == tip_summary.n_rows == 135


def test_redo_overwrites_result_and_accepts_all_null_flag_column(spark, tmp_path):
    jobs = [analysis.FOR_HIRE_STUDY]
    output_dir = f"{tmp_path}/out"
    for licence in ("HV0002", "HV0005"):
        path = tmp_path / "for_hire_rides" / "rides.csv"
        write_file(path, ["hvfhs_license_num", "SR_Flag"], [[licence, None]] * 2)
        analysis.run_analysis(
            CsvDelivery(spark, str(tmp_path)), output_dir, jobs, redo=True
        )
    assert_rows(
        analysis.FOR_HIRE_STUDY.result(spark, output_dir).read(),
        [("company", "Lyft", 2, 100.0), ("ride_type", None, 2, 100.0)],
    )


def test_validates_inputs_before_any_job_starts(spark, tmp_path):
    features = ["trip_distance", "passenger_count"]
    write_file(
        tmp_path / "for_hire_rides" / "a.csv", ["hvfhs_license_num", "sr_flag"], []
    )
    write_file(
        tmp_path / "green_train/vintage=2015/a.csv", [*features, "payment_type"], []
    )
    jobs = [analysis.FOR_HIRE_STUDY, analysis.GREEN_PAYMENT_PREDICTIONS]
    output_dir = tmp_path / "out"

    with pytest.raises(FileNotFoundError, match="green_scoring"):
        analysis.run_analysis(CsvDelivery(spark, str(tmp_path)), str(output_dir), jobs)
    write_file(tmp_path / "green_scoring/vintage=2015/a.csv", ["ID", *features], [])
    write_file(tmp_path / "green_scoring/vintage=2017/a.csv", features, [])
    with pytest.raises(MissingColumnsError, match="vintage=2017 lacks the columns id"):
        analysis.run_analysis(CsvDelivery(spark, str(tmp_path)), str(output_dir), jobs)
    assert not output_dir.exists()


def test_rejects_data_file_outside_vintage_partitions(spark, tmp_path):
    write_file(tmp_path / "green_scoring/vintage=2015/a.csv", ["id"], [[1]])
    (tmp_path / "green_scoring/_SUCCESS").touch()
    assert_rows(
        CsvDelivery(spark, str(tmp_path)).read_vintages("green_scoring"), [(1, 2015)]
    )
    write_file(tmp_path / "green_scoring/stray.csv", ["id"], [[2]])
    with pytest.raises(InputError, match="stray.csv"):
        CsvDelivery(spark, str(tmp_path)).read_vintages("green_scoring")


def test_unclosed_quote_fails_job_before_writing_output(spark, tmp_path):
    for subdir in ("for_hire_rides", "green_scoring/vintage=2015"):
        (tmp_path / subdir).mkdir(parents=True)
        (tmp_path / subdir / "a.csv").write_text(
            'hvfhs_license_num,SR_Flag\nHV0003,"1\nHV0005,1\n'
        )
    delivery = CsvDelivery(spark, str(tmp_path))
    with pytest.raises(MalformedLineError, match="HV0003"):
        analysis.FOR_HIRE_STUDY.run(delivery, f"{tmp_path}/out")
    with pytest.raises(MalformedLineError, match="HV0003"):
        delivery.read_vintages("green_scoring")
    assert not (tmp_path / "out").exists()
