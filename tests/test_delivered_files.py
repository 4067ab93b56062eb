"""Tests for studies and predictions on files without record ids, at arbitrary paths.

The malformed records are synthetic.
"""

import csv
import hashlib
import json

import numpy as np
import pytest

from farelens.cli import main
from farelens.plans.file_predictions import Vintage, publish_payment_predictions
from farelens.plans.raw_files import read_file_lines
from farelens.plans.studies import for_hire_study_from_files
from farelens.session import session_setting
from farelens.sources import raw_lines
from farelens.sources.stored_table import StoredTable
from tests.support import assert_rows, fit_reference_logistic


def write(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines))
    return str(path)


def read_stored_table(spark, path):
    return StoredTable(spark, str(path)).read()


def draws(seed, file_name, line_numbers):
    digests = (
        hashlib.md5(f"{seed}:{file_name}:{n}".encode()).hexdigest()
        for n in line_numbers
    )
    return np.array([int(digest[:8], 16) / 2**32 for digest in digests])


def test_reads_mixed_line_endings_and_arbitrary_file_names(spark, tmp_path):
    (tmp_path / "for_hire_2019_study_7.csv").write_bytes(
        '\ufeffa\r\n"b\rc"\n\n d'.encode()
    )
    (tmp_path / "YELLOW_2019_TRAIN_1.CSV").write_text("e\n")
    (tmp_path / "green_2019_train_2.csv").touch()
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", 5):
        lines = read_file_lines(spark, [str(tmp_path)])
    texts = enumerate(["a", '"b', 'c"', "", " d"], 1)
    expected = [
        ("for_hire_2019_study_7.csv", n, "for_hire", 2019, "study", t) for n, t in texts
    ]
    assert_rows(
        lines, [*expected, ("YELLOW_2019_TRAIN_1.CSV", 1, None, None, None, "e")]
    )


def test_unclosed_quote_quarantines_one_row_and_keeps_input_splittable(spark, tmp_path):
    rides = [
        "hvfhs_license_num,SR_Flag",
        *["HV0003,1"] * 10,
        'HV0003,"1',
        *["HV0005,"] * 989,
    ]
    paths = [
        write(tmp_path / "march/rides.txt", rides),
        write(
            tmp_path / "april/rides.txt", ["Base No.,hvfhs_license_num", "B1,HV0002"]
        ),
    ]
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", 1024):
        assert (
            raw_lines.read_lines_with_location(spark, paths).rdd.getNumPartitions() >= 8
        )
        result_df = for_hire_study_from_files(
            spark, paths, f"{tmp_path}/out", fraction=0.5, seed=3
        )

    company_lines = {"Juno": [2], "Uber": range(2, 12), "Lyft": range(13, 1002)}
    assert_rows(
        result_df.filter("dimension = 'company'").select("level", "n", "n_sample"),
        [
            (company, len(line_nos), int(sum(draws(3, "rides.txt", line_nos) >= 0.5)))
            for company, line_nos in company_lines.items()
        ],
    )
    assert_rows(
        read_stored_table(spark, tmp_path / "out/quarantine").drop("file_path"),
        [("rides.txt", 12, "bad_quoting", 'HV0003,"1')],
    )
    assert_rows(
        read_stored_table(spark, tmp_path / "out/input_description").select(
            "column_name", "n"
        ),
        [("base no.", 1), ("hvfhs_license_num", 1000), ("sr_flag", 10)],
    )


@pytest.mark.parametrize("fleet", ["yellow", "green"])
def test_fleet_study_requires_only_six_study_columns(spark, tmp_path, fleet):
    rng = np.random.default_rng(1)
    passengers = rng.integers(1, 7, 400)
    miles = rng.uniform(1, 9, 400).round(2)
    totals = (3 * miles + passengers).round(2)
    payment_types = 1 + (rng.random(400) < miles / 10)
    header = (
        "passenger_count,trip_distance,fare_amount,tip_amount,total_amount,payment_type"
    )
    trips = map("{},{},5,1,{},{}".format, passengers, miles, totals, payment_types)
    path = write(tmp_path / "trips.csv", [header, *trips, "1,NA,5,1,9,1", "1,2"])
    main(
        [
            "study",
            fleet,
            path,
            "--output",
            f"{tmp_path}/out",
            "--seed",
            "5",
            "--share",
            "0.6",
        ]
    )

    metrics = {
        (m, i): value
        for m, i, value in read_stored_table(spark, tmp_path / "out/result").collect()
    }
    is_train = draws(5, "trips.csv", range(2, 402)) < 0.6
    counts = [
        metrics["input", item] for item in ("records", "malformed", "training", "test")
    ]
    assert len(metrics) == 17 and counts == [
        401,
        1,
        is_train.sum(),
        400 - is_train.sum(),
    ]
    coefficients = fit_reference_logistic(
        np.c_[np.ones(400), totals][is_train], payment_types[is_train] == 2
    )
    assert metrics["payment", "slope"] == pytest.approx(coefficients[1])
    slope, _ = np.polyfit(passengers[is_train], totals[is_train], 1)
    assert metrics["total", "slope"] == pytest.approx(slope)
    assert len(list((tmp_path / "out/reports").iterdir())) == 11


def test_new_vintage_is_published_from_config_and_overwritten_on_rerun(spark, tmp_path):
    card_trips = [f"{1 + 2 * x + n},{x},{n},CARD" for x in range(3) for n in range(3)]
    excluded_trips = ["9,1,1,Card", "9,1,1,CARD ", '9,1,1,"CARD']
    train_path = write(
        tmp_path / "a",
        ["Gratuity,Miles,Passenger_Count,Payment_Type", *card_trips, *excluded_trips],
    )
    incomplete_path = write(tmp_path / "c", ["ID,Miles", "7,1"])
    overrides = {
        "spellings": {"tip_amount": "Gratuity", "trip_distance": "miles"},
        "card_code": "CARD",
    }

    for trips in (["9,9,9"], ["1,4,1", "1,4,1", ",0.5,2"]):
        scoring_path = write(tmp_path / "b", ["ID,Miles,Passenger_Count", *trips])
        vintages = [
            {
                "year": 2013,
                "train": [train_path],
                "score": [scoring_path, incomplete_path],
                **overrides,
            }
        ]
        config_path = write(tmp_path / "vintages.json", [json.dumps(vintages)])
        main(["predict", "yellow", config_path, "--output", f"{tmp_path}/out"])

    files = (tmp_path / "out/predictions").rglob("*.csv")
    rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    actual = [
        (row["ID"], row["tip_amount"] and round(float(row["tip_amount"]), 6))
        for row in rows
    ]
    assert sorted(actual) == [("", 4), ("1", 10), ("1", 10), ("7", "")]
    assert {row["vintage"] for row in rows} == {"2013"}
    reports_dir = tmp_path / "out/reports"
    assert_rows(
        read_stored_table(spark, reports_dir / "incomplete_files"),
        [("c", "passenger_count")],
    )
    assert read_stored_table(spark, reports_dir / "quarantine").first().line_no == 13


def test_publishes_payment_predictions_with_custom_column_name(spark, tmp_path):
    payments = [(1, "2")] * 3 + [(1, "1.0"), (9, "2"), (9, "3")] + [(9, "1")] * 3
    trips = [
        f"{miles},{passengers},{code}"
        for miles, code in payments
        for passengers in (1, 2)
    ]
    train_path = write(
        tmp_path / "a", ["Trip_distance,Passenger_count,Payment_type", *trips]
    )
    scoring_path = write(
        tmp_path / "b", ["ID,Trip_distance,Passenger_count", "1,2,1", "2,8,1"]
    )
    vintages = [
        Vintage(2015, [train_path], [scoring_path]),
        Vintage(2021, score=[scoring_path]),
    ]
    result_df = publish_payment_predictions(
        spark, vintages, f"{tmp_path}/out", column="tip_amount"
    )
    assert result_df.columns == ["vintage", "ID", "tip_amount"]
    assert_rows(
        result_df, [(2015, 1, 2), (2015, 2, 1), (2021, 1, None), (2021, 2, None)]
    )
