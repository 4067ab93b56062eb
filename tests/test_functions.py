"""Tests for the column expression helpers."""

import csv
import io
import math
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farelens.functions import clock, csv_text, probability, values
from tests.awkward_data import DST_GAP_TIMESTAMP
from tests.support import NAN, frame


def evaluate_expression(spark, data_type, inputs, expression):
    df = frame(spark, f"x {data_type}", [(value,) for value in inputs])
    return df.select(expression).toArrow().column(0).to_pylist()


def test_bounds_are_exclusive_and_reject_nan(spark):
    in_bounds = evaluate_expression(
        spark,
        "double",
        [0, 0.1, 99.9, 100, NAN, None],
        values.is_within_bounds({"x": (0, 100)}),
    )
    assert in_bounds == [False, True, True, False, False, None]


def test_recode_preserves_unmapped_values(spark):
    recoded = evaluate_expression(
        spark, "string", ["A", "a", "A ", "", None], values.recode("x", {"A": "One"})
    )
    assert recoded == ["One", "a", "A ", "", None]


@pytest.mark.parametrize("missing", [None, "off"])
def test_flag_labels(spark, missing):
    labels = evaluate_expression(
        spark, "int", [1, 0, 2, None], values.label_flag("x", "on", "off", missing)
    )
    assert labels == ["on", "off", "off", missing]


def test_signed_log_bin_preserves_order_and_handles_extreme_values(spark):
    numbers = [-1.7e308, -5, -0.1, 0, 0.1, 5, 1.7e308]
    bins = evaluate_expression(
        spark, "double", numbers, values.signed_log_bin(F.col("x"), 16)
    )
    assert bins == sorted(set(bins)) and max(map(abs, bins)) <= 16 * 1024
    assert evaluate_expression(
        spark, "int", [-(2**31)], values.signed_log_bin(F.col("x"), 1)
    ) == [-32]


def test_timestamp_truncation_ignores_session_time_zone(spark):
    timestamps = [DST_GAP_TIMESTAMP, datetime(1969, 12, 31, 23, 59, 59, 5), None]
    hours = evaluate_expression(
        spark, "timestamp_ntz", timestamps, clock.truncate_to_hour(F.col("x"))
    )
    months = evaluate_expression(
        spark, "timestamp_ntz", timestamps, clock.truncate_to_month(F.col("x"))
    )
    assert hours == [datetime(2019, 3, 10, 2), datetime(1969, 12, 31, 23), None]
    assert months == [date(2019, 3, 1), date(1969, 12, 1), None]


# Synthetic examples of the invalid values found in source files.
INVALID_NUMBERS = [
    "",
    " ",
    "NaN",
    "NA",
    "-",
    "1,5",
    "2..0",
    "３",
    "1e3",
    "+1",
    ".5",
    "1\n",
    "1d",
    None,
]


def test_parse_decimal_accepts_only_plain_decimals(spark):
    inputs = ["-2.5", " 7 ", "007.50", *INVALID_NUMBERS]
    parsed = evaluate_expression(
        spark, "string", inputs, csv_text.parse_decimal(F.col("x"))
    )
    assert parsed == [-2.5, 7.0, 7.5] + [None] * len(INVALID_NUMBERS)


def test_parse_integer_accepts_zero_fraction_and_rejects_overflow(spark):
    inputs = ["1.0", " -3 ", "2147483647", "2147483648", "1.5", *INVALID_NUMBERS]
    parsed = evaluate_expression(
        spark, "string", inputs, csv_text.parse_integer(F.col("x"))
    )
    assert parsed == [1, -3, 2147483647] + [None] * (2 + len(INVALID_NUMBERS))


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(st.text(' ,"aé\U0001f695', max_size=6), min_size=2), min_size=20)
)
def test_split_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    fields = F.transform(csv_text.split_fields(F.col("x")), csv_text.unquote)
    valid_fields = F.when(csv_text.is_well_quoted(F.col("x")), fields)
    assert (
        evaluate_expression(
            spark, "string", buffer.getvalue().splitlines(), valid_fields
        )
        == records
    )


def test_detects_malformed_quoting(spark):
    # Synthetic lines with deliberately malformed quoting.
    lines = ['"a', 'a"b', '"a"b', ' "a"', '"a""', '"a",b"', '"x"y' * 50_000]
    assert not any(
        evaluate_expression(spark, "string", lines, csv_text.is_well_quoted(F.col("x")))
    )


def test_parse_header_strips_quotes_and_whitespace(spark):
    names = evaluate_expression(
        spark, "string", [' "ID" ," a,b ", C,'], csv_text.parse_header(F.col("x"))
    )
    assert names == [["ID", "a,b", "C", ""]]


def test_log_loss_is_numerically_stable_for_extreme_log_odds(spark):
    losses = evaluate_expression(
        spark, "double", [-5000, 0, 50], probability.log_loss(F.col("x"), F.lit(True))
    )
    assert losses == pytest.approx([5000, math.log(2), math.exp(-50)], rel=1e-12, abs=0)


@pytest.mark.parametrize(
    ("degrees", "tail"),
    [
        (1, lambda t: 1 - 2 * math.atan(t) / math.pi),
        (2, lambda t: 1 - t / math.sqrt(2 + t * t)),
        (10**13, lambda t: math.erfc(t / math.sqrt(2))),
    ],
)
def test_p_values_match_closed_forms(spark, degrees, tail):
    t_statistics = [0.0, -0.3, 2.0, 5.9]
    p_value = probability.student_t_p_value(F.col("x"), F.lit(degrees))
    null_result, *actual = evaluate_expression(
        spark, "double", [None, *t_statistics], p_value
    )
    assert null_result is None
    assert actual == pytest.approx([tail(abs(t)) for t in t_statistics], rel=1e-9)


def test_p_values_are_continuous_at_approximation_threshold(spark):
    p_value = probability.student_t_p_value(F.lit(3.0), F.col("x"))
    below, above = evaluate_expression(spark, "bigint", [10**7 - 1, 10**7], p_value)
    assert below == pytest.approx(above, rel=1e-7)


def test_poisson_draws_have_unit_mean_and_variance(spark):
    uniform_df = spark.range(200_000).select(
        probability.uniform_draw(1, "id").alias("u")
    )
    poisson_df = uniform_df.select(probability.poisson_draw(F.col("u")).alias("k"))
    assert tuple(poisson_df.agg(F.avg("k"), F.var_pop("k")).first()) == pytest.approx(
        (1, 1), rel=0.02
    )
