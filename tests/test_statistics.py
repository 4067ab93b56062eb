"""Tests for the cleaning, sampling, join and descriptive statistics operators."""

import hashlib
from datetime import datetime

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import functions as F

from farelens.operators import cleaning, distribution, sampling
from farelens.operators.correlation import pearson, spearman
from farelens.operators.counts import add_shares, count_grid, count_levels
from farelens.operators.describe import describe, estimate_levels
from farelens.operators.lookup import Lookup
from farelens.operators.reshape import fill_grid, union_by_name
from farelens.operators.running import running_totals
from tests.awkward_data import DST_GAP_TIMESTAMP
from tests.support import (
    NAN,
    assert_rows,
    frame,
    large_input_settings,
    get_physical_plan,
    collect_rows,
)


def test_drop_missing_drops_null_and_nan_but_keeps_empty_strings(spark):
    df = frame(
        spark, "x double, t string", [(1.0, ""), (NAN, "a"), (None, "a"), (2.0, None)]
    )
    assert_rows(cleaning.drop_missing(df), [(1.0, "")])
    assert_rows(cleaning.drop_missing(df, ["x"]), [(1.0, ""), (2.0, None)])


def test_union_by_name_aligns_columns_and_keeps_duplicates(spark):
    first_df = frame(spark, "a int, b int", [(1, 2)])
    second_df = frame(spark, "b int", [(2,), (2,)])
    assert_rows(union_by_name([first_df, second_df]), [(1, 2), (None, 2), (None, 2)])


def test_fill_grid_adds_rows_for_missing_levels(spark):
    report_df = frame(spark, "g string, n bigint, mean double", [("a", 2, 1.5)])
    assert_rows(
        fill_grid(report_df, {"g": ["a", "b"]}, ["n"]), [("a", 2, 1.5), ("b", 0, None)]
    )


def test_keyed_split_matches_documented_hash_after_repartition(spark):
    def hash_to_unit_interval(key):
        return int(hashlib.md5(f"7:{key}".encode()).hexdigest()[:8], 16) / 2**32

    keys_df = spark.range(-200, 800).repartition(7)
    splits = sampling.split(keys_df, {"a": 1, "b": 3, "c": 6}, seed=7, key="id")
    for name, (low, high) in {"a": (0, 0.1), "b": (0.1, 0.4), "c": (0.4, 1)}.items():
        assert_rows(
            splits[name],
            [
                (key,)
                for key in range(-200, 800)
                if low <= hash_to_unit_interval(key) < high
            ],
        )


@pytest.mark.parametrize("key", ["k", None])
def test_split_assigns_each_row_exactly_once(spark, key):
    df = frame(spark, "k int", [(None,), (None,), *((k % 30,) for k in range(100))])
    splits = sampling.split(df, {"training": 0.3, "test": 0.7}, seed=1, key=key)
    assert_rows(union_by_name(splits.values()), collect_rows(df))


@pytest.mark.parametrize("key", ["id", None])
def test_sample_handles_fractions_zero_and_one(spark, key):
    sizes = [
        sampling.sample(spark.range(50), fraction, 1, key).count()
        for fraction in (0, 1)
    ]
    assert sizes == [0, 50]


def test_sampling_rejects_invalid_weights_and_fractions(spark):
    with pytest.raises(ValueError, match="negative"):
        sampling.split(spark.range(1), {"a": -1, "b": 2}, 1, "id")
    with pytest.raises(ValueError, match="between"):
        sampling.sample(spark.range(1), 1.5, 1, "id")


def test_lookup_returns_same_rows_for_broadcast_and_shuffle_joins(spark):
    df = frame(
        spark, "k int, x int", [(1, 0)] * 50 + [(2, 1), (None, 2), (3, 3)]
    ).repartition(5)
    lookup_df = frame(
        spark, "k int, v string", [(1, "one"), (2, "two"), (None, "none")]
    )
    expected = [(1, 0, "one")] * 50 + [(2, 1, "two"), (None, 2, "none"), (3, 3, None)]

    broadcast_join_df = Lookup(lookup_df, ["k"]).attach(df)
    assert "BroadcastHashJoin" in get_physical_plan(broadcast_join_df)
    assert_rows(broadcast_join_df, expected)
    with large_input_settings(spark):
        shuffle_join_df = Lookup(lookup_df, ["k"]).attach(df)
        assert "Broadcast" not in get_physical_plan(shuffle_join_df)
        assert_rows(shuffle_join_df, expected)


def test_shuffle_lookup_distributes_skewed_key_across_partitions(spark, as_if_large):
    skewed_df = spark.range(0, 9000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id, 7) AS k"
    )
    lookup_df = spark.range(9000).selectExpr("int(id) AS k", "2 * id AS v")
    joined = (
        Lookup(lookup_df, ["k"])
        .attach(skewed_df)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert len(joined) == 9000 and all(row.v == 2 * row.k for row in joined)
    assert len({row.task for row in joined if row.k == 7}) >= 4


def test_running_totals_accumulate_across_ranges_and_include_ties(spark, as_if_large):
    rows = [("hot", float(i // 2), i) for i in range(400)] + [
        (None, 1.0, 5),
        (None, None, 2),
    ]
    totals_df = running_totals(
        frame(spark, "g string, x double, n bigint", rows), ["g"], "x", ["n"]
    )
    expected = [
        (
            g,
            x,
            n,
            sum(other_n for _, other_x, other_n in rows[:400] if other_x <= x),
            sum(range(400)),
        )
        for g, x, n in rows[:400]
    ]
    actual_df = totals_df.select("g", "x", "n", "n_through", "n_total")
    assert_rows(actual_df, [*expected, (None, None, 2, 2, 7), (None, 1.0, 5, 7, 7)])


def test_summarize_interpolates_quartiles(spark):
    rows = [("a", x) for x in (1.0, 2.0, 3.0, 10.0, None)] + [("b", 4.0), ("c", None)]
    assert_rows(
        distribution.summarize(frame(spark, "g string, value double", rows), ["g"]),
        [
            ("a", 4, 1, 1.0, 1.75, 2.5, 4.0, 4.75, 10.0),
            ("b", 1, 0, 4.0, 4.0, 4.0, 4.0, 4.0, 4.0),
            ("c", 0, 1, None, None, None, None, None, None),
        ],
    )


def test_exact_quantiles_match_numpy_with_many_ties(spark, as_if_large):
    values = np.r_[
        np.random.default_rng(0).normal(size=667), np.zeros(200), -np.zeros(133)
    ]
    probabilities = {f"p{i}": p for i, p in enumerate([0, 0.013, 0.25, 0.5, 0.9, 1])}
    df = frame(spark, "value double", [(x,) for x in values])
    actual_df = distribution.exact_quantiles(df, [], probabilities).select(
        *probabilities
    )
    assert_rows(
        actual_df, [tuple(np.quantile(values, list(probabilities.values())).tolist())]
    )


def test_describe_handles_numeric_string_and_timestamp_columns(spark):
    df = frame(
        spark,
        "`a.b` double, t string, at timestamp_ntz, none int",
        [
            (1.0, "", DST_GAP_TIMESTAMP, None),
            (3.0, "\U0001f695", datetime(2071, 1, 1, 0, 0, 0, 500), None),
            (NAN, "Ｙ", None, None),
        ],
    )
    assert_rows(
        describe(df),
        [
            ("a.b", 2, 2.0, 2**0.5, 1.0, 3.0, None, None),
            ("t", 3, None, None, None, None, "", "\U0001f695"),
            (
                "at",
                2,
                None,
                None,
                None,
                None,
                "2019-03-10 02:30:00",
                "2071-01-01 00:00:00",
            ),
            ("none", 0, None, None, None, None, None, None),
        ],
    )
    assert_rows(
        estimate_levels(df), [("a.b", 2, 2), ("t", 3, 3), ("at", 2, 2), ("none", 0, 0)]
    )


def test_constant_column_has_zero_stddev_and_null_correlation(spark):
    df = spark.range(0, 1000, numPartitions=7).select("id", F.lit(0.1).alias("c"))
    assert describe(df).filter("column_name = 'c'").first().stddev == 0
    actual_df = pearson(df, ["id", "c"]).filter("correlation IS NOT NULL")
    assert_rows(actual_df, [("id", "id", 1000, 1.0)])


@pytest.mark.parametrize("correlate", [pearson, spearman])
def test_correlations_match_mllib(spark, correlate):
    rng = np.random.default_rng(1)
    a = rng.integers(0, 4, 300)
    b = a + rng.normal(size=300)
    c = rng.lognormal(a, 2).round()
    df = frame(spark, "a bigint, b double, c double", zip(a, b, c, strict=True))
    vectors_df = VectorAssembler(inputCols=df.columns, outputCol="v").transform(df)
    expected_matrix = (
        Correlation.corr(vectors_df, "v", correlate.__name__).first()[0].toArray()
    )

    incomplete_df = frame(
        spark, "a bigint, b double, c double", [(None, 1.0, 1.0), (9, NAN, 9.0)]
    )
    actual_df = correlate(df.union(incomplete_df), df.columns)
    assert [row[3] for row in collect_rows(actual_df)] == pytest.approx(
        expected_matrix.ravel().tolist()
    )


def test_shares_include_null_levels_and_groups(spark):
    df = frame(spark, "g int, level string", [(1, "a")] * 3 + [(1, None), (None, "a")])
    assert_rows(
        add_shares(count_levels(df, df.columns), ["g"]),
        [(1, "a", 3, 4, 75.0), (1, None, 1, 4, 25.0), (None, "a", 1, 1, 100.0)],
    )


def test_count_grid_bins_include_lower_bound(spark):
    df = frame(spark, "x double", [(-0.1,), (0.0,), (0.49,), (0.5,)])
    assert_rows(count_grid(df, {"x": 0.5}), [(-1, 1), (0, 2), (1, 1)])
