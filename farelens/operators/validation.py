"""Cross-validation, bootstrapping and fixed effects for linear models, each from a single scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.probability import poisson_draw, uniform_draw
from farelens.functions.values import quoted
from farelens.operators.cleaning import drop_missing
from farelens.operators.counts import count_levels
from farelens.operators.linear import mean_squared_error, solve_linear
from farelens.operators.models import Formula, Models
from farelens.operators.moments import covariance_column_name, compute_moments, pool
from farelens.operators.reshape import union_by_name, union_with_label
from farelens.session import get_shuffle_partitions
from farelens.sources.workspace import materialize

_BLOCKS = 1024
_COPIES_PER_BATCH = 1_000_000


def cross_validate(
    df: DataFrame,
    formulas: Mapping[str, Formula],
    by: Sequence[str],
    fold_column: str,
    n_folds: int,
) -> DataFrame:
    """Run k-fold cross-validation of each formula's least-squares fit, per group.

    ``fold_column`` ranges from 0 to ``n_folds - 1``. Only rows complete for all formulas are used.
    Returns ``formula``, ``n`` and ``cv_rmse`` per group; the RMSE is null if a fit isn't unique.
    Both the fits and their errors are computed from per-fold moments.
    """
    columns = sorted(
        {name for formula in formulas.values() for name in formula.columns}
    )
    held_out = F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1))).alias("_held_out")
    fold_moments = compute_moments(df, columns, [*by, fold_column]).select(
        "*", held_out
    )
    fold_moments = fold_moments.withColumn(
        "_tests", F.col(fold_column) == F.col("_held_out")
    )
    keys = [*by, "_held_out"]
    split_moments = materialize(pool(fold_moments, columns, [*keys, "_tests"]))

    def compute_fold_errors(formula: Formula) -> DataFrame:
        fits = solve_linear(split_moments.filter("NOT _tests"), formula, keys).table
        combined = union_by_name(
            [split_moments.filter("_tests"), fits.select(*keys, "coefficients")]
        )
        coefficients = F.first("coefficients", ignorenulls=True).over(
            Window.partitionBy(*keys)
        )
        test_moments = combined.withColumn("coefficients", coefficients).filter(
            "_tests"
        )
        return test_moments.select(*by, "n", mean_squared_error(formula).alias("mse"))

    errors = union_with_label(
        {name: compute_fold_errors(f) for name, f in formulas.items()}, "formula"
    )
    return errors.groupBy(*by, "formula").agg(
        F.expr("sum(n) AS n"),
        F.expr(
            "if(count(mse) = count(*), sqrt(sum(n * mse) / sum(n)), NULL) AS cv_rmse"
        ),
    )


def bootstrap_linear(
    df: DataFrame, formula: Formula, by: Sequence[str], resamples: int, seed: int
) -> Models:
    """Fit by least squares, with standard errors from a Poisson bootstrap.

    Rows are randomly assigned to blocks, and each resample gives each block a Poisson(1) weight.
    Because the blocks are random, this has the same variance as resampling individual rows, and
    it needs only the blocks' moments, so additional resamples add no per-row cost. Resamples
    without a unique fit are skipped.
    """
    columns = formula.columns
    keys = [*by, "_resample"]
    with_blocks = _assign_random_blocks(
        drop_missing(df, columns).select(*by, *columns), seed
    )
    block_moments = compute_moments(with_blocks, columns, [*by, "_block"])

    # Resample 0 is the original data.
    weight = F.when(F.col("_resample") == 0, 1).otherwise(poisson_draw(F.col("_draw")))
    resampled = (
        block_moments.withColumn(
            "_resample", F.explode(F.sequence(F.lit(0), F.lit(resamples)))
        )
        .withColumn("_draw", uniform_draw(seed, "_block", "_resample"))
        .withColumn("n", F.col("n") * weight)
    )
    fits = solve_linear(pool(resampled, columns, keys), formula, keys)
    stddev_exprs = (
        f"stddev_samp(coefficients[{i}]) FILTER (WHERE _resample > 0)"
        for i in range(len(formula.terms))
    )
    model_table = fits.table.groupBy(*by).agg(
        F.expr("max(n) FILTER (WHERE _resample = 0) AS n"),
        F.expr("max(coefficients) FILTER (WHERE _resample = 0) AS coefficients"),
        F.expr(f"array({', '.join(stddev_exprs)}) AS std_errors"),
    )
    std_errors = F.expr("nvl2(coefficients, std_errors, NULL)")
    return Models(model_table.withColumn("std_errors", std_errors), formula, by)


def _assign_random_blocks(df: DataFrame, seed: int) -> DataFrame:
    """Assign each row a random ``_block`` that doesn't depend on partitioning or row order.

    Rows have no key, and duplicates must be assigned independently. Duplicates are therefore
    counted and exploded into numbered copies, in batches that spread a very frequent row over
    many tasks to avoid skew.
    """
    last_copy = f"least(n, _first + {_COPIES_PER_BATCH - 1})"
    # Fix the partition count: AQE would coalesce based on the small size before the explode.
    n_partitions = get_shuffle_partitions(df.sparkSession)
    return (
        count_levels(df, df.columns)
        .withColumn("_first", F.expr(f"explode(sequence(1, n, {_COPIES_PER_BATCH}))"))
        .repartition(n_partitions, *df.columns, "_first")
        .withColumn("_copy", F.expr(f"explode(sequence(_first, {last_copy}))"))
        .withColumn(
            "_block", F.pmod(F.xxhash64(F.lit(seed), *df.columns, "_copy"), _BLOCKS)
        )
    )


def slope_within_strata(
    df: DataFrame, response: str, feature: str, by: Sequence[str], strata: Sequence[str]
) -> DataFrame:
    """Compare the pooled slope with the fixed-effects slope, which has an intercept per stratum.

    Returns ``n``, ``n_strata``, ``pooled_slope``, ``within_slope`` and ``within_std_error``.
    Fitting an intercept per stratum is equivalent to demeaning within each stratum, so no
    indicator columns are needed, regardless of the number of strata.
    """
    columns = (feature, response)
    xx = covariance_column_name(feature, feature)
    xy = covariance_column_name(*columns)
    yy = covariance_column_name(response, response)
    stratum_moments = compute_moments(df, columns, [*by, *strata])
    within_aggs = {
        name: F.expr(f"sum(n * {covariance}) / sum(n)")
        for name, covariance in {
            "within_xx": xx,
            "within_xy": xy,
            "within_yy": yy,
        }.items()
    }
    slope = "try_divide(within_xy, within_xx)"
    residual_variance = f"greatest(within_yy - {slope} * within_xy, 0D)"
    return pool(
        stratum_moments, columns, by, n_strata=F.count("*"), **within_aggs
    ).selectExpr(
        *map(quoted, by),
        "n",
        "n_strata",
        f"try_divide({xy}, {xx}) AS pooled_slope",
        f"{slope} AS within_slope",
        f"sqrt(try_divide({residual_variance}, within_xx * (n - n_strata - 1))) AS within_std_error",
    )
