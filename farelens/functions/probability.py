"""Column expressions for probabilities, p-values and deterministic random sampling."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPECIAL_FUNCTIONS_PACKAGE = "org.apache.commons.math3.special"
_NORMAL_APPROX_MIN_DOF = 1e7
_MAX_POISSON_COUNT = 10


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def log_loss(log_odds: Column, label: Column) -> Column:
    """Return the label's negative log-likelihood, numerically stable for any log-odds."""
    negative_margin = F.when(label, -log_odds).otherwise(log_odds)
    return F.greatest(negative_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(log_odds)))


def zero_below(value: Column, threshold: float) -> Column:
    """Replace values below ``threshold`` with 0, because they are mostly numerical noise."""
    return F.when(value < threshold, 0.0).otherwise(value)


def normal_p_value(statistic: Column) -> Column:
    """Return the two-sided p-value of a z statistic, or null if the statistic is null."""
    return F.when(
        statistic.isNotNull(),
        _call_special_function("Erf", "erfc", F.abs(statistic) / math.sqrt(2)),
    )


def student_t_p_value(statistic: Column, dof: Column) -> Column:
    """Return the two-sided p-value of a t statistic, or null if the statistic is null.

    The special functions come from Apache Commons Math, which ships with Spark. For very large
    degrees of freedom the beta function's argument is too close to 1 for double precision, so a
    corrected normal approximation is more accurate.
    """
    dof = dof.cast("double")
    t_squared = statistic * statistic
    exact_p = _call_special_function(
        "Beta", "regularizedBeta", dof / (dof + t_squared), dof / 2, 0.5
    )
    z = F.abs(statistic) * (1 - 1 / (4 * dof)) / F.sqrt(1 + t_squared / (2 * dof))
    approx_p = normal_p_value(z)
    is_defined = statistic.isNotNull() & (dof > 0)
    return F.when(
        is_defined, F.when(dof < _NORMAL_APPROX_MIN_DOF, exact_p).otherwise(approx_p)
    )


def _call_special_function(
    class_name: str, method: str, *arguments: Column | float
) -> Column:
    call_args = [f"{_SPECIAL_FUNCTIONS_PACKAGE}.{class_name}", method, *arguments]
    return F.java_method(*map(F.lit, call_args)).cast("double")


def uniform_draw(seed: int, *keys: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) by hashing the seed and the keys.

    Unlike ``rand``, it is independent of row order and partitioning, so task retries are safe.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(2**53)


def poisson_draw(uniform: Column) -> Column:
    """Convert a uniform draw to a Poisson count with mean 1 by inverse transform sampling."""
    pmf = [math.exp(-1) / math.factorial(count) for count in range(_MAX_POISSON_COUNT)]
    return sum(
        (uniform >= cumulative_prob).cast("int") for cumulative_prob in accumulate(pmf)
    )
