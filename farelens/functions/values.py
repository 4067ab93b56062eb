"""Column expressions for validating, recoding and binning scalar values."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

Bounds = Mapping[str, tuple[float, float]]


def quoted(name: str) -> str:
    """Quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def all_of(conditions: Iterable[Column]) -> Column:
    """Return true where every condition holds."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Return true where at least one condition holds."""
    return reduce(operator.or_, conditions, F.lit(False))


def nan_to_null(name: str) -> Column:
    """Cast a numeric column to double and replace NaN with null."""
    return F.expr(f"nanvl(double({quoted(name)}), NULL)")


def is_within_bounds(bounds: Bounds) -> Column:
    """Return true where every column lies strictly between its bounds.

    Spark orders NaN above every number, so the upper bound rejects it.
    """
    return all_of(
        (F.col(name) > low) & (F.col(name) < high)
        for name, (low, high) in bounds.items()
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to an inclusive range, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def recode(name: str, labels: Mapping[object, object]) -> Column:
    """Replace the codes listed in ``labels``, leaving other values and nulls unchanged."""
    code = F.col(name)
    return F.coalesce(
        *[F.when(code == key, label) for key, label in labels.items()], code
    )


def label_flag(name: str, on: str, off: str, missing: str | None = None) -> Column:
    """Label a flag: ``on`` for 1, ``off`` for any other value and ``missing`` for null."""
    flag = F.col(name)
    return F.when(flag == 1, on).when(flag.isNotNull(), off).otherwise(missing)


def signed_log_bin(value: Column, bins_per_doubling: int) -> Column:
    """Return the bin index on a signed log scale, where bins are narrowest near zero.

    The log2 magnitude of a finite double is at most 1,024, which bounds the number of bins.
    """
    return F.floor(
        F.signum(value) * F.log2(F.abs(value.cast("double")) + 1) * bins_per_doubling
    )


def relative_width_bin(value: Column, bins_per_doubling: int) -> Column:
    """Return the bin index for bins of constant relative width, even for very small values.

    Zero has its own bin, and every nonzero double has a magnitude of at least 2^-1074.
    """
    shifted_log2 = F.when(
        value != 0, F.log2(F.abs(value.cast("double"))) + 1075
    ).otherwise(0)
    return F.floor(F.signum(value) * shifted_log2 * bins_per_doubling)
