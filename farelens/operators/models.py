"""Model formulas and tables of fitted models with one row per group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.values import quoted
from farelens.operators.cleaning import drop_missing
from farelens.operators.lookup import Lookup
from farelens.sources.workspace import materialize


@dataclass(frozen=True)
class Formula:
    """``response ~ feature + feature + ...``, always with an intercept."""

    response: str
    features: tuple[str, ...] = ()

    def __str__(self) -> str:
        return f"{self.response} ~ {' + '.join(self.features) or 1}"

    @property
    def columns(self) -> tuple[str, ...]:
        """The feature columns followed by the response column."""
        return (*self.features, self.response)

    @property
    def terms(self) -> tuple[str, ...]:
        """The coefficient names, in order."""
        return ("intercept", *self.features)

    def labelled(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Convert complete rows to a ``label`` and an array of unscaled ``features``."""
        features = F.array(*[F.col(name).cast("double") for name in self.features])
        return drop_missing(df, self.columns).select(
            *keep,
            F.col(self.response).cast("double").alias("label"),
            features.alias("features"),
        )

    def predictor(
        self, coefficients_col: str = "coefficients", offset: int = 0
    ) -> Column:
        """Build the linear predictor from a coefficient array, starting at index ``offset``.

        The result is null if the array is null or a feature is null or NaN.
        """
        factors = [
            "1D",
            *(f"nanvl(double({quoted(name)}), NULL)" for name in self.features),
        ]
        coefs = quoted(coefficients_col)
        return F.expr(
            " + ".join(f"{coefs}[{i}] * {x}" for i, x in enumerate(factors, offset))
        )


@dataclass(frozen=True)
class Models:
    """One fitted model per group.

    ``table`` holds the ``by`` columns, ``n``, and the arrays ``coefficients`` and ``std_errors``
    in the order of ``formula.terms``. The arrays are null for a group without a unique fit.
    """

    table: DataFrame
    formula: Formula
    by: Sequence[str]

    @cached_property
    def lookup(self) -> Lookup:
        """The models as a materialized lookup table, keyed by group."""
        return Lookup(self.table, self.by)

    def computed(self) -> Models:
        """Materialize the model table so that reusing it doesn't rescan the training data."""
        return replace(self, table=materialize(self.table))

    def score(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add each row's linear predictor from its group's model, preserving all rows.

        The new column is null if a feature is missing or the row's group has no model.
        """
        joined_df = self.lookup.attach(df, ["coefficients"])
        return joined_df.withColumn(output_col, self.formula.predictor()).drop(
            "coefficients"
        )

    def score_with_each(
        self, df: DataFrame, output_col: str = "prediction"
    ) -> DataFrame:
        """Score every row with every model, adding the model's ``by`` columns.

        The cost is O(rows * models), so use this only with few groups, such as years. Models are
        hashed into buckets and each row is replicated for every bucket. Rows are exploded
        map-side, so a downstream aggregate reduces them again before the shuffle.
        """
        models_df = self.computed().table.select(
            *self.by, "coefficients", F.lit(True).alias("_filled")
        )
        n_buckets = max(models_df.count(), 1)
        lookup = Lookup(
            models_df.withColumn("_slot", F.pmod(F.xxhash64(*self.by), n_buckets)),
            ["_slot"],
        )
        exploded_df = df.withColumn(
            "_slot", F.expr(f"explode(sequence(0L, {n_buckets - 1}))")
        )
        joined_df = (
            lookup.attach(exploded_df).filter("_filled").drop("_slot", "_filled")
        )
        return joined_df.withColumn(output_col, self.formula.predictor()).drop(
            "coefficients"
        )

    def coefficient_table(self) -> DataFrame:
        """Return ``term``, ``n``, ``estimate``, ``std_error`` and ``statistic`` (estimate / SE)."""
        terms = F.posexplode(F.lit(list(self.formula.terms))).alias("_position", "term")
        return self.table.select("*", terms).selectExpr(
            *map(quoted, self.by),
            "term",
            "n",
            "coefficients[_position] AS estimate",
            "std_errors[_position] AS std_error",
            "try_divide(coefficients[_position], std_errors[_position]) AS statistic",
        )

    def coefficient_columns(self, aliases: Mapping[str, str]) -> list[Column]:
        """Return one coefficient column of ``table`` per term, named by the term or its alias."""
        return [
            F.expr(f"coefficients[{i}] AS {quoted(aliases.get(term, term))}")
            for i, term in enumerate(self.formula.terms)
        ]
