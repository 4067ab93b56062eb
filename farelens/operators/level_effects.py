"""Additive models over categorical features, fitted with MLlib.

Each level of each factor (e.g. zone, hour or distance bucket) gets its own coefficient, so the
model can capture nonlinear effects. A ridge penalty shrinks the effects of rare levels towards
zero, and levels unseen in training have no effect. Feature hashing maps levels to a fixed-length
vector, so the model stays small even with dirty or high-cardinality columns.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.operators.newton import ConvergenceError
from farelens.sources.workspace import materialize

Scorer = Callable[[DataFrame, str], DataFrame]

HASHED_LEVELS = 2**14
# Fits typically reach MLlib's tolerance within dozens of iterations. Hitting this limit is treated
# as a convergence failure.
MAX_ITERATIONS = 2000
_SOLVER_SETTINGS = {
    "featuresCol": "_levels",
    "labelCol": "_label",
    "weightCol": "_weight",
    "predictionCol": "_prediction",
    "standardization": False,
}


@dataclass(frozen=True)
class LevelEffects:
    """An additive model defined by its factors and a regularization strength in pseudo-counts.

    The fit methods return a scorer that adds a named prediction column to a DataFrame. Predictions
    are null only if the training set was empty. Rows with identical levels are pre-aggregated
    before MLlib iterates over them. A fit that does not converge raises ``ConvergenceError``.
    """

    factors: Mapping[str, Column]
    prior_rows: float

    def fit_mean(self, training: DataFrame, response: Column) -> Scorer:
        """Fit a ridge regression to predict the mean of a numeric response."""
        weighted_df = training.groupBy(*self._levels()).agg(
            F.avg(response).alias("_label"), F.count("*").alias("_weight")
        )
        return self._fit(weighted_df, _ridge_regression, F.col("_prediction"))

    def fit_probability(self, training: DataFrame, outcome: Column) -> Scorer:
        """Fit a logistic regression to predict the probability of a binary outcome."""
        label = outcome.cast("double").alias("_label")
        weighted_df = training.groupBy(*self._levels(), label).agg(
            F.count("*").alias("_weight")
        )
        return self._fit(
            weighted_df, _logistic_regression, vector_to_array(F.col("_probability"))[1]
        )

    def _fit(
        self,
        weighted_df: DataFrame,
        make_estimator: Callable[[float, float], Estimator],
        prediction: Column,
    ) -> Scorer:
        weighted_df = materialize(weighted_df)
        mean, mean_square = (
            f"sum(_weight * pow(_label, {k})) / sum(_weight)" for k in (1, 2)
        )
        [(n_rows, min_label, max_label, label_stddev)] = weighted_df.selectExpr(
            "sum(_weight)",
            "min(_label)",
            "max(_label)",
            f"sqrt(abs({mean_square} - pow({mean}, 2)))",
        ).collect()
        if min_label == max_label:
            return lambda df, output_col: df.withColumn(
                output_col, F.lit(min_label).cast("double")
            )
        estimator = make_estimator(self.prior_rows / n_rows, label_stddev).setMaxIter(
            MAX_ITERATIONS
        )
        model = estimator.fit(self._hashed(weighted_df))
        if model.summary.totalIterations >= MAX_ITERATIONS:
            raise ConvergenceError(
                f"The loss still falls after {MAX_ITERATIONS} iterations."
            )

        def score(df: DataFrame, output_col: str) -> DataFrame:
            scored_df = model.transform(self._hashed(df.select("*", *self._levels())))
            return scored_df.select(*df.columns, prediction.alias(output_col))

        return score

    def _levels(self) -> list[Column]:
        return [level.alias(f"_level_{name}") for name, level in self.factors.items()]

    def _hashed(self, df: DataFrame) -> DataFrame:
        input_cols = [f"_level_{name}" for name in self.factors]
        hasher = FeatureHasher(
            numFeatures=HASHED_LEVELS, inputCols=input_cols, outputCol="_levels"
        )
        return hasher.setCategoricalCols(input_cols).transform(df)


def _ridge_regression(prior_share: float, spread: float) -> Estimator:
    # MLlib divides the penalty by the label's standard deviation.
    return LinearRegression(
        regParam=prior_share * spread, solver="l-bfgs", **_SOLVER_SETTINGS
    )


def _logistic_regression(prior_share: float, spread: float) -> Estimator:
    # Each row contributes about p(1 - p), the label's variance, to the Hessian of the loss.
    output_cols = {"probabilityCol": "_probability", "rawPredictionCol": "_log_odds"}
    return LogisticRegression(
        regParam=prior_share * spread**2, **output_cols, **_SOLVER_SETTINGS
    )
