"""Per-group evaluation metrics for predictions.

The classification metrics take pre-aggregated rows with a frequency weight ``n``. Add
``F.lit(1).alias("n")`` to unaggregated rows. Rows without a prediction are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.values import quoted
from farelens.operators.distribution import SKETCH_ACCURACY
from farelens.operators.running import running_totals

_AUC_QUANTILES = 1_000


def regression_errors(
    df: DataFrame, by: Sequence[str], label_col: str, prediction_col: str = "prediction"
) -> DataFrame:
    """Return ``n``, ``rmse``, ``mae``, ``mean_prediction`` and ``mean_actual``.

    ``n`` and ``mean_actual`` cover all rows; the other metrics cover rows with a prediction.
    """
    error = F.col(label_col) - F.col(prediction_col)
    return df.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        F.avg(prediction_col).alias("mean_prediction"),
        F.avg(label_col).alias("mean_actual"),
    )


def class_report(
    counts_df: DataFrame,
    by: Sequence[str],
    label_col: str,
    classes: Sequence[object] = (),
) -> DataFrame:
    """Compare ``prediction`` with the label and return one row of metrics per true class.

    Returns ``n``, ``n_correct``, ``class_precision`` (0 for a class that is never predicted),
    ``class_recall`` and ``class_f1``. For each of ``classes``, ``n_as_<class>`` counts the rows
    predicted as that class.
    """
    confusion_df = (
        counts_df.dropna(subset=[label_col, "prediction"])
        .groupBy(*by, F.col(label_col).alias("_truth"), "prediction")
        .agg(F.sum("n").alias("_rows"))
    )
    # Each confusion matrix cell counts towards both its true class and its predicted class.
    both_classes = F.array_distinct(F.array("_truth", "prediction"))
    exploded_df = confusion_df.withColumn(label_col, F.explode(both_classes))
    is_actual = F.col("_truth") == F.col(label_col)
    is_predicted = F.col("prediction") == F.col(label_col)

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("_rows")).otherwise(0))

    class_counts = exploded_df.groupBy(*by, label_col).agg(
        count_where(is_actual).alias("n"),
        *[
            count_where(is_actual & (F.col("prediction") == c)).alias(f"n_as_{c}")
            for c in classes
        ],
        count_where(is_actual & is_predicted).alias("n_correct"),
        count_where(is_predicted).alias("n_predicted"),
    )
    return class_counts.filter("n > 0").selectExpr(
        "*",
        "coalesce(try_divide(n_correct, n_predicted), 0D) AS class_precision",
        "n_correct / n AS class_recall",
        "2 * n_correct / (n + n_predicted) AS class_f1",
    )


def weighted_metrics(
    counts_df: DataFrame, by: Sequence[str], label_col: str
) -> DataFrame:
    """Return accuracy and support-weighted F1, precision and recall."""
    return (
        class_report(counts_df, by, label_col)
        .groupBy(*by)
        .agg(
            F.expr("sum(n_correct) / sum(n) AS accuracy"),
            F.expr("sum(n * class_f1) / sum(n) AS f1"),
            F.expr("sum(n * class_precision) / sum(n) AS weighted_precision"),
            F.expr("sum(n * class_recall) / sum(n) AS weighted_recall"),
        )
    )


def roc_curve(
    counts_df: DataFrame,
    by: Sequence[str],
    score_col: str,
    label_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one ROC point per distinct score and ``keep`` value, without binning.

    ``positives`` and ``negatives`` count the rows at each point. ``true_positives`` and
    ``false_positives`` count the rows at or above its score. ``tpr`` and ``fpr`` are the
    corresponding rates, null if the class is empty.
    """
    points = (
        counts_df.dropna(subset=[score_col, label_col])
        .groupBy(*by, *keep, score_col)
        .agg(
            F.expr(f"sum(if({quoted(label_col)}, n, 0)) AS positives"),
            F.expr(f"sum(if({quoted(label_col)}, 0, n)) AS negatives"),
        )
        .withColumn("_descending", -F.col(score_col))
    )
    return running_totals(
        points, by, "_descending", ["positives", "negatives"]
    ).selectExpr(
        *map(quoted, [*by, *keep, score_col]),
        "positives",
        "negatives",
        "positives_through AS true_positives",
        "negatives_through AS false_positives",
        "try_divide(positives_through, positives_total) AS tpr",
        "try_divide(negatives_through, negatives_total) AS fpr",
    )


def area_under_curve() -> Column:
    """Aggregate the points of a ``roc_curve`` with distinct scores into the exact AUC.

    The AUC is the fraction of positive-negative pairs in which the positive scores higher, with
    ties counting half. It is null if there are no such pairs.
    """
    u_statistic = "sum(negatives * (true_positives - positives / 2))"
    return F.expr(f"try_divide({u_statistic}, double(sum(positives)) * sum(negatives))")


def exact_auc(
    counts_df: DataFrame, by: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Return each group's exact area under the ROC curve as ``auc``."""
    curve = roc_curve(counts_df, by, score_col, label_col)
    return curve.groupBy(*by).agg(area_under_curve().alias("auc"))


def estimate_auc(
    df: DataFrame, by: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Estimate the area under the ROC curve from unaggregated rows, to within about 0.0015.

    Each class is summarised by 1,000 evenly spaced score quantiles from a mergeable sketch.
    Unlike with equal-width bins, the error is rank-based and so unaffected by extreme scores.
    Returns ``auc`` and exact ``negatives`` and ``positives`` counts, which include unscored rows.
    """
    percentiles = ", ".join(
        f"{(i + 0.5) / _AUC_QUANTILES}D" for i in range(_AUC_QUANTILES)
    )
    quantiles = F.percentile_approx(
        score_col, F.expr(f"array({percentiles})"), SKETCH_ACCURACY
    )
    class_stats = df.groupBy(*by, label_col).agg(
        F.count("*").alias("n"), quantiles.alias("_scores")
    )

    is_positive = quoted(label_col)
    points = (
        class_stats.select("*", F.explode_outer("_scores").alias("_score"))
        .groupBy(*by, "_score")
        .agg(
            F.expr(f"count(_score) FILTER (WHERE {is_positive}) AS positives"),
            F.expr(f"count(_score) FILTER (WHERE NOT {is_positive}) AS negatives"),
            F.expr(f"max(if({is_positive}, n, 0)) AS _all_positives"),
            F.expr(f"max(if(NOT {is_positive}, n, 0)) AS _all_negatives"),
        )
    )
    # A window is safe here because each group has at most 2,000 points.
    window = Window.partitionBy(*by).orderBy(F.desc("_score"))
    return (
        points.withColumn("true_positives", F.sum("positives").over(window))
        .groupBy(*by)
        .agg(
            F.max("_all_negatives").alias("negatives"),
            F.max("_all_positives").alias("positives"),
            area_under_curve().alias("auc"),
        )
    )
