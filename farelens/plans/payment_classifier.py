"""Cash versus card classification based on a trip's total amount.

Each fleet's classifier is fitted on its card and cash training trips. It predicts one of these two
classes for every test trip, so trips with other payment types always count as misclassified.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.probability import sigmoid
from farelens.operators.counts import materialize_counts
from farelens.operators.logistic import (
    classify,
    fit_logistic,
    fit_logistic_counts,
    fit_multinomial,
)
from farelens.operators.metrics import (
    class_report,
    exact_auc,
    roc_curve,
    weighted_metrics,
)
from farelens.operators.models import Formula, Models
from farelens.operators.reshape import fill_grid
from farelens.plans.fleets import (
    CARD,
    CASH,
    DISPUTE,
    FLEETS,
    MIN_TRIPS_PER_MODEL,
    NO_CHARGE,
    read_trips,
    format_probability,
    prepare_study_trips,
    with_cash_label,
)

FORMULA = Formula("is_cash", ("total_amount",))
CALIBRATION_BANDS = 10

_SLOPE_NAME = {"total_amount": "slope"}


def predict_payment(trips: DataFrame, models: Models) -> DataFrame:
    """Add the ``log_odds`` and ``probability`` of cash, and the payment type ``prediction``."""
    return classify(trips, models, (CARD, CASH))


class PaymentClassifier:
    """Per-fleet logistic regression classifiers for cash versus card payments.

    A single scan aggregates the study trips into counts by fleet, split, total amount and payment
    type. Fitting and all evaluations reuse those counts.
    """

    def __init__(self, trips: DataFrame, fleets: Sequence[str] = FLEETS) -> None:
        counts = materialize_counts(
            trips, ["fleet", "is_training", "total_amount", "payment_type"]
        )
        self._levels = {"fleet": fleets}
        self._counts = with_cash_label(counts)
        train_counts = self._counts.filter("is_training AND is_cash IS NOT NULL")
        self.models = fit_logistic_counts(train_counts, FORMULA, ["fleet"])

    def summary(self) -> DataFrame:
        """Return each classifier's goodness-of-fit statistics on the training set."""
        model_stats = self.models.table.withColumnRenamed("n_true", "n_cash")
        summary = fill_grid(model_stats, self._levels, ["n", "n_cash", "iterations"])
        return summary.fillna({"converged": False}).drop("coefficients", "std_errors")

    def scored_tests(self) -> DataFrame:
        """Return the aggregated test set with predictions, excluding fleets without a model."""
        predictions = predict_payment(
            self._counts.filter("NOT is_training"), self.models
        )
        return predictions.filter("prediction IS NOT NULL")

    def auc(self) -> DataFrame:
        """Return each fleet's ROC AUC on its card and cash test trips."""
        auc_scores = exact_auc(self.scored_tests(), ["fleet"], "log_odds", "is_cash")
        return fill_grid(auc_scores, self._levels)

    def class_metrics(self) -> DataFrame:
        """Return each fleet's accuracy and weighted F1, precision and recall on the test set."""
        metrics = weighted_metrics(self.scored_tests(), ["fleet"], "payment_type")
        return fill_grid(metrics, self._levels)

    def results(self) -> DataFrame:
        """Return each classifier's 'intercept', 'slope' and test metrics in long format."""
        coefficients = self.models.table.select(
            "fleet", *self.models.coefficient_columns(_SLOPE_NAME)
        )
        results = coefficients.join(self.auc(), "fleet", "right").join(
            self.class_metrics(), "fleet"
        )
        labelled = results.withColumn("model", F.lit("payment"))
        return labelled.unpivot(["fleet", "model"], None, "item", "value")


def _fit_classifier(spark: SparkSession, data_dir: str) -> PaymentClassifier:
    return PaymentClassifier(prepare_study_trips(read_trips(spark, data_dir)))


def _fit_classifier_train_only(spark: SparkSession, data_dir: str) -> PaymentClassifier:
    return PaymentClassifier(
        prepare_study_trips(read_trips(spark, data_dir)).filter("is_training")
    )


def payment_classifier_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients and five test metrics of each fleet's payment classifier."""
    return _fit_classifier(spark, data_dir).results()


def payment_classifier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training deviance, null deviance and AIC of each fleet's classifier."""
    return _fit_classifier_train_only(spark, data_dir).summary()


def payment_classifier_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log-odds coefficients and standard errors of each fleet's classifier."""
    return _fit_classifier_train_only(spark, data_dir).models.coefficient_table()


def payment_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fleet's exact ROC AUC on the test set."""
    return _fit_classifier(spark, data_dir).auc()


def payment_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fleet's classification accuracy on the test set."""
    return _fit_classifier(spark, data_dir).class_metrics().select("fleet", "accuracy")


def payment_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fleet's test F1 score, weighted by class support."""
    return _fit_classifier(spark, data_dir).class_metrics().select("fleet", "f1")


def payment_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fleet's test precision, weighted by class support."""
    return (
        _fit_classifier(spark, data_dir)
        .class_metrics()
        .select("fleet", "weighted_precision")
    )


def payment_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fleet's test recall, weighted by class support."""
    return (
        _fit_classifier(spark, data_dir)
        .class_metrics()
        .select("fleet", "weighted_recall")
    )


def holdout_payment_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cash probability and predicted payment type for each test trip."""
    trips = prepare_study_trips(read_trips(spark, data_dir))
    models = PaymentClassifier(trips.filter("is_training")).models
    probability = format_probability(F.col("probability")).alias("probability")
    predictions = predict_payment(trips.filter("NOT is_training"), models)
    return predictions.select(
        "fleet", "record_id", "payment_type", probability, "prediction"
    )


def payment_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test confusion matrix counts, precision, recall and F1 per true payment type."""
    predictions = _fit_classifier(spark, data_dir).scored_tests()
    report = class_report(predictions, ["fleet"], "payment_type", (CARD, CASH))
    return report.drop("n_correct", "n_predicted")


def payment_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full test ROC curve for threshold selection, with one point per total amount."""
    predictions = _fit_classifier(spark, data_dir).scored_tests()
    curve = roc_curve(
        predictions, ["fleet"], "log_odds", "is_cash", keep=["total_amount"]
    )
    threshold = format_probability(sigmoid(F.col("log_odds"))).alias("threshold")
    metric_cols = ["true_positives", "false_positives", "tpr", "fpr"]
    return curve.select("fleet", "total_amount", threshold, *metric_cols)


def payment_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the predicted cash probability with the observed rate in ten equal-width bins."""
    predictions = (
        _fit_classifier(spark, data_dir).scored_tests().filter("is_cash IS NOT NULL")
    )
    bin_index = F.expr(
        f"least(int(probability * {CALIBRATION_BANDS}), {CALIBRATION_BANDS - 1})"
    )
    return predictions.groupBy("fleet", bin_index.alias("band")).agg(
        F.expr("sum(n) AS n"),
        F.expr("sum(n * probability) / sum(n) AS mean_probability"),
        F.expr("sum(if(is_cash, n, 0)) / sum(n) AS cash_share"),
    )


def zone_payment_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate payment classifier to convergence for each fleet and pickup zone.

    A zone with enough trips has status 'no_fit' if and only if its card and cash totals don't
    overlap (separation). If a solution exists but totals near the limits of a double prevent the
    solver from finding it, the status is 'solver_failed'.
    """
    group_keys = ["fleet", "pickup_zone_id"]
    trips = with_cash_label(
        read_trips(spark, data_dir).filter("pickup_zone_id IS NOT NULL")
    )
    models = fit_logistic(
        trips, FORMULA, group_keys, MIN_TRIPS_PER_MODEL, allow_failures=True
    )
    status = (
        F.when(F.col("n") < MIN_TRIPS_PER_MODEL, "too_few")
        .when(F.col("failed"), "solver_failed")
        .when(F.col("converged"), "fitted")
        .otherwise("no_fit")
    )
    return models.table.select(
        *group_keys,
        "n",
        F.col("n_true").alias("n_cash"),
        status.alias("status"),
        *models.coefficient_columns(_SLOPE_NAME),
        "deviance",
    )


def payment_multinomial_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multinomial model of all four payment types on total amount, with card as reference."""
    trips = prepare_study_trips(read_trips(spark, data_dir))
    formula = Formula("payment_type", FORMULA.features)
    models = fit_multinomial(
        trips, formula, ["fleet"], (CARD, CASH, NO_CHARGE, DISPUTE)
    )
    return models.table.select(
        *models.by, "n", *models.coefficient_columns(_SLOPE_NAME)
    )
