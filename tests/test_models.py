"""Tests for per-group model fitting and evaluation against hand calculations, NumPy and MLlib."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
    RegressionEvaluator,
)
from pyspark.ml.feature import RFormula
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import functions as F

from farelens.operators import metrics
from farelens.operators.counts import materialize_counts
from farelens.operators.level_effects import LevelEffects
from farelens.operators.linear import (
    fit_linear,
    add_influence_measures,
    significance_table,
)
from farelens.operators.logistic import (
    binomial_objective,
    classify,
    fit_logistic,
    fit_multinomial,
)
from farelens.operators.models import Formula
from farelens.operators.moments import compute_moments, pool
from farelens.operators.newton import GROUPS_SETTING, ConvergenceError, minimize
from farelens.operators.robust import fit_huber
from farelens.operators.validation import bootstrap_linear, slope_within_strata
from farelens.session import session_setting
from tests.support import NAN, assert_rows, frame, pairwise_auc, collect_rows

ONE_FEATURE_FORMULA = Formula("y", ("x",))
TWO_FEATURE_FORMULA = Formula("y", ("x", "z"))


def make_grouped_df(spark, columns, rows_by_group):
    rows = [
        (name, *row) for name, group_rows in rows_by_group.items() for row in group_rows
    ]
    return frame(spark, f"g string, {columns}", rows)


def coefficients(models):
    return {row.g: row.coefficients for row in models.table.collect()}


@pytest.fixture(scope="module")
def noisy(spark):
    rng = np.random.default_rng(2)
    x = rng.lognormal(size=400)
    z = rng.integers(1, 6, 400)
    w = rng.normal(1e6, 1, 400)
    y = 1 + 0.5 * x + 0.05 * z + rng.normal(size=400) * np.sqrt(x)
    labels = np.digitize(y, [1, 2])
    rows = zip(x, z, w, y, (labels > 1).tolist(), labels, strict=True)
    columns = "x double, z int, w double, y double, high boolean, kind int"
    return make_grouped_df(spark, columns, {"all": rows})


def to_mllib_features(df, formula):
    return RFormula(formula=str(formula)).fit(df).transform(df)


def test_labels_and_features_match_mllib(noisy):
    expected_df = to_mllib_features(noisy, TWO_FEATURE_FORMULA).select(
        "label", vector_to_array("features")
    )
    assert_rows(TWO_FEATURE_FORMULA.labelled(noisy), collect_rows(expected_df))


def test_linear_regression_matches_hand_calculation(spark):
    points = [(1, 2), (2, 4), (3, 5), (4, 4), (5, 5), (6, None)]
    df = make_grouped_df(spark, "x int, y int", {"a": points})
    assert_rows(
        significance_table(fit_linear(df, ONE_FEATURE_FORMULA, ["g"])),
        [
            ("a", "intercept", 5, 2.2, 0.938083, 2.345208, 0.100743),
            ("a", "x", 5, 0.6, 0.282843, 2.121320, 0.124027),
        ],
        tolerance=1e-5,
    )


def test_least_squares_matches_mllib(noisy):
    mllib_model = LinearRegression(solver="normal").fit(
        to_mllib_features(noisy, TWO_FEATURE_FORMULA)
    )
    models = fit_linear(noisy, TWO_FEATURE_FORMULA, ["g"])
    summary = mllib_model.summary
    columns = [
        *mllib_model.coefficients,
        mllib_model.intercept,
    ], summary.coefficientStandardErrors
    expected = zip(
        ("x", "z", "intercept"), *columns, summary.tValues, summary.pValues, strict=True
    )
    assert_rows(significance_table(models).drop("g", "n"), expected)

    errors = metrics.regression_errors(models.score(noisy), ["g"], "y").first()
    assert errors.rmse == pytest.approx(
        RegressionEvaluator().evaluate(summary.predictions)
    )
    assert errors.mae == pytest.approx(summary.meanAbsoluteError)
    assert models.table.first().r_squared == pytest.approx(summary.r2)


def test_three_feature_fit_is_stable_with_large_feature_mean(noisy):
    data = noisy.select("x", "z", "w", "y").toArrow().to_pandas().to_numpy()
    centered = data - data.mean(axis=0)
    expected_slopes = np.linalg.lstsq(centered[:, :3], centered[:, 3])[0]
    coefs = coefficients(fit_linear(noisy, Formula("y", ("x", "z", "w")), ["g"]))["all"]
    assert coefs[1:] == pytest.approx(expected_slopes.tolist(), rel=1e-7)


def test_linear_regression_handles_rank_deficient_and_exact_fits(spark):
    groups = {
        "constant": [(0.1, i, i % 3) for i in range(50)],
        "dependent": [(0.1 * i + 7, i, i % 3) for i in range(50)],
        "two rows": [(1, 1, 1), (2, 5, 3)],
        "three rows": [(0, 0, 1), (1, 0, 3), (0, 1, 4)],
        "perfect": [(0.1 * i, i % 3, 1 + 0.2 * i + 3 * (i % 3)) for i in range(50)],
    }
    df = make_grouped_df(spark, "x double, z int, y double", groups).repartition(7)
    assert_rows(
        fit_linear(df, TWO_FEATURE_FORMULA, ["g"]).table.select(
            "g", "coefficients", "std_errors", "rmse"
        ),
        [
            ("constant", None, None, None),
            ("dependent", None, None, None),
            ("two rows", None, None, None),
            ("three rows", [1.0, 2.0, 3.0], [None, None, None], 0.0),
            ("perfect", [1.0, 2.0, 3.0], [0.0, 0.0, 0.0], 0.0),
        ],
    )


def test_scoring_preserves_rows_with_missing_feature_or_model(spark):
    models = fit_linear(
        make_grouped_df(spark, "x double, y double", {"a": [(0, 1), (1, 3)]}),
        ONE_FEATURE_FORMULA,
        ["g"],
    )
    scoring_df = make_grouped_df(
        spark, "x double", {"a": [(-2,), (-2,), (None,), (NAN,)], "b": [(1,)]}
    )
    assert_rows(
        models.score(scoring_df).drop("x"),
        [("a", -3.0), ("a", -3.0), ("a", None), ("a", None), ("b", None)],
    )


@pytest.mark.parametrize(
    ("fit", "response"), [(fit_linear, "y"), (fit_logistic, "high")]
)
def test_ungrouped_fit_matches_single_group_fit(noisy, fit, response):
    formula = Formula(response, TWO_FEATURE_FORMULA.features)
    single_group_df = fit(noisy, formula, ["g"]).score(noisy)
    assert_rows(fit(noisy, formula).score(noisy), collect_rows(single_group_df))


def test_pooled_moments_match_full_dataset_moments(noisy):
    partial_moments_df = compute_moments(
        noisy, TWO_FEATURE_FORMULA.columns, ["g", "kind"]
    )
    assert_rows(
        pool(partial_moments_df, TWO_FEATURE_FORMULA.columns, ["g"]),
        collect_rows(compute_moments(noisy, TWO_FEATURE_FORMULA.columns, ["g"])),
    )


def test_cooks_distance_matches_leave_one_out_refit(noisy):
    pdf = (
        add_influence_measures(noisy, fit_linear(noisy, TWO_FEATURE_FORMULA, ["g"]))
        .toArrow()
        .to_pandas()
    )
    design = np.c_[np.ones(400), pdf.x, pdf.z]
    y = pdf.y.to_numpy()
    coefs, (rss,), *_ = np.linalg.lstsq(design, y)
    for index in (0, pdf.cooks_distance.idxmax()):
        refit_coefs = np.linalg.lstsq(np.delete(design, index, 0), np.delete(y, index))[
            0
        ]
        sum_squared_diff = np.sum((design @ (coefs - refit_coefs)) ** 2)
        assert pdf.cooks_distance[index] == pytest.approx(
            sum_squared_diff / (3 * rss / 397)
        )


def test_slope_within_strata_matches_dummy_variable_regression(noisy):
    pdf = noisy.toArrow().to_pandas()
    design = np.c_[pdf.x, np.eye(5)[pdf.z - 1]]
    coefs, (rss,), *_ = np.linalg.lstsq(design, pdf.y)
    std_error = math.sqrt(rss / 394 * np.linalg.inv(design.T @ design)[0, 0])
    pooled_slope = np.polyfit(pdf.x, pdf.y, 1)[0]
    actual_df = slope_within_strata(noisy, "y", "x", ["g"], ["z"])
    assert_rows(actual_df, [("all", 400, 5, pooled_slope, coefs[0], std_error)])


@pytest.mark.parametrize("copies", [1, 25])
def test_bootstrap_standard_errors_approximate_sandwich_estimator(noisy, copies):
    pdf = noisy.toArrow().to_pandas()
    design = np.c_[np.ones(400), pdf.x, pdf.z]
    coefs = np.linalg.lstsq(design, pdf.y)[0]
    influence = np.linalg.pinv(design) * (pdf.y.to_numpy() - design @ coefs)
    sandwich_errors = np.sqrt((influence**2).sum(axis=1) / copies)

    df = noisy.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))
    actual_df = bootstrap_linear(
        df, TWO_FEATURE_FORMULA, ["g"], resamples=200, seed=3
    ).table
    shuffled_df = bootstrap_linear(
        df.repartition(5), TWO_FEATURE_FORMULA, ["g"], resamples=200, seed=3
    ).table
    [(_, n, estimates, std_errors)] = result = collect_rows(actual_df)
    assert (n, estimates) == (400 * copies, pytest.approx(coefs.tolist()))
    assert std_errors == pytest.approx(sandwich_errors.tolist(), rel=0.2)
    assert_rows(shuffled_df, result)


def test_logistic_regression_matches_hand_calculation(spark):
    outcomes = (
        [(0, False)] * 3 + [(0, True), (1, False)] + [(1, True)] * 3 + [(1, None)]
    )
    models = fit_logistic(
        make_grouped_df(spark, "x int, y boolean", {"a": outcomes}),
        ONE_FEATURE_FORMULA,
        ["g"],
    )
    assert_rows(
        models.table.select(
            "n", "coefficients", "std_errors", "deviance", "null_deviance"
        ),
        [
            (
                8,
                [-math.log(3), 2 * math.log(3)],
                [1.154701, 1.632993],
                8.997362,
                11.090355,
            )
        ],
        tolerance=1e-6,
    )
    scoring_df = make_grouped_df(
        spark, "x int", {"a": [(0,), (1,), (None,)], "b": [(1,)]}
    )
    assert_rows(
        classify(scoring_df, models, ("no", "yes")).select("probability", "prediction"),
        [(0.25, "no"), (0.75, "yes"), (None, None), (None, None)],
    )


def test_logistic_regression_matches_mllib(noisy):
    formula = Formula("high", TWO_FEATURE_FORMULA.features)
    estimator = GeneralizedLinearRegression(family="binomial", tol=1e-10)
    mllib_model = estimator.fit(to_mllib_features(noisy, formula))
    estimates = [*mllib_model.coefficients, mllib_model.intercept]
    std_errors = mllib_model.summary.coefficientStandardErrors
    actual_df = fit_logistic(noisy, formula, ["g"]).coefficient_table()
    expected = zip(("x", "z", "intercept"), estimates, std_errors, strict=True)
    assert_rows(actual_df.select("term", "estimate", "std_error"), expected)


def test_logistic_regression_requires_class_overlap_and_full_rank(spark):
    grid = [(x, z) for x in range(5) for z in range(5)]
    separable_rows = [(x, z, x + z > 4) for x, z in grid]
    overlapping_rows = [(x, z, (x + 2 * z) % 3 == 0 or x > 3) for x, z in grid]
    degenerate_groups = {
        "one class": [(x, z, True) for x, z in grid],
        "constant": [(x, 1, y) for x, _, y in overlapping_rows],
        "dependent": [(2 * z + 1, z, y) for _, z, y in overlapping_rows],
        "split by one feature": [(x, z, x > 2) for x, z in grid],
        "split diagonally": separable_rows,
        "split but for ties": [*separable_rows, (2, 2, True), (1, 3, True)],
    }
    estimable_groups = {
        "barely overlapping": [*separable_rows, (1.99, 2, True)],
        "absurd reading on the right side": [*overlapping_rows, (1e9, 1, True)],
        "reading near the limit of a double's digits": [
            *overlapping_rows,
            (1e15, 1, True),
        ],
        "absurd reading on the wrong side": [*overlapping_rows, (1e6, 1, False)],
    }
    df = make_grouped_df(
        spark, "x double, z int, y boolean", degenerate_groups | estimable_groups
    )
    coefs_by_group = coefficients(fit_logistic(df, TWO_FEATURE_FORMULA, ["g"]))
    assert {name for name, coefs in coefs_by_group.items() if coefs} == set(
        estimable_groups
    )
    for name, group_rows in estimable_groups.items():
        data = np.array(group_rows, dtype=float)
        design = np.c_[np.ones(len(data)), data[:, :2]]
        probs = (1 + np.tanh(design @ coefs_by_group[name] / 2)) / 2
        assert design.T @ (data[:, 2] - probs) == pytest.approx([0, 0, 0], abs=1e-6)


def test_logistic_regression_converges_or_reports_failure_on_extreme_outliers(spark):
    rng = np.random.default_rng(6)
    totals = rng.lognormal(2.5, 0.6, 200)
    inliers = list(
        zip(totals.tolist(), (rng.logistic(size=200) > totals / 10 - 1).tolist())
    )
    outliers = [
        (1e30, False),
        (1e30, True),
        (-1e30, True),
        (1e100, False),
        (1e300, False),
    ]
    groups = {str(row): [*inliers, row] for row in outliers} | {"usual": inliers}
    df = make_grouped_df(
        spark, "x double, y boolean", groups | {"apart": [(1, True), (1e30, False)]}
    )

    models = fit_logistic(df, ONE_FEATURE_FORMULA, ["g"], allow_failures=True)
    coefs_by_group = coefficients(models)
    base_rate = np.mean([label for _, label in inliers])
    for consistent_group in ("(1e+30, False)", "(-1e+30, True)", "(1e+100, False)"):
        assert coefs_by_group[consistent_group] == pytest.approx(
            coefs_by_group["usual"]
        )
    assert coefs_by_group["(1e+30, True)"] == pytest.approx(
        [math.log(base_rate / (1 - base_rate)), 0]
    )
    assert coefs_by_group["apart"] is None
    assert_rows(models.table.where("failed").select("g"), [("(1e+300, False)",)])
    with pytest.raises(ConvergenceError, match="1e\\+300"):
        fit_logistic(df.where("g LIKE '%300%'"), ONE_FEATURE_FORMULA, ["g"])


def test_fit_raises_convergence_error_at_iteration_limit(noisy, monkeypatch):
    monkeypatch.setattr("farelens.operators.newton.MAX_PASSES", 2)
    monkeypatch.setattr("farelens.operators.level_effects.MAX_ITERATIONS", 2)
    effects = LevelEffects({"z": F.col("z"), "x": F.floor("x")}, prior_rows=1)
    for fit in (
        lambda: fit_huber(noisy, TWO_FEATURE_FORMULA, ["g"], threshold=0.1),
        lambda: fit_logistic(
            noisy, Formula("high", TWO_FEATURE_FORMULA.features), ["g"]
        ),
        lambda: fit_multinomial(noisy, Formula("kind", ("x",)), ["g"], (0, 1, 2)),
        lambda: effects.fit_mean(noisy, F.col("y")),
        lambda: effects.fit_probability(noisy, F.col("high")),
    ):
        with pytest.raises(ConvergenceError):
            fit()


def test_minimize_converges_despite_rounding_noise_in_loss(noisy):
    formula = Formula("high", ("x",))
    objective = binomial_objective(formula)

    def compute_noisy_loss(log_odds):
        loss = objective.loss(log_odds)
        return loss._replace(value=loss.value * (1 + 1e-6 * F.sin(log_odds * 1e12)))

    counts_df = materialize_counts(noisy, ["z", *formula.columns])
    groups_df = counts_df.groupBy("z").agg(
        *objective.group_facts(), F.lit([0.0, 0.0]).alias("start")
    )
    actual_df = minimize(
        counts_df, groups_df, ["z"], replace(objective, loss=compute_noisy_loss)
    )
    expected_df = fit_logistic(noisy, formula, ["z"]).table.select("z", "coefficients")
    assert_rows(
        actual_df.where("converged AND iterations < 10").select("z", "best"),
        collect_rows(expected_df),
    )


def test_blockwise_fit_matches_single_block_fit(spark, noisy):
    df = noisy.withColumn("g", F.nullif(F.col("z"), F.lit(1)))
    formula = Formula("high", ("x",))
    single_block_df = fit_logistic(df, formula, ["g"]).table
    with session_setting(spark, GROUPS_SETTING, 4):
        blockwise_df = fit_logistic(df, formula, ["g"]).table
    assert single_block_df.where("converged").count() == 5
    assert_rows(blockwise_df, collect_rows(single_block_df))


def test_multinomial_regression_matches_mllib(noisy):
    formula = Formula("kind", ("x",))
    mllib_model = LogisticRegression(family="multinomial", tol=1e-12).fit(
        to_mllib_features(noisy, formula)
    )
    coefs = np.c_[
        mllib_model.interceptVector.toArray(), mllib_model.coefficientMatrix.toArray()
    ]
    actual_df = fit_multinomial(noisy, formula, ["g"], (0, 1, 2, 9)).table
    expected = enumerate((coefs - coefs[0]).tolist())
    assert_rows(actual_df.select("kind", "coefficients"), expected, tolerance=1e-5)


def test_multinomial_regression_handles_degenerate_groups(spark):
    groups = {
        "base only": [(1, 1), (2, 1)],
        "no base": [(1, 2), (2, 3), (3, 2)],
        "one class apart": [(1, 1), (2, 2), (3, 1), (9, 3)],
    }
    models_df = fit_multinomial(
        make_grouped_df(spark, "x int, y int", groups),
        ONE_FEATURE_FORMULA,
        ["g"],
        (1, 2, 3),
    ).table
    assert models_df.count() == 6
    fitted_df = models_df.where("coefficients IS NOT NULL").select("g", "coefficients")
    assert_rows(fitted_df, [("base only", [0.0, 0.0])])


def test_huber_regression_converges_across_noise_scales(spark):
    rng = np.random.default_rng(4)
    design = np.c_[np.ones(40), rng.lognormal(size=40), rng.integers(1, 5, 40)]
    design[0, 1] = 5000
    responses = {
        str(scale): 2 + rng.standard_t(2, 40) * scale for scale in (0.1, 3, 1000)
    }
    groups = {name: np.c_[design[:, 1:], y].tolist() for name, y in responses.items()}
    groups["dependent"] = [(i, 2 * i, i % 3) for i in range(9)]
    df = make_grouped_df(spark, "x double, z double, y double", groups)
    coefs_by_group = coefficients(
        fit_huber(df, TWO_FEATURE_FORMULA, ["g"], threshold=1.0)
    )
    assert coefs_by_group["dependent"] is None
    for name, y in responses.items():
        gradient = design.T @ np.clip(y - design @ coefs_by_group[name], -1, 1)
        assert gradient == pytest.approx([0, 0, 0], abs=1e-6)


def test_metrics_match_hand_calculation(spark):
    scores = [
        (0.1, False, 1),
        (0.4, False, 1),
        (0.4, True, 1),
        (0.8, True, 1),
        (None, True, 1),
    ]
    scored_df = frame(spark, "score double, y boolean, n int", scores)
    assert_rows(metrics.exact_auc(scored_df, [], "score", "y"), [(0.875,)])
    assert_rows(metrics.exact_auc(scored_df.where("y"), [], "score", "y"), [(None,)])

    confusion_counts = [
        (1, 1, 2),
        (1, 2, 1),
        (2, 2, 1),
        (2, 1, 1),
        (3, 1, 1),
        (3, None, 9),
    ]
    predictions_df = frame(spark, "y int, prediction int, n int", confusion_counts)
    actual_df = metrics.weighted_metrics(predictions_df, [], "y")
    assert_rows(actual_df, [(0.5, 0.452381, 0.416667, 0.5)], tolerance=1e-5)


def test_metrics_match_mllib(noisy, as_if_large):
    df = noisy.selectExpr(
        "high",
        "double(kind) label",
        "double(x > 1) prediction",
        "rint(x * 5) score",
        "1 AS n",
    )
    metric_names = ("accuracy", "f1", "weightedPrecision", "weightedRecall")
    expected = tuple(
        MulticlassClassificationEvaluator(metricName=n).evaluate(df)
        for n in metric_names
    )
    assert_rows(metrics.weighted_metrics(df, [], "label"), [expected])

    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    expected_auc = evaluator.evaluate(
        df.withColumn("label", F.col("high").cast("double"))
    )
    assert_rows(metrics.exact_auc(df, [], "score", "high"), [(expected_auc,)])


@pytest.mark.parametrize("decimals", [0, 9])
def test_estimate_auc_handles_ties_and_extreme_scores(spark, decimals):
    rng = np.random.default_rng(5)
    is_positive = rng.random(6000) < 0.1
    scores = np.r_[1e300, -1e300, rng.normal(is_positive[2:], 1).round(decimals)]
    rows = zip(scores, is_positive.tolist(), strict=True)
    df = make_grouped_df(spark, "score double, y boolean", {"a": rows})
    actual = metrics.estimate_auc(df.repartition(4), ["g"], "score", "y").first()
    assert (actual.positives, actual.negatives) == (
        is_positive.sum(),
        6000 - is_positive.sum(),
    )
    assert actual.auc == pytest.approx(pairwise_auc(scores, is_positive), abs=0.0015)


def test_level_effects_shrink_rare_levels_and_score_unseen_levels(spark):
    groups = {
        "often": [(True,)] * 90 + [(False,)] * 10,
        "seldom": [(True,), (False,)] * 50,
    }
    train_df = make_grouped_df(spark, "y boolean", groups | {"once": [(False,)]})
    scoring_df = frame(
        spark, "g string", [("often",), ("seldom",), ("once",), ("unseen",), (None,)]
    )
    model = LevelEffects({"g": F.col("g")}, prior_rows=5)

    probs = dict(
        collect_rows(model.fit_probability(train_df, F.col("y"))(scoring_df, "p"))
    )
    assert (
        0.5 < probs["seldom"] < probs["once"] < probs["unseen"] < probs["often"] < 0.9
    )
    assert probs[None] == probs["unseen"]
    for condition, expected_prob in [("y", 1.0), ("NOT y", 0.0), ("false", None)]:
        score = model.fit_probability(train_df.where(condition), F.col("y"))
        assert {row.p for row in score(scoring_df, "p").collect()} == {expected_prob}
