"""Tests for reports with no SQL equivalent, validated by their statistical properties."""

import hashlib
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from farelens.plans import (
    payment_classifier,
    payment_models,
    profiling,
    rich_models,
    tip_models,
)
from farelens.plans.fleets import FLEETS, STUDY_COLUMNS, is_training
from farelens.plans.payment_models_sql import (
    PAYMENT_MODEL_COEFFICIENTS,
    PAYMENT_VINTAGE_TRANSFER,
)
from farelens.plans.tip_models_sql import TIP_TRAINING_FEATURES
from farelens.sources.tables import read_table
from tests.support import (
    assert_rows,
    compute_log_loss,
    pairwise_auc,
    fit_reference_logistic,
    collect_rows,
    run_sql,
)


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def load(folder, table):
    return pd.read_parquet(f"{folder}/{table}.parquet")


def to_pandas(df):
    return df.toArrow().to_pandas()


def training_mask(df):
    def hash_to_unit_interval(key):
        return int(hashlib.md5(f"1111:{key}".encode()).hexdigest()[:8], 16) / 2**32

    return df.record_id.map(hash_to_unit_interval) < 0.8


def build_tip_design_matrices(folder):
    """Return the design matrix and tip labels for each yellow taxi vintage."""
    card_trips = run_sql(TIP_TRAINING_FEATURES, folder).to_pandas()
    return {
        vintage: (
            np.c_[np.ones(len(rows)), np.stack(rows.features)],
            rows.label.to_numpy(),
        )
        for vintage, rows in card_trips.groupby("vintage")
    }


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    result = profiling.approx_quartiles(spark, folder).collect()
    trips = {fleet: load(folder, f"{fleet}_trips") for fleet in FLEETS}
    assert len(result) == 40
    for row in result:
        values = trips[row.fleet][row.column_name].dropna()
        min_rank = (values < row.estimate).sum() + 1
        max_rank = (values <= row.estimate).sum()
        tolerance = 0.001 * row.n + 1
        assert row.n == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= row.n * row.percentile / 100 <= max_rank + tolerance
        )


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    result = profiling.approx_distinct_levels(spark, folder).collect()
    tables = {name: load(folder, name) for name in profiling.STUDY_TABLES}
    assert len(result) == sum(len(table.columns) for table in tables.values())
    for row in result:
        values = tables[row.table_name][row.column_name].dropna()
        assert row.n == len(values)
        assert row.approx_levels == pytest.approx(values.nunique(), rel=0.05)


def test_approx_auc_is_close_to_exact_auc(spark, folder):
    same_vintage_sql = (
        f"FROM ({PAYMENT_VINTAGE_TRANSFER}) WHERE model_vintage = data_vintage"
    )
    exact = {
        row["data_vintage"]: row
        for row in run_sql(same_vintage_sql, folder).to_pylist()
    }
    result = payment_models.approx_payment_auc(spark, folder).collect()
    assert {row.vintage for row in result} == set(exact)
    for row in result:
        assert row.n_card + row.n_cash == exact[row.vintage]["n"]
        assert row.approx_auc == pytest.approx(exact[row.vintage]["auc"], abs=0.0015)


def test_scatter_sample_is_representative_and_deterministic(spark, folder):
    result = profiling.scatter_sample(spark, folder).toArrow()
    assert_rows(profiling.scatter_sample(spark, folder), collect_rows(result))
    samples = result.to_pandas().groupby(["fleet", "passenger_count"])
    for fleet in FLEETS:
        trips = load(folder, f"{fleet}_trips")
        eligible_trips = trips.query(
            "0 < passenger_count < 10 and 0 < trip_distance < 100"
        )
        for passenger_count, group in eligible_trips.groupby("passenger_count"):
            sample = samples.get_group((fleet, passenger_count))
            assert sorted(sample.slot) == list(range(1, min(len(group), 500) + 1))
            assert set(sample.n_group) == {len(group)} and sample.record_id.is_unique
            assert len(sample.merge(group, on=["record_id", "trip_distance"])) == len(
                sample
            )
            for column in ("record_id", "trip_distance"):
                ecdfs = [
                    np.searchsorted(np.sort(rows[column]), group[column], "right")
                    / len(rows)
                    for rows in (sample, group)
                ]
                assert np.abs(ecdfs[0] - ecdfs[1]).max() < 0.12


def test_bootstrap_standard_errors_are_close_to_sandwich_estimates(spark, folder):
    result = to_pandas(tip_models.tip_bootstrap_errors(spark, folder))
    result = result.set_index(["vintage", "term"])
    for vintage, (design, tips) in build_tip_design_matrices(folder).items():
        in_range = ((design[:, 1:] > 0) & (design[:, 1:] < [100, 10])).all(axis=1)
        design, tips = design[in_range], tips[in_range]
        if not in_range.any():
            assert vintage not in result.index
            continue
        term_stats = result.loc[vintage].loc[
            ["intercept", "trip_distance", "passenger_count"]
        ]
        assert set(term_stats.n) == {len(tips)}
        if np.linalg.matrix_rank(design) < 3:
            assert term_stats[["estimate", "bootstrap_error"]].isna().all(axis=None)
            continue
        coefficients = np.linalg.lstsq(design, tips)[0]
        sandwich_se = np.linalg.norm(
            np.linalg.pinv(design) * (tips - design @ coefficients), axis=1
        )
        assert term_stats.estimate.tolist() == pytest.approx(coefficients.tolist())
        assert term_stats.bootstrap_error.tolist() == pytest.approx(
            sandwich_se.tolist(), rel=0.3
        )


def test_robust_tip_models_minimize_huber_loss(spark, folder):
    result = {
        row.vintage: row
        for row in tip_models.robust_tip_models(spark, folder).collect()
    }
    designs = build_tip_design_matrices(folder)
    assert set(result) == set(designs)
    for vintage, (design, tips) in designs.items():
        _, n, *coefficients, mean_loss = result[vintage]
        assert n == len(tips)
        if np.linalg.matrix_rank(design) < 3:
            assert [*coefficients, mean_loss] == [None] * 4
            continue
        residuals = tips - design @ coefficients
        assert design.T @ np.clip(residuals, -1, 1) == pytest.approx(
            [0, 0, 0], abs=1e-5
        )
        losses = np.where(
            np.abs(residuals) <= 1, residuals**2 / 2, np.abs(residuals) - 0.5
        )
        assert mean_loss == pytest.approx(losses.mean())


def test_tip_diagnostics_match_numpy(spark, folder):
    def fit_ols(design, response):
        residuals = response - design @ np.linalg.lstsq(design, response)[0]
        return residuals, 1 - residuals.var() / response.var()

    expected = []
    for vintage, (design, tips) in build_tip_design_matrices(folder).items():
        n, stats = len(tips), [None] * 6
        if n >= 4 and np.linalg.matrix_rank(design) == 3:
            residuals, r_squared = fit_ols(design, tips)
            residual_se = math.sqrt(residuals @ residuals / (n - 3))
            breusch_pagan = n * fit_ols(design, residuals**2)[1]
            stats = [
                r_squared,
                residual_se,
                *np.percentile(residuals, [25, 50, 75]),
                breusch_pagan,
            ]
        expected.append((vintage, n, *stats))
    assert_rows(tip_models.tip_model_diagnostics(spark, folder), expected)


def test_wald_and_likelihood_ratio_tests_match_numpy_refits(spark, folder):
    def compute_p_value(z):
        return p if (p := math.erfc(abs(z) / math.sqrt(2))) >= 1e-9 else 0.0

    terms = ["intercept", "trip_distance", "passenger_count"]
    trips = (
        load(folder, "green_train")
        .query("payment_type in (1, 2)")
        .assign(intercept=1.0)
    )
    expected = []
    for vintage, term, n, _, _, z in collect_rows(
        run_sql(PAYMENT_MODEL_COEFFICIENTS, folder)
    ):
        stats = [None] * 3
        if z is not None:
            rows = trips[trips.vintage == vintage].dropna(subset=terms)
            is_cash = rows.payment_type == 2
            full_deviance, reduced_deviance = (
                2
                * compute_log_loss(
                    design, is_cash, fit_reference_logistic(design, is_cash)
                )
                for design in (
                    rows[terms].to_numpy(),
                    rows[terms].drop(columns=term).to_numpy(),
                )
            )
            stats = [
                compute_p_value(z),
                reduced_deviance - full_deviance,
                compute_p_value(math.sqrt(reduced_deviance - full_deviance)),
            ]
        expected.append((vintage, term, n, *stats))
    assert_rows(
        payment_models.payment_term_tests(spark, folder), expected, tolerance=1e-6
    )


def test_imputes_missing_payment_type_for_trips_with_distance(spark, data_dir):
    result = to_pandas(payment_models.missing_payment_estimates(spark, data_dir))
    for fleet in FLEETS:
        trips = load(data_dir, f"{fleet}_trips").assign(intercept=1.0)
        unlabelled = trips.merge(result[result.fleet == fleet], on="record_id")
        assert len(unlabelled) == trips.payment_type.isna().sum()
        assert unlabelled.prediction.notna().equals(unlabelled.trip_distance.notna())
        for model, scored in unlabelled.groupby("model"):
            terms = ["intercept", *model.split(" + ")]
            assert set(scored.passenger_count.notna()) == {"passenger_count" in terms}
            labelled = trips.query("payment_type in (1, 2)").dropna(subset=terms)
            coefficients = fit_reference_logistic(
                labelled[terms].to_numpy(), labelled.payment_type == 2
            )
            probabilities = (1 + np.tanh(scored[terms] @ coefficients / 2)) / 2
            assert scored.probability.tolist() == pytest.approx(probabilities.tolist())


def test_multinomial_model_solves_likelihood_equations(spark, data_dir):
    result = to_pandas(payment_classifier.payment_multinomial_model(spark, data_dir))
    for fleet in FLEETS:
        coefficients = result[result.fleet == fleet].sort_values("payment_type")
        trips = load(data_dir, f"{fleet}_trips").dropna(subset=list(STUDY_COLUMNS))
        design = np.c_[np.ones(len(trips)), trips.total_amount]
        observed = np.eye(4)[trips.payment_type.astype(int) - 1]
        odds = np.exp(design @ coefficients[["intercept", "slope"]].to_numpy().T)
        assert coefficients.n.tolist() == observed.sum(axis=0).tolist()
        assert coefficients[["intercept", "slope"]].iloc[0].tolist() == [0, 0]
        assert (
            np.abs(design.T @ (observed - odds / odds.sum(axis=1, keepdims=True))).max()
            < 1e-5
        )


def test_nonlinear_tip_model_outperforms_mean_baseline(spark, data_dir):
    result = to_pandas(rich_models.tip_nonlinear_model(spark, data_dir))
    for fleet in FLEETS:
        trips = load(data_dir, f"{fleet}_trips").dropna(subset=list(STUDY_COLUMNS))
        card_trips = trips[trips.payment_type == 1]
        holdout = result[result.fleet == fleet]
        assert sorted(holdout.record_id) == sorted(
            card_trips.record_id[~training_mask(card_trips)]
        )
        baseline_mae = (
            (
                holdout.tip_amount
                - card_trips.tip_amount[training_mask(card_trips)].mean()
            )
            .abs()
            .mean()
        )
        assert (holdout.tip_amount - holdout.predicted_tip).abs().mean(
            skipna=False
        ) < 0.65 * baseline_mae


def test_rich_payment_classifier_meets_holdout_auc_threshold(spark, data_dir):
    result = to_pandas(rich_models.payment_rich_classifier(spark, data_dir))
    assert result.cash_probability.between(0, 1).all()
    for fleet in FLEETS:
        trips = load(data_dir, f"{fleet}_trips").query("payment_type in (1, 2)")
        holdout = result[result.fleet == fleet]
        assert sorted(holdout.record_id) == sorted(
            trips.record_id[~training_mask(trips)]
        )
        assert pairwise_auc(holdout.cash_probability, holdout.payment_type == 2) > 0.70


def test_shared_ride_classifier_meets_auc_threshold_and_is_calibrated(spark, data_dir):
    holdout = to_pandas(rich_models.shared_ride_classifier(spark, data_dir))
    rides = load(data_dir, "for_hire_rides")
    assert sorted(holdout.record_id) == sorted(rides.record_id[~training_mask(rides)])
    assert holdout.shared_probability.between(0, 1).all()
    assert pairwise_auc(holdout.shared_probability, holdout.is_shared) > 0.73
    assert holdout.shared_probability.mean() == pytest.approx(
        holdout.is_shared.mean(), abs=0.02
    )


@pytest.mark.parametrize(
    ("predict", "table", "label", "changed"),
    [
        (
            rich_models.predict_held_out_tips,
            "yellow_trips",
            "tip_amount",
            "tip_amount + 50",
        ),
        (
            rich_models.predict_held_out_payments,
            "yellow_trips",
            "payment_type",
            "3 - payment_type",
        ),
        (rich_models.predict_held_out_sharing, "for_hire_rides", "sr_flag", "1"),
    ],
)
def test_predictions_are_independent_of_holdout_labels_and_partitioning(
    spark, awkward_dir, predict, table, label, changed
):
    df = read_table(spark, awkward_dir, table)
    perturbed_label = F.when(is_training(0.8), F.col(label)).otherwise(F.expr(changed))
    before = predict(df).toArrow().select([0, 2])
    after = (
        predict(df.withColumn(label, perturbed_label).repartition(5))
        .toArrow()
        .select([0, 2])
    )
    assert np.isfinite(before.column(1).to_numpy()).all()
    assert_rows(after, collect_rows(before))
