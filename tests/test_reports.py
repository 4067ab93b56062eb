"""Compare every report that can be expressed in SQL against its reference query."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from farelens.catalog import REPORTS
from tests.support import assert_matches_sql, large_input_settings


def get_reference_sql(name):
    """Return the report's reference query from its sibling `_sql` module, or None if absent."""
    module_name = f"{REPORTS[name].__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(importlib.import_module(module_name), name.upper(), None)
    return None


REPORTS_WITH_SQL = [name for name in REPORTS if get_reference_sql(name)]


def compute_selected(request, spark, input_dir):
    """Compute the reports for the class's selected tests concurrently, saving minutes per run."""
    selected_tests = [item for item in request.session.items if item.cls is request.cls]
    report_names = [item.callspec.params["name"] for item in selected_tests]

    def compute_report(name):
        # The iteration count is solver-dependent, so exclude it from comparisons.
        return REPORTS[name](spark, input_dir).drop("iterations").toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compute_report, name) for name in report_names}


class TestSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, data_dir):
        return compute_selected(request, spark, data_dir)

    @pytest.mark.parametrize("name", REPORTS_WITH_SQL)
    def test_report_matches_reference_sql(self, results, data_dir, name):
        assert_matches_sql(results[name].result(), get_reference_sql(name), data_dir)


class TestAwkwardRows:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, awkward_dir):
        return compute_selected(request, spark, awkward_dir)

    @pytest.mark.parametrize("name", REPORTS_WITH_SQL)
    def test_report_matches_reference_sql(self, results, awkward_dir, name):
        assert_matches_sql(results[name].result(), get_reference_sql(name), awkward_dir)


class TestPathsForLargeInputs:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, awkward_dir):
        with large_input_settings(spark):
            return compute_selected(request, spark, awkward_dir)

    @pytest.mark.parametrize(
        "name",
        [
            "csv_trip_load",
            "current_tip_per_row",
            "fleet_profile",
            "for_hire_monthly_mix",
            "outlier_trips",
            "payment_roc_curve",
            "payment_vintage_transfer",
            "rank_correlations",
            "tip_influential_trips",
            "tip_monthly_backtest",
            "train_scoring_drift",
            "zone_total_quartiles",
        ],
    )
    def test_report_matches_reference_sql(self, results, awkward_dir, name):
        assert_matches_sql(results[name].result(), get_reference_sql(name), awkward_dir)


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, empty_dir):
        return compute_selected(request, spark, empty_dir)

    @pytest.mark.parametrize("name", REPORTS)
    def test_report_runs_and_returns_no_nonzero_metrics(self, results, name):
        for row in results[name].result().to_pylist():
            row.pop("percentile", None)
            assert all(
                isinstance(value, str) or not value for value in row.values()
            ), row


def test_reports_without_reference_sql_have_dedicated_tests():
    assert set(REPORTS) - set(REPORTS_WITH_SQL) == {
        "approx_distinct_levels",
        "approx_payment_auc",
        "approx_quartiles",
        "export_tip_predictions",
        "payment_multinomial_model",
        "payment_rich_classifier",
        "payment_term_tests",
        "robust_tip_models",
        "scatter_sample",
        "shared_ride_classifier",
        "tip_bootstrap_errors",
        "tip_model_diagnostics",
        "tip_nonlinear_model",
    }
