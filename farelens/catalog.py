"""Every report, job and stream by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farelens.plans import (
    analysis,
    cleaning,
    current_tips,
    fleet_tips,
    for_hire,
    passenger_effect,
    payment_classifier,
    payment_models,
    profiling,
    raw_files,
    rich_models,
    tip_models,
    vintages,
)
from farelens.streaming import ingest, models, monitors

Report = Callable[[SparkSession, str], DataFrame]

_REPORT_MODULES = (
    cleaning,
    profiling,
    for_hire,
    vintages,
    raw_files,
    passenger_effect,
    payment_classifier,
    payment_models,
    tip_models,
    fleet_tips,
    current_tips,
    rich_models,
)


def _discover_reports(module: ModuleType) -> dict[str, Report]:
    """A report is a public function that needs only ``spark`` and ``data_dir``."""

    def required(function: Callable) -> list[str]:
        parameters = inspect.signature(function).parameters.values()
        return [
            parameter.name
            for parameter in parameters
            if parameter.default is parameter.empty
        ]

    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and required(function) == ["spark", "data_dir"]
    }


REPORTS: dict[str, Report] = {
    name: report
    for module in _REPORT_MODULES
    for name, report in _discover_reports(module).items()
}

JOBS: dict[str, analysis.Job] = {job.name: job for job in analysis.JOBS}

STREAMS: dict[str, Callable[..., StreamingQuery]] = {
    "raw_file_ingest": ingest.start_raw_file_ingest,
    "csv_ingest": ingest.start_csv_ingest,
    "for_hire_mix": monitors.start_for_hire_mix,
    "fleet_description": monitors.start_fleet_description,
    "payment_monitor": monitors.start_payment_monitor,
    "tip_scoring": models.start_tip_scoring,
    "tip_model_refresh": models.start_tip_model_refresh,
    "payment_learning": models.start_payment_learning,
}


def get_docstring_summary(function: Callable) -> str:
    """Return the first line of a function's documentation."""
    return inspect.getdoc(getattr(function, "func", function)).splitlines()[0]


def has_parameter(function: Callable, parameter: str) -> bool:
    """Tell whether a function has the named parameter."""
    return parameter in inspect.signature(function).parameters
