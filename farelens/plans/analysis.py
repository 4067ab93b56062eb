"""Run the studies and prediction jobs on a CSV delivery, resuming after an interruption.

Each job writes its ``reports`` and ``result`` under ``<output_dir>/<job>``. The result is written
last and is only visible once complete, so it serves as the job's completion marker.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators.reshape import union_with_label
from farelens.plans import predictions, studies
from farelens.plans.for_hire import RIDES
from farelens.session import run_concurrently
from farelens.sources.published import PublishedCsv
from farelens.sources.stored_table import StoredTable
from farelens.sources.tables import CsvDelivery


@dataclass(frozen=True)
class Job:
    """A job definition: required columns per input table and a function computing the result."""

    name: str
    needs: Mapping[str, Sequence[str]]
    compute: Callable[[CsvDelivery, str], DataFrame]
    stored_as: type[StoredTable | PublishedCsv] = StoredTable

    def check(self, delivery: CsvDelivery) -> None:
        """Raise an error if any input table is missing a required column."""
        checks = [
            partial(delivery.require, *requirement)
            for requirement in self.needs.items()
        ]
        run_concurrently(delivery.spark, checks)

    def result(
        self, spark: SparkSession, output_dir: str
    ) -> StoredTable | PublishedCsv:
        """Return the job's result table, which may not exist yet."""
        return self.stored_as(spark, f"{output_dir}/{self.name}/result")

    def run(self, delivery: CsvDelivery, output_dir: str) -> DataFrame:
        """Run the job, overwriting any previous output, and return the stored result."""
        self.check(delivery)
        result = self.result(delivery.spark, output_dir)
        result.replace(self.compute(delivery, f"{output_dir}/{self.name}/reports"))
        return result.read()


GREEN_FLEET_STUDY = Job(
    "green_fleet_study",
    {"green_trips": studies.FLEET_STUDY_REQUIRED_COLUMNS},
    partial(studies.fleet_study, fleet="green"),
)
YELLOW_FLEET_STUDY = Job(
    "yellow_fleet_study",
    {"yellow_trips": studies.FLEET_STUDY_REQUIRED_COLUMNS},
    partial(studies.fleet_study, fleet="yellow", evaluate_linear=False),
)
FOR_HIRE_STUDY = Job(
    "for_hire_study",
    {RIDES: studies.FOR_HIRE_STUDY_REQUIRED_COLUMNS},
    studies.for_hire_study,
)
YELLOW_TIP_PREDICTIONS = Job(
    "yellow_tip_predictions",
    predictions.TIP_PREDICTION_REQUIRED_COLUMNS,
    predictions.yellow_tip_predictions,
    PublishedCsv,
)
GREEN_PAYMENT_PREDICTIONS = Job(
    "green_payment_predictions",
    predictions.PAYMENT_PREDICTION_REQUIRED_COLUMNS,
    predictions.green_payment_predictions,
    PublishedCsv,
)
JOBS = (
    GREEN_FLEET_STUDY,
    YELLOW_FLEET_STUDY,
    FOR_HIRE_STUDY,
    YELLOW_TIP_PREDICTIONS,
    GREEN_PAYMENT_PREDICTIONS,
)


def run_analysis(
    delivery: CsvDelivery,
    output_dir: str,
    jobs: Sequence[Job] = JOBS,
    redo: bool = False,
) -> DataFrame:
    """Run the jobs without a completed result in ``output_dir``, or all jobs if ``redo`` is set.

    Their inputs are validated before any job starts. Returns one row per ``job``, with the
    ``location`` of its result and the ``n_rows`` read back from there.
    """
    spark = delivery.spark
    results = {job.name: job.result(spark, output_dir) for job in jobs}
    pending = [job for job in jobs if redo or not results[job.name].exists()]
    run_concurrently(spark, [partial(job.check, delivery) for job in pending])
    run_concurrently(spark, [partial(job.run, delivery, output_dir) for job in pending])

    def summarize_result(result: StoredTable) -> DataFrame:
        [location] = result.folders()
        return result.read().agg(
            F.count("*").alias("n_rows"), F.lit(location).alias("location")
        )

    return union_with_label(
        {name: summarize_result(result) for name, result in results.items()}, "job"
    )
