"""Command-line interface. Directories may be any path or URI that Spark can access."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence
from pathlib import Path

from farelens import catalog
from farelens.plans import file_predictions, studies
from farelens.plans.analysis import run_analysis
from farelens.plans.fleets import FLEETS
from farelens.plans.raw_files import LINES, read_raw_files
from farelens.session import get_submit_session
from farelens.sources.csv_files import InputError
from farelens.sources.published import PublishedCsv
from farelens.sources.stored_table import StoredTable, store
from farelens.sources.tables import CsvDelivery, make_table_reader
from farelens.streaming.runner import StreamRunner


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given by ``argv``, which defaults to the command-line arguments."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except (FileExistsError, FileNotFoundError, InputError) as error:
        raise SystemExit(f"farelens: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="farelens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _cmd_list)

    run = add_command("run", _cmd_run)
    run.add_argument("--input", required=True, help="folder of delivered CSV files")
    run.add_argument("--output", required=True, help="folder for the results")
    run.add_argument(
        "--job", action="append", choices=catalog.JOBS, help="default: all jobs"
    )
    run.add_argument("--redo", action="store_true", help="replace finished results too")
    run.add_argument(
        "--multiline",
        nargs="+",
        default=(),
        metavar="TABLE",
        help="may have line breaks in values",
    )

    study = add_command("study", _cmd_study)
    study.add_argument("fleet", choices=[*FLEETS, "for_hire"])
    study.add_argument(
        "files", nargs="+", help="CSV files or folders, named in any way"
    )
    study.add_argument(
        "--output", required=True, help="folder for the reports and the result"
    )
    study.add_argument("--seed", type=int)
    study.add_argument(
        "--share", type=float, help="of trips that train, or of rides sampled"
    )

    predict = add_command("predict", _cmd_predict)
    predict.add_argument("fleet", choices=FLEETS)
    predict.add_argument(
        "vintages", type=Path, help="local JSON file that describes the vintages"
    )
    predict.add_argument(
        "--output", required=True, help="folder for reports and predictions"
    )
    predict.add_argument("--column", help="name of the predicted column")

    report = add_command("report", _cmd_report)
    report.add_argument("name", choices=catalog.REPORTS, metavar="name")
    report.add_argument(
        "--data", required=True, help="folder of the Parquet input tables"
    )
    report.add_argument(
        "--output", help="folder for the result; default: show its first rows"
    )
    report.add_argument("--format", choices=["parquet", "csv"], default="parquet")

    stream = add_command("stream", _cmd_stream)
    stream.add_argument("name", choices=catalog.STREAMS)
    stream.add_argument(
        "--landing", required=True, help="folder in which the files land"
    )
    stream.add_argument(
        "--output", required=True, help="folder for tables and the checkpoint"
    )
    stream.add_argument(
        "--data", help="folder of the training tables, for streams that score"
    )
    stream.add_argument(
        "--interval", help="such as '5 minutes'; default: catch up, then stop"
    )
    stream.add_argument("--files-per-batch", type=int)

    land = add_command("land", _cmd_land)
    land.add_argument(
        "--input", required=True, help="folder of raw training and scoring files"
    )
    land.add_argument("--lines", required=True, help=f"folder of the {LINES} table")

    show = add_command("show", _cmd_show)
    show.add_argument("table", help="folder of a stored table")
    show.add_argument("--rows", type=int, default=20)
    show.add_argument(
        "--superseded", action="store_true", help="list its unused folders instead"
    )
    return parser


def _cmd_list(arguments: argparse.Namespace) -> None:
    """List the jobs, reports and streams."""
    sections = {
        "Jobs (run)": {name: job.compute for name, job in catalog.JOBS.items()},
        "Reports (report)": catalog.REPORTS,
        "Streams (stream)": catalog.STREAMS,
    }
    for title, entries in sections.items():
        print(title)
        for name, function in entries.items():
            print(f"  {name:32} {catalog.get_docstring_summary(function)}")


def _cmd_run(arguments: argparse.Namespace) -> None:
    """Run the studies and prediction jobs on CSV files, skipping completed jobs."""
    delivery = CsvDelivery(get_submit_session(), arguments.input, arguments.multiline)
    jobs = [catalog.JOBS[name] for name in dict.fromkeys(arguments.job or catalog.JOBS)]
    run_analysis(delivery, arguments.output, jobs, arguments.redo).show(truncate=False)


def _cmd_study(arguments: argparse.Namespace) -> None:
    """Run one study on raw files, which may have arbitrary paths, no ids and malformed rows."""
    inputs = get_submit_session(), arguments.files, f"{arguments.output}/reports"
    if arguments.fleet in FLEETS:
        options = _drop_unset_options(
            seed=arguments.seed, training_share=arguments.share
        )
        result = studies.fleet_study_from_files(*inputs, arguments.fleet, **options)
    else:
        options = _drop_unset_options(seed=arguments.seed, fraction=arguments.share)
        result = studies.for_hire_study_from_files(*inputs, **options)
    store(result, f"{arguments.output}/result").show(truncate=False)


def _cmd_predict(arguments: argparse.Namespace) -> None:
    """Publish yellow tip or green payment predictions from files with any paths and headers."""
    vintage_configs = json.loads(arguments.vintages.read_text())
    vintages = [file_predictions.Vintage(**config) for config in vintage_configs]
    publish = {
        "yellow": file_predictions.publish_tip_predictions,
        "green": file_predictions.publish_payment_predictions,
    }[arguments.fleet]
    publish(
        get_submit_session(),
        vintages,
        arguments.output,
        **_drop_unset_options(column=arguments.column),
    )
    print(f"{arguments.output}/predictions")


def _drop_unset_options(**options: object) -> dict[str, object]:
    return {name: value for name, value in options.items() if value is not None}


def _cmd_report(arguments: argparse.Namespace) -> None:
    """Compute one report from the stored input tables."""
    spark = get_submit_session()
    report = catalog.REPORTS[arguments.name]
    if not arguments.output:
        report(spark, arguments.data).show(truncate=False)
        return
    writes_tables = catalog.has_parameter(report, "output_dir")
    options = {"output_dir": f"{arguments.output}/tables"} if writes_tables else {}
    table_cls = PublishedCsv if arguments.format == "csv" else StoredTable
    result_table = table_cls(spark, f"{arguments.output}/result")
    result_table.replace(report(spark, arguments.data, **options))
    print(*result_table.folders())


def _cmd_stream(arguments: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    start_stream = catalog.STREAMS[arguments.name]
    needs_training_data = catalog.has_parameter(start_stream, "training")
    if needs_training_data and not arguments.data:
        raise SystemExit(
            f"{arguments.name} needs --data, the folder of its training tables"
        )
    spark = get_submit_session()
    runner = StreamRunner(
        spark,
        arguments.landing,
        arguments.output,
        arguments.files_per_batch,
        arguments.interval,
    )
    options = (
        {"training": make_table_reader(spark, arguments.data)}
        if needs_training_data
        else {}
    )
    start_stream(runner, **options).awaitTermination()


def _cmd_land(arguments: argparse.Namespace) -> None:
    """Append raw files, line by line, to the table that the raw-file reports read."""
    lines_df = read_raw_files(get_submit_session(), arguments.input)
    lines_df.write.mode("append").parquet(arguments.lines)


def _cmd_show(arguments: argparse.Namespace) -> None:
    """Show the first rows of a stored table or of published CSV files."""
    csv_table = PublishedCsv(get_submit_session(), arguments.table)
    table = (
        csv_table
        if csv_table.exists()
        else StoredTable(csv_table.spark, arguments.table)
    )
    if arguments.superseded:
        print(*table.superseded_folders(), sep="\n")
    else:
        table.read().show(arguments.rows, truncate=False)
