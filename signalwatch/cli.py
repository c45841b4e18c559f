"""Run monitoring jobs from the command line."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from signalwatch.catalog import discover_jobs
from signalwatch.functions.times import STANDARD_TIME_FORMAT, TimeFormatError
from signalwatch.operators.rolling import DEFAULT_WINDOW, RollingWindow
from signalwatch.plans.emergency.run import write_monitoring_reports
from signalwatch.plans.emergency.scoring import VisitPolicy
from signalwatch.plans.exports.inference import standardise_dates
from signalwatch.plans.services.assessment import write_assessment
from signalwatch.plans.services.signals import ServiceLimits
from signalwatch.session import get_session
from signalwatch.sources.csv_files import (
    METRIC_COLUMNS,
    VISIT_COLUMNS,
    CsvColumn,
    with_decimal_parsers,
    scan_records,
)
from signalwatch.sources.reports import write_parquet
from signalwatch.sources.tables import SchemaError


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("signalwatch").setLevel(logging.INFO)
    try:
        args.command(args)
    except (SchemaError, TimeFormatError) as error:
        parser.exit(1, f"{error}\n")


def _list_jobs(_args: argparse.Namespace) -> None:
    """List all jobs with a one-line summary of each."""
    summaries = {
        name: inspect.getdoc(job).splitlines()[0]
        for name, job in discover_jobs().items()
    }
    sys.stdout.write(
        "".join(f"{name:32}{summaries[name]}\n" for name in sorted(summaries))
    )


def _run(args: argparse.Namespace) -> None:
    """Run a job on a folder of input tables."""
    job = discover_jobs()[args.job]
    spark = get_session()
    if "output" in inspect.signature(job).parameters:
        result_df = job(spark, args.data_dir, args.output)
    else:
        result_df = job(spark, args.data_dir)
        if args.output:
            result_df = write_parquet(result_df, args.output, args.job)
    result_df.show(truncate=False)


def _assess_services(args: argparse.Namespace) -> None:
    """Classify a system as STABLE or DEGRADED from CSV files of requests, errors and latency."""
    records_df = _records(get_session(), args, METRIC_COLUMNS)
    limits = ServiceLimits(**_get_thresholds(args, ServiceLimits))
    write_assessment(records_df, args.output, args.extended, limits).show(
        truncate=False
    )


def _monitor_visits(args: argparse.Namespace) -> None:
    """Build an assessment and dashboard tables from CSV files of emergency visits."""
    records_df = _records(get_session(), args, VISIT_COLUMNS)
    policy = VisitPolicy(
        RollingWindow(args.window_size, args.min_values),
        **_get_thresholds(args, VisitPolicy),
    )
    if args.infer_date_layout:
        records_df = standardise_dates(records_df, "visit_date")
    time_formats = args.date_layout or [STANDARD_TIME_FORMAT]
    write_monitoring_reports(records_df, args.output, policy, time_formats).show(
        truncate=False
    )


def _records(
    spark: SparkSession, args: argparse.Namespace, columns: tuple[CsvColumn, ...]
) -> DataFrame:
    if args.fractions:
        columns = with_decimal_parsers(columns)
    return scan_records(spark, args.input, columns)


def _get_threshold_defaults(config_cls: type) -> dict[str, float]:
    return {
        field.name: field.default for field in fields(config_cls) if field.type is float
    }


def _get_thresholds(args: argparse.Namespace, config_cls: type) -> dict[str, float]:
    return {name: getattr(args, name) for name in _get_threshold_defaults(config_cls)}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="signalwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    command_parsers = {}
    for name, handler in {
        "list": _list_jobs,
        "run": _run,
        "assess-services": _assess_services,
        "monitor-visits": _monitor_visits,
    }.items():
        command_parsers[name] = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parsers[name].set_defaults(command=handler)

    run_parser = command_parsers["run"]
    run_parser.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="job",
        help="a name from the list command",
    )
    run_parser.add_argument(
        "data_dir", help="folder with the input tables as <table>.parquet"
    )
    run_parser.add_argument(
        "--output", help="folder for the results; without it they are only shown"
    )

    services_parser = command_parsers["assess-services"]
    _add_csv_arguments(services_parser, ServiceLimits)
    services_parser.add_argument(
        "--extended", action="store_true", help="also report requests per error"
    )

    visits_parser = command_parsers["monitor-visits"]
    _add_csv_arguments(visits_parser, VisitPolicy)
    visits_parser.add_argument(
        "--window-size",
        type=int,
        default=DEFAULT_WINDOW.size,
        help="default: %(default)s",
    )
    visits_parser.add_argument(
        "--min-values",
        type=int,
        default=DEFAULT_WINDOW.min_values,
        help="default: %(default)s",
    )
    date_group = visits_parser.add_mutually_exclusive_group()
    date_group.add_argument(
        "--date-layout",
        action="append",
        help=f"such as 'M/d/yyyy h:mm a'; repeat it to try several (default: {STANDARD_TIME_FORMAT})",
    )
    date_group.add_argument(
        "--infer-date-layout", action="store_true", help="find each file's own"
    )
    return parser


def _add_csv_arguments(parser: argparse.ArgumentParser, config_cls: type) -> None:
    parser.add_argument("input", help="a CSV file, a folder of them or a glob")
    parser.add_argument(
        "output", help="folder for the reports, which replace those of an earlier run"
    )
    parser.add_argument(
        "--fractions", action="store_true", help="accept numbers like 1.5 too"
    )
    for name, default in _get_threshold_defaults(config_cls).items():
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=float,
            default=default,
            help="default: %(default)s",
        )
