"""Command-line interface: ``python -m pitboard <command>``."""

import argparse
import inspect
import re
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from pitboard.catalog import reports
from pitboard.config import Scope
from pitboard.functions.dates import COMMON_FORMATS
from pitboard.jobs.bucketing import bucket_tables
from pitboard.jobs.bundles import verify_bundles
from pitboard.jobs.dashboards import build_dashboard
from pitboard.jobs.ingest import load_csv
from pitboard.jobs.releases import compare_documents
from pitboard.plans.championship import Championship
from pitboard.session import create_session
from pitboard.sources.csv_records import CsvInputError
from pitboard.sources.tables import store_table, table_path
from pitboard.streaming.countries import CountryFormWindows, CountrySeasonStats
from pitboard.streaming.dashboards import DashboardRefresh
from pitboard.streaming.results import (
    MissingStandingsAlerts,
    PublicationSessions,
    ResultsIngest,
)
from pitboard.streaming.standings import FinalDriverStandings, RaceLeaderboards

STREAMING_JOBS = {
    "country-form": CountryFormWindows,
    "country-stats": CountrySeasonStats,
    "dashboards": DashboardRefresh,
    "final-standings": FinalDriverStandings,
    "leaderboards": RaceLeaderboards,
    "missing-standings": MissingStandingsAlerts,
    "results": ResultsIngest,
    "sessions": PublicationSessions,
}

_SCOPE_OPTIONS = [field.name for field in fields(Scope)]
_DASHBOARD_OPTIONS = [
    "first_year",
    "last_year",
    "min_age",
    "birth_date_formats",
    "infer_birth_date_format",
]


class UsageError(Exception):
    """Raised when command-line options are invalid or incompatible."""


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.run(options)
    except (CsvInputError, UsageError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def _cmd_dashboard(options: argparse.Namespace) -> None:
    """Build the dashboard JSON document from a directory of CSV files."""
    scope_options = {
        name: getattr(_build_scope(options), name) for name in _DASHBOARD_OPTIONS
    }
    read_options = {
        "multiline": not options.single_line,
        "rejects_dir": options.rejects_dir,
    }
    build_dashboard(
        _session(options),
        options.csv_dir,
        options.file,
        **scope_options,
        **read_options,
    )
    print(f"wrote {options.file}")


def _cmd_ingest(options: argparse.Namespace) -> None:
    """Load a directory of CSV files into the Parquet tables used by reports."""
    read_options = {
        "multiline": not options.single_line,
        "strict": not options.keep_rejects,
    }
    for table in load_csv(
        _session(options), options.csv_dir, options.data_dir, **read_options
    ):
        print(f"wrote {table_path(options.data_dir, table)}")


def _cmd_bucket(options: argparse.Namespace) -> None:
    """Copy Parquet tables into a bucketed layout by season and race to reduce scans and shuffles."""
    bucket_tables(
        _session(options), options.data_dir, options.bucketed_dir, options.buckets
    )
    print(f"wrote {options.bucketed_dir}")


def _cmd_diff(options: argparse.Namespace) -> None:
    """Show the chart values that differ between two dashboard documents."""
    compare_documents(_session(options), options.old, options.new).orderBy("path").show(
        options.show, truncate=60
    )


def _cmd_verify(options: argparse.Namespace) -> None:
    """Verify the files written by series_source_bundles against their manifest; fail on any mismatch."""
    mismatches_df = verify_bundles(_session(options), options.output_dir).orderBy(
        "series_id", "file_name"
    )
    if rows := mismatches_df.take(max(options.show, 1)):
        raise SystemExit(
            "\n".join(
                f"series {series_id}: {name} is {fault}"
                for series_id, name, fault in rows
            )
        )


def _cmd_list(_: argparse.Namespace) -> None:
    """List the reports and jobs."""
    for name, report in reports().items():
        print(f"{name}\n    {inspect.getdoc(report).splitlines()[0]}")


def _cmd_run(options: argparse.Namespace) -> None:
    """Run a report or job on a directory of Parquet tables, and show its first rows."""
    report = reports().get(options.name)
    if report is None:
        raise UsageError(f"there is no report '{options.name}'; see 'pitboard list'")
    params = inspect.signature(report).parameters
    kwargs = {"scope": _build_scope(options), "output_dir": options.output_dir}
    if kwargs["scope"] != Scope() and "scope" not in params:
        raise UsageError(
            f"{options.name} covers all years and ages, and takes no scope options"
        )

    result_df = report(
        _session(options),
        options.data_dir,
        **{name: kwargs[name] for name in kwargs if name in params},
    )
    if options.output_dir and "output_dir" not in params:
        result_df = store_table(result_df, options.output_dir, options.name)
    result_df.show(options.show, truncate=40)


def _cmd_follow(options: argparse.Namespace) -> None:
    """Run a streaming job that updates its tables from Parquet files arriving in the inbox directory."""
    scope = _build_scope(options)
    spark = _session(options)
    championship = Championship.read(spark, options.data_dir, scope)
    job = STREAMING_JOBS[options.job](
        spark, championship, options.inbox_dir, options.output_dir
    )
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    else:
        job.catch_up()
    if options.list_expired:
        print(*job.expired_folders(), sep="\n")


def _session(options: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or create_session(options.master)


def _build_scope(options: argparse.Namespace) -> Scope:
    overrides = {
        name: value
        for name, value in vars(options).items()
        if name in _SCOPE_OPTIONS and value is not None
    }
    if overrides.get("infer_birth_date_format"):
        overrides.setdefault("birth_date_formats", COMMON_FORMATS)
    try:
        return Scope(**overrides)
    except ValueError as error:
        raise UsageError(error) from error


def _split_date_formats(text: str) -> tuple[str, ...]:
    """Split comma-separated date formats. A comma followed by a space is part of a format, as in ``MMM d, yyyy``."""
    return tuple(re.split(",(?! )", text))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pitboard", description="Championship analytics on PySpark."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default the one given to spark-submit, or local[*]",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, scope_options: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        for option in scope_options:
            flag = f"--{option.replace('_', '-')}"
            default = getattr(Scope, option)
            if isinstance(default, bool):
                sub.add_argument(
                    flag,
                    action="store_true",
                    help="choose among the named formats, or the common ones",
                )
            else:
                arg_type = int if isinstance(default, int) else _split_date_formats
                sub.add_argument(flag, type=arg_type, help=f"default: {default}")
        return sub

    dashboard = add_command("dashboard", _cmd_dashboard, _DASHBOARD_OPTIONS)
    dashboard.add_argument("csv_dir")
    dashboard.add_argument("file")
    dashboard.add_argument(
        "--rejects-dir",
        help="set records with too many cells aside there, instead of failing",
    )

    ingest = add_command("ingest", _cmd_ingest)
    ingest.add_argument("csv_dir")
    ingest.add_argument("data_dir")
    ingest.add_argument(
        "--keep-rejects",
        action="store_true",
        help="set records with too many cells aside",
    )
    for subparser in (dashboard, ingest):
        subparser.add_argument(
            "--single-line",
            action="store_true",
            help="refuse a file with a line break in a cell",
        )

    bucket = add_command("bucket", _cmd_bucket)
    bucket.add_argument("data_dir")
    bucket.add_argument("bucketed_dir")
    bucket.add_argument(
        "--buckets", type=int, help="default: the number of shuffle partitions"
    )

    diff = add_command("diff", _cmd_diff)
    diff.add_argument("old")
    diff.add_argument("new")

    verify = add_command("verify", _cmd_verify)
    verify.add_argument("output_dir")

    add_command("list", _cmd_list)

    run = add_command("run", _cmd_run, _SCOPE_OPTIONS)
    run.add_argument("name")
    run.add_argument("data_dir")
    run.add_argument(
        "--output-dir",
        help="where to keep the result; without it nothing outlasts the run",
    )
    for subparser in (diff, verify, run):
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="default: %(default)s"
        )

    follow = add_command("follow", _cmd_follow, _SCOPE_OPTIONS)
    follow.add_argument("job", choices=STREAMING_JOBS)
    follow.add_argument(
        "data_dir", help="the folder with races, drivers and constructors"
    )
    follow.add_argument("inbox_dir")
    follow.add_argument("output_dir")
    follow.add_argument(
        "--every", metavar="INTERVAL", help='keep running, as in --every "1 minute"'
    )
    follow.add_argument(
        "--list-expired",
        action="store_true",
        help="print the old folders that may be deleted",
    )
    return parser
