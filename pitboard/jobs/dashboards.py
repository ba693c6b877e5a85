"""Jobs that export chart data as JSON: one document for all series, one per series, or one record per driver."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pitboard.config import DEFAULT_SCOPE, Scope
from pitboard.functions.dates import COMMON_FORMATS
from pitboard.jobs.ingest import export_csv, store_malformed_records
from pitboard.plans.championship import PER_SERIES, POOLED, Championship
from pitboard.plans.document import (
    LINE_ORDER,
    SeasonFacts,
    flatten_document,
    build_document_lines,
    summarize_documents,
)
from pitboard.plans.drivers import compute_driver_totals, race_leaderboards
from pitboard.sources.csv_files import (
    CsvLoadResult,
    require_unique_ids,
    scan_csv,
    split_valid_and_rejected,
)
from pitboard.sources.json_files import (
    read_documents,
    write_records,
    write_document,
    write_documents,
)
from pitboard.sources.schemas import DASHBOARD_FACTS, DASHBOARD_INPUTS
from pitboard.sources.workspace import run_concurrently, new_scratch_path


def build_dashboard(
    spark: SparkSession,
    csv_dir: str,
    output_path: str,
    first_year: int = DEFAULT_SCOPE.first_year,
    last_year: int = DEFAULT_SCOPE.last_year,
    min_age: int = DEFAULT_SCOPE.min_age,
    birth_date_formats: Sequence[str] | None = None,
    multiline: bool = True,
    infer_birth_date_format: bool = False,
    rejects_dir: str | None = None,
) -> None:
    """Run the end-to-end batch job: read the six CSV inputs and write all chart data to one JSON file.

    The write is atomic, so an interrupted run leaves the previous file in place. A record with too many
    fields, or with an embedded newline when ``multiline`` is off, fails the job unless ``rejects_dir`` is
    given to quarantine it. Birth dates are parsed with ``birth_date_formats`` (default ``yyyy-MM-dd``).
    With ``infer_birth_date_format``, the format is inferred from the given formats, or from the common
    formats if none are given.
    """
    formats = birth_date_formats or (
        COMMON_FORMATS if infer_birth_date_format else DEFAULT_SCOPE.birth_date_formats
    )
    date_options = {
        "birth_date_formats": tuple(formats),
        "infer_birth_date_format": infer_birth_date_format,
    }
    scope = Scope(first_year, last_year, min_age, **date_options)

    def load_table(table: str) -> CsvLoadResult:
        raw_df = scan_csv(spark, csv_dir, table, multiline).select(
            *DASHBOARD_INPUTS[table], "fault"
        )
        result = split_valid_and_rejected(raw_df, table, strict=rejects_dir is None)
        if table not in DASHBOARD_FACTS:
            require_unique_ids(result.rows, table)
        return result

    load_results = run_concurrently(spark, load_table, DASHBOARD_INPUTS)
    if rejects_dir is not None:
        store_malformed_records(spark, load_results.values(), rejects_dir)
    publish_dashboard(
        Championship(
            {table: result.rows for table, result in load_results.items()}, scope
        ),
        output_path,
    )


def publish_dashboard(championship: Championship, output_path: str) -> None:
    """Write a single dashboard document covering all series combined."""
    write_document(
        build_document_lines(championship.as_loaded()), LINE_ORDER, output_path
    )


def publish_series_dashboards(
    championship: Championship, output_dir: str, facts: SeasonFacts | None = None
) -> None:
    """Write ``series_dashboards/series_id=<id>/dashboard.json`` for each series with a race in scope.

    From stored ``facts``, this refreshes those series and leaves the documents of others alone.
    """
    lines_df = build_document_lines(championship.as_loaded(), PER_SERIES, facts)
    dashboards_dir = f"{output_dir}/series_dashboards"
    write_documents(
        lines_df,
        "series_id",
        LINE_ORDER,
        dashboards_dir,
        "dashboard.json",
        keep_others=facts is not None,
    )


def summarise_series_dashboards(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the published series documents and summarise each one's lists, record counts and point totals."""
    return summarize_documents(
        read_documents(spark, "series_id", f"{output_dir}/series_dashboards"),
        PER_SERIES,
    )


def dashboard_document_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export stored tables as CSV, run the batch job on the files, and list the leaves of ``dashboard.json``."""
    output_dir = output_dir or new_scratch_path(spark)
    csv_dir = f"{output_dir}/exported_csv"
    document_path = f"{output_dir}/dashboard.json"
    export_csv(spark, data_dir, csv_dir)
    build_dashboard(spark, csv_dir, document_path)
    return flatten_document(spark.read.text(document_path))


def dashboard_document(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Write ``dashboard.json`` straight from stored tables, and summarise it in one row."""
    document_path = f"{output_dir or new_scratch_path(spark)}/dashboard.json"
    publish_dashboard(Championship.read(spark, data_dir, scope), document_path)
    return summarize_documents(spark.read.text(document_path), POOLED)


def series_dashboards_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Publish one dashboard document per series in a single pass and return a summary of the output."""
    output_dir = output_dir or new_scratch_path(spark)
    publish_series_dashboards(Championship.read(spark, data_dir, scope), output_dir)
    return summarise_series_dashboards(spark, output_dir)


def driver_season_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Write one JSON record of end-of-season points and wins per driver, so charts can show any driver."""
    driver_seasons_df = compute_driver_totals(
        Championship.read(spark, data_dir, scope)
    ).select("driver_id", "driver", "seasons")
    return write_records(
        driver_seasons_df, output_dir or new_scratch_path(spark), "driver_seasons"
    )


def leaderboard_records_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Export recent race leaderboards as JSON Lines, for tools that cannot load a whole document."""
    leaderboards_df = race_leaderboards(spark, data_dir, scope)
    return write_records(
        leaderboards_df, output_dir or new_scratch_path(spark), "race_leaderboards"
    )
