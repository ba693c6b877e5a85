"""Jobs that ingest CSV inputs into Parquet tables and export those tables back to CSV."""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboard.operators.combine import union_all
from pitboard.sources.csv_files import (
    CsvLoadResult,
    find_csv,
    read_csv,
    scan_csv,
    split_valid_and_rejected,
    write_csv,
    write_csv_file,
)
from pitboard.sources.schemas import DASHBOARD_INPUTS, SCHEMAS
from pitboard.sources.tables import read_table, store_table, table_path
from pitboard.sources.workspace import run_concurrently, new_scratch_path

_MALFORMED_RECORD_TABLES = ("rejected_records", "padded_records")

# Per-type casts to bigint, so profiling can count distinct values without converting them to strings.
_BIGINT_CAST_TEMPLATES = {
    "int": "bigint({})",
    "bigint": "{}",
    "date": "bigint(unix_date({}))",
    "timestamp": "unix_micros({})",
}


def export_csv(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str,
    tables: Iterable[str] = DASHBOARD_INPUTS,
) -> None:
    """Export each stored table to a directory of CSV files."""
    run_concurrently(
        spark,
        lambda table: write_csv(read_table(spark, data_dir, table), csv_dir, table),
        tables,
    )


def load_csv(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str,
    multiline: bool = True,
    strict: bool = True,
) -> dict[str, DataFrame]:
    """Load the CSV inputs into the tables that reports read, overwriting existing data, and return them by name.

    The six dashboard inputs are required; sprints, circuits, statuses and seasons are optional.
    All headers and records are validated before any table is overwritten. A rejected record fails a
    ``strict`` load; otherwise it is quarantined and can be inspected with ``read_malformed_records``.
    """
    table_names = [
        table
        for table in SCHEMAS
        if table in DASHBOARD_INPUTS or find_csv(spark, csv_dir, table)
    ]
    load_results = run_concurrently(
        spark,
        lambda name: split_valid_and_rejected(
            scan_csv(spark, csv_dir, name, multiline), name, strict
        ),
        table_names,
    )
    store_malformed_records(spark, load_results.values(), output_dir)
    return run_concurrently(
        spark,
        lambda table: store_table(load_results[table].rows, output_dir, table),
        table_names,
    )


def store_malformed_records(
    spark: SparkSession, load_results: Collection[CsvLoadResult], output_dir: str
) -> None:
    """Write the ``rejected_records`` and ``padded_records`` tables, overwriting those from any previous load."""
    dfs_by_table = dict(
        zip(
            _MALFORMED_RECORD_TABLES,
            (
                [result.rejected for result in load_results],
                [result.padded for result in load_results],
            ),
        )
    )
    run_concurrently(
        spark,
        lambda name: store_table(
            union_all(dfs_by_table[name]).hint("rebalance"), output_dir, name
        ),
        dfs_by_table,
    )


def read_malformed_records(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the raw records rejected or padded by the last load into ``output_dir``, with table, id and file."""
    return union_all(
        spark.read.parquet(table_path(output_dir, name))
        for name in _MALFORMED_RECORD_TABLES
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null, exact distinct and character counts for every column, scanning each table once."""
    value_counts_df = (
        union_all(_unpivot_columns(name, df) for name, df in tables.items())
        .groupBy("column", "text", "whole")
        .count()
    )
    metrics_df = value_counts_df.groupBy("column").agg(
        F.expr("sum(count) AS row_count"),
        F.expr("sum(if(text IS NULL AND whole IS NULL, count, 0)) AS null_count"),
        F.expr("count(text) + count(whole) AS distinct_count"),
        F.expr("sum(count * char_length(text)) AS total_chars"),
    )
    values_sql = ", ".join(
        f"('{table}.{name}', '{table}', '{name}', '{dtype}')"
        for table, df in tables.items()
        for name, dtype in df.dtypes
    )
    columns_df = metrics_df.sparkSession.sql(
        f"SELECT * FROM VALUES {values_sql} AS names (column, table_name, column_name, kind)"
    )
    return (
        columns_df.join(metrics_df, "column", "left")
        .fillna(0)
        .selectExpr(
            "table_name",
            "column_name",
            "row_count",
            "null_count",
            "distinct_count",
            "if(kind = 'string', total_chars, NULL) AS total_chars",
        )
    )


def _unpivot_columns(table: str, df: DataFrame) -> DataFrame:
    def build_struct_expr(name: str, dtype: str) -> str:
        if dtype in _BIGINT_CAST_TEMPLATES:
            string_expr = "string(NULL)"
            bigint_expr = _BIGINT_CAST_TEMPLATES[dtype].format(f"`{name}`")
        else:
            string_expr = f"string(`{name}`)"
            bigint_expr = "bigint(NULL)"
        return f"struct('{table}.{name}' AS column, {string_expr} AS text, {bigint_expr} AS whole)"

    return df.selectExpr(
        f"inline(array({', '.join(build_struct_expr(name, dtype) for name, dtype in df.dtypes)}))"
    )


def csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the six dashboard inputs as CSV, load them into stored tables, and profile the loaded tables."""
    output_dir = output_dir or new_scratch_path(spark)
    export_csv(spark, data_dir, f"{output_dir}/exported_csv")
    return profile_tables(
        load_csv(spark, f"{output_dir}/exported_csv", f"{output_dir}/loaded_tables")
    )


def results_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip the results through CSV and return the rows as a load would parse them."""
    csv_dir = f"{output_dir or new_scratch_path(spark)}/exported_csv"
    export_csv(spark, data_dir, csv_dir, ["race_results"])
    return read_csv(spark, csv_dir, "race_results")


def calendar_from_one_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the calendar to a single CSV file, preserving newlines in race names, and read it back in splits."""
    csv_dir = f"{output_dir or new_scratch_path(spark)}/single_csv"
    write_csv_file(
        read_table(spark, data_dir, "races"), ["race_id"], f"{csv_dir}/races.csv"
    )
    return read_csv(spark, csv_dir, "races")
