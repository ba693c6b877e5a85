"""Read and write comma-separated, double-quoted UTF-8 files with a header row.

A table is one file (``races.csv``) or a folder of files (``races/``). Columns are matched by
header name, in any order and in snake case or camel case: ``race_id`` or ``raceId``.

A record with fewer cells than its header is *padded* with nulls and loaded. One with extra cells or
an unclosed quote is *rejected* entirely, since its cells cannot be reliably mapped to columns.
"""

import csv
import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboard.functions.cells import (
    MISSING_MARKER,
    nullify_missing_markers,
    nullify_missing_tokens,
)
from pitboard.operators.combine import union_all
from pitboard.operators.scans import count_before, scan_large_groups
from pitboard.sources.csv_records import (
    RECORD_ORDER,
    CsvInputError,
    FileGroup,
    cell_count,
    group_files,
    read_records,
)
from pitboard.sources.files import Files
from pitboard.sources.json_files import write_document
from pitboard.sources.schemas import (
    DASHBOARD_INPUTS,
    NUMERIC_TEXT_COLUMNS,
    SCHEMAS,
    id_column,
)
from pitboard.sources.workspace import run_concurrently, materialize_with_metrics, stage

# Race and team strings are display labels and are kept verbatim, including missing-value markers.
_TABLES_KEEPING_MARKERS = ("races", "constructors")

# Alternative table and column names used by source exports.
FILE_ALIASES = {"race_results": "results", "finish_statuses": "status"}
_COLUMN_ALIASES = {
    "constructor_standings_id": "constructor_standing_id",
    "date": "race_date",
    "driver_standings_id": "driver_standing_id",
}

# Assigned to every race when the calendar has no series_id column.
DEFAULT_SERIES_ID = 1

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "corrupt",
}
_IS_REJECTED = "fault.outcome <=> 'rejected'"
_ERROR_MESSAGE_SQL = """format_string('%s has a record with %s: %s', fault.file, if(
    fault.cells > fault.header_cells,
    format_string('%d cells, but its header has %d', fault.cells, fault.header_cells),
    'a cell that cannot be read to its end'
), left(fault.record, 200))"""


class CsvLoadResult(NamedTuple):
    """The loaded ``rows`` (including padded ones), and details of the ``padded`` and ``rejected`` records."""

    rows: DataFrame
    padded: DataFrame
    rejected: DataFrame


def write_csv(df: DataFrame, folder: str, table: str) -> None:
    """Write a table as a folder of CSV files, overwriting any previous export."""
    write_lines(
        df, ",".join(df.columns), format_csv_line(dict(df.dtypes)), f"{folder}/{table}"
    )


def write_lines(df: DataFrame, header: str, line: Column, path: str) -> None:
    """Write one record per row to a folder of CSV files, each starting with the header."""
    # The low 33 bits of this id are the row index within the partition, and therefore within the file.
    is_first_row = F.monotonically_increasing_id() % (1 << 33) == 0
    lines = df.select(F.concat(F.when(is_first_row, f"{header}\n").otherwise(""), line))
    fs = Files(df.sparkSession)
    lines.write.mode("overwrite").option("maxRecordsPerFile", 0).text(
        path, compression="none"
    )
    part_files = fs.matching(path, "part-*.txt")
    if not any(map(fs.first_line, part_files)):
        fs.create(f"{path}/header.csv", f"{header}\n")
    run_concurrently(
        df.sparkSession,
        lambda part_file: fs.change_suffix(part_file, ".csv"),
        part_files,
    )


def write_csv_file(df: DataFrame, order_by: Sequence[str], path: str) -> None:
    """Write a table as a single sorted CSV file, replacing the existing file only once the write completes."""
    header_line = F.lit(",".join(df.columns)).alias("line")
    line = format_csv_line(dict(df.dtypes)).alias("line")
    header = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(False).alias("is_row"), header_line
    )
    body = df.select(
        F.lit(True).alias("is_row"), F.struct(*order_by).alias("place"), line
    )
    write_document(union_all([header, body]), ["is_row", "place"], path)


def format_csv_line(column_types: dict[str, str], bare_marker: bool = False) -> Column:
    """Format the given columns as a CSV record. Nulls become empty fields, and strings are always quoted.

    With ``bare_marker``, a cell equal to the missing-value marker is left unquoted. Lines are built manually
    because Spark's CSV writer supports only quote-all or minimal quoting.
    """
    return F.concat_ws(
        ",",
        *(
            F.coalesce(_format_cell(*column, bare_marker), F.lit(""))
            for column in column_types.items()
        ),
    )


def _format_cell(name: str, dtype: str, bare_marker: bool) -> Column:
    if dtype == "string":
        quoted_sql = f"""'"' || replace(`{name}`, '"', '""') || '"'"""
        return F.expr(
            f"if(`{name}` = r'{MISSING_MARKER}', `{name}`, {quoted_sql})"
            if bare_marker
            else quoted_sql
        )
    if dtype == "timestamp":
        utc_sql = f"TIMESTAMP_NTZ '1970-01-01' + unix_micros(`{name}`) * INTERVAL '0.000001' SECOND"
        return F.expr(f"replace(string({utc_sql}), ' ', 'T') || 'Z'")
    return F.expr(f"string(`{name}`)")


def find_csv(spark: SparkSession, folder: str, table: str) -> str | None:
    """Return the path of a table's CSV file or folder, or None if it does not exist."""
    fs = Files(spark)
    names = dict.fromkeys((table, FILE_ALIASES.get(table, table)))
    paths = (
        f"{folder}/{name}{suffix}"
        for name in names
        for suffix in (".csv", "", ".csv.gz")
    )
    return next(filter(fs.exists, paths), None)


def scan_csv(
    spark: SparkSession,
    folder: str,
    table: str,
    multiline: bool = True,
    in_order: bool = False,
) -> DataFrame:
    """Parse all records into the table's schema, converting missing values to null and adding a ``fault`` column.

    ``fault`` is null for a well-formed record. Otherwise it holds the ``outcome``, the ``cells`` and
    ``header_cells`` counts, the raw ``record`` and its source ``file``.

    Columns that the dashboard reads are required, with two exceptions: a calendar without ``series_id``
    is treated as a single championship, and results or standings without an id get sequential ids ordered
    by file path and then line. Other missing columns are null, and columns outside the schema are
    ignored. Set ``multiline`` to False to raise an error if a quoted cell contains a line break.
    """
    path = find_csv(spark, folder, table)
    groups = group_files(spark, path) if path else []
    if not groups:
        raise CsvInputError(f"no CSV input for table '{table}' in {folder}")
    headers = list(map(_parse_header, groups))
    generated_column = _get_generated_id_column(table, headers)
    required_columns = [
        name
        for name in DASHBOARD_INPUTS.get(table, [id_column(table)])
        if name != generated_column
    ]
    for files, header in zip(groups, headers):
        _check_header(table, header, required_columns, files.paths[0])
        if files.multiline and not multiline:
            raise CsvInputError(
                f"{files.paths[0]} has a line that ends inside a quoted cell"
            )
    if len(groups) == 1:
        # In the common single-group case, listing the folder is cheaper than looking up each file.
        groups = [groups[0]._replace(paths=[path])]

    records_by_group = (read_records(spark, files, in_order) for files in groups)
    df = union_all(
        _parse_records(records, table, header)
        for records, header in zip(records_by_group, headers)
    )
    if generated_column == "series_id":
        df = df.withColumn(generated_column, F.lit(DEFAULT_SERIES_ID).cast("bigint"))
    elif generated_column:
        df = scan_large_groups(
            df.drop(generated_column),
            [],
            RECORD_ORDER,
            **{generated_column: count_before()},
        )
    df = nullify_missing_tokens(df.selectExpr(*SCHEMAS[table], "fault"))
    return df if table in _TABLES_KEEPING_MARKERS else nullify_missing_markers(df)


def read_csv(
    spark: SparkSession, folder: str, table: str, multiline: bool = True
) -> DataFrame:
    """Return ``scan_csv`` rows, preserving order within each file. A rejected record fails the job, naming its file."""
    validation_sql = (
        f"if({_IS_REJECTED}, raise_error({_ERROR_MESSAGE_SQL}) IS NULL, true)"
    )
    return (
        scan_csv(spark, folder, table, multiline, in_order=True)
        .filter(validation_sql)
        .drop("fault")
    )


def split_valid_and_rejected(
    records: DataFrame, table: str, strict: bool
) -> CsvLoadResult:
    """Stage ``scan_csv`` output so it is parsed once, and split it by outcome. If ``strict``, raise on a rejection."""
    records, metrics = materialize_with_metrics(
        stage,
        records,
        complaint=F.expr(f"min(if({_IS_REJECTED}, {_ERROR_MESSAGE_SQL}, NULL))"),
    )
    if strict and metrics["complaint"]:
        raise CsvInputError(metrics["complaint"])
    faults = records.selectExpr(
        f"'{table}' AS table_name", f"bigint({id_column(table)}) AS row_id", "fault.*"
    )
    valid_rows = (
        records.filter(f"NOT {_IS_REJECTED}").drop("fault")
        if metrics["complaint"]
        else records.drop("fault")
    )
    return CsvLoadResult(
        valid_rows,
        faults.filter("outcome = 'padded'"),
        faults.filter("outcome = 'rejected'"),
    )


def require_unique_ids(df: DataFrame, table: str) -> None:
    """Raise if a dimension table has duplicate ids, which would cause join fan-out."""
    key = id_column(table)
    if duplicate := df.groupBy(key).count().filter("count > 1").first():
        raise CsvInputError(
            f"table '{table}' lists {key} {duplicate[key]} more than once"
        )


def _parse_header(files: FileGroup) -> list[str]:
    try:
        return list(
            map(_normalize_column_name, next(csv.reader([files.header], strict=True)))
        )
    except csv.Error as error:
        raise CsvInputError(
            f"{files.paths[0]} has no header of one well-quoted line"
        ) from error


def _normalize_column_name(heading: str) -> str:
    name = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", heading.strip()).lower()
    return _COLUMN_ALIASES.get(name, name)


def _get_generated_id_column(
    table: str, headers: Iterable[Sequence[str]]
) -> str | None:
    """Return the id column to generate, if it is optional for the table and missing from every file."""
    optional_column = (
        "series_id"
        if table == "races"
        else id_column(table) if table in NUMERIC_TEXT_COLUMNS else None
    )
    return (
        None
        if any(optional_column in header for header in headers)
        else optional_column
    )


def _check_header(
    table: str, header: Sequence[str], required_columns: Sequence[str], path: str
) -> None:
    if missing := [name for name in required_columns if name not in header]:
        raise CsvInputError(
            f"{path} lacks the column(s) {', '.join(missing)} of table '{table}'"
        )
    if duplicates := [name for name in SCHEMAS[table] if header.count(name) > 1]:
        raise CsvInputError(
            f"{path} has the column(s) {', '.join(duplicates)} more than once"
        )


def _parse_records(records: DataFrame, table: str, header: Sequence[str]) -> DataFrame:
    num_columns = len(header)
    schema = (
        "".join(f"cell_{index} string, " for index in range(num_columns))
        + "corrupt string"
    )
    # Wrap from_csv in a generator so it runs once per record. Spark would inline a plain expression into every filter.
    parsed = records.select(
        "*", F.inline(F.array(F.from_csv("record", schema, _CSV_OPTIONS)))
    )
    parsed = parsed.withColumn(
        "cells", F.when(F.expr("unclosed OR corrupt IS NOT NULL"), cell_count("record"))
    )
    fault_sql = f"""if(cells IS NULL, NULL, struct(
        if(cells < {num_columns} AND NOT unclosed, 'padded', 'rejected') AS outcome,
        cells, {num_columns} AS header_cells, record, url_decode(replace(file, '+', '%2B')) AS file)) AS fault"""

    def build_cast_sql(name: str, dtype: str) -> str:
        cell = f"cell_{header.index(name)}" if name in header else "string(NULL)"
        if dtype in ("int", "bigint"):
            # Some tools export integers as floats (7.0) when the column contains nulls.
            cell = (
                f"if(endswith({cell}, '.0'), left({cell}, length({cell}) - 2), {cell})"
            )
        return f"try_cast({cell} AS {dtype}) AS {name}"

    return parsed.selectExpr(
        *(build_cast_sql(name, dtype) for name, dtype in SCHEMAS[table].items()),
        fault_sql,
        *RECORD_ORDER,
    )
