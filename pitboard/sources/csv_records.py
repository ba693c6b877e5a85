"""Split CSV files into records in parallel, even when quoted cells contain line breaks.

Spark reads a file as lines, one split (byte range) per task. A line starts a record unless it begins inside
a quoted cell, which depends on all preceding lines. However, a line's effect on the quote state is just two
flags: it may *reset* the state, with a quote that cannot open a cell, and then *flip* it, with an odd number
of quotes that can. A whole split reduces to the same two flags. A prefix scan over one row per split therefore
gives each task its initial state, and the same scan over the task's own lines finds the record boundaries.

Only splits that contain part of a multiline record are shuffled, and files too small for Spark to split are
handled by the task that reads them. A quote inside an unquoted cell, as in ``17" rim``, is a literal character.
"""

from collections import defaultdict
from collections.abc import Sequence
from math import inf
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from pitboard.config import RECORD_BYTES
from pitboard.operators.skew import broadcast_if_small
from pitboard.sources.files import Files, literal_path
from pitboard.sources.workspace import run_concurrently, materialize_with_metrics, pin

# Sort columns that restore the source file order of records.
RECORD_ORDER = ("file", "split", "line", "part")

_SPLIT_KEYS = ["file", "split"]
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_LAST_LINE = 2**63 - 1
_OPENED_CELL = r'(?<![^,\r\n])"(?:[^"]++|"")*+'
_QUOTED_CELL = f'{_OPENED_CELL}"?'
_RECORD = rf'(?:[^"\r\n]++|{_QUOTED_CELL}|")++'
_UNCLOSED = rf'\A(?:{_OPENED_CELL}"|[^"]++|(?<=[^,])")*+"'


class CsvInputError(ValueError):
    """Raised when a CSV input is missing or invalid."""


class FileGroup(NamedTuple):
    """Files with the same ``header`` line, of which all or none have a line that ends inside a quoted cell.

    Where they have such a line, they are cut at ``separator``: a carriage return if their header ends in that alone.
    ``largest`` is the most bytes that one of them can hold, which is unknown, and so infinite, if it is compressed.
    """

    header: str
    multiline: bool
    separator: str
    paths: list[str]
    largest: float


def group_files(spark: SparkSession, path: str) -> list[FileGroup]:
    """Group the files at ``path`` by header and line format. Each executor task emits one summary row per file."""
    lines = _read_lines(spark, [path], separator=None).filter(_has_text("value"))
    # Including collect_set makes Spark use hash aggregation instead of sorting all lines.
    file_stats = lines.groupBy("file", "size").agg(
        F.expr("min_by(value, struct(split, line))"), F.collect_set("flips")
    )
    formats, sizes, groups = {}, {}, defaultdict(list)
    for file, size, header, flips in sorted(file_stats.collect()):
        formats[unquote(file)], sizes[unquote(file)] = (header, any(flips)), (
            size if file.endswith(".csv") else inf
        )
    split_threshold = _max_unsplit_bytes(spark)
    large_multiline_files = [
        file
        for file, (_, multiline) in formats.items()
        if multiline and sizes[file] > split_threshold
    ]
    line_endings = (
        run_concurrently(spark, Files(spark).first_line_end, large_multiline_files)
        if large_multiline_files
        else {}
    )
    for file, (header, multiline) in formats.items():
        groups[
            header, multiline, "\r" if line_endings.get(file) == "\r" else "\n"
        ].append(file)
    return [
        FileGroup(*group_key, paths, max(map(sizes.get, paths)))
        for group_key, paths in groups.items()
    ]


def read_records(
    spark: SparkSession, files: FileGroup, in_order: bool = False
) -> DataFrame:
    """Return each ``record`` without its line ending, its ``RECORD_ORDER``, and whether a quote is ``unclosed`` at EOF.

    Blank lines and headers are skipped, including headers repeated in concatenated exports.
    With ``in_order``, shuffled records are restored to split order, at the cost of shuffling the other records too.
    """
    if files.multiline:
        all_files_small = files.largest <= _max_unsplit_bytes(spark)
        chunks = (
            _read_whole_files(spark, files.paths)
            if all_files_small
            else _read_multiline_records(spark, files, in_order)
        )
        # Merged lines may still contain several records, because both CR and LF terminate a record.
        parts = F.regexp_extract_all(
            F.expr(r"trim(TRAILING '\r\n' FROM value)"), F.lit(_RECORD), 0
        )
        parts = F.posexplode(parts).alias("part", "record")
        records = chunks.select(*_SPLIT_KEYS, "line", parts).withColumn(
            "unclosed", F.col("record").rlike(_UNCLOSED)
        )
    else:
        lines = _read_lines(spark, files.paths, separator=None)
        records = lines.selectExpr(
            *_SPLIT_KEYS, "line", "0 AS part", "value AS record", "false AS unclosed"
        )
    return records.filter(_has_text("record") & (F.col("record") != files.header))


def cell_count(record_column: str) -> Column:
    """Count the cells in a record, including empty ones."""
    return (
        F.regexp_count(F.regexp_replace(record_column, _QUOTED_CELL, ""), F.lit(","))
        + 1
    )


def _max_unsplit_bytes(spark: SparkSession) -> int:
    """Return the largest file size that Spark always reads in a single task."""
    sql_conf = spark._jsparkSession.sessionState().conf()
    return min(sql_conf.filesOpenCostInBytes(), sql_conf.filesMaxPartitionBytes())


def _has_text(column: str) -> Column:
    return F.expr(rf"ascii({column}) > 32 OR btrim({column}, ' \t') != ''")


def _read_lines(
    spark: SparkSession, paths: Sequence[str], separator: str | None
) -> DataFrame:
    other_separator = r"\n" if separator == "\r" else r"\r"
    lines = spark.read.text(
        list(map(literal_path, paths)), lineSep=separator
    ).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_size AS size",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line",
        "value",
        # Doubled quotes do not affect the state. Mark potential opening quotes with LF, which appears nowhere else.
        rf"""replace(',' || replace(replace(value, '""'), '{other_separator}', ','), ',"', '\n') AS marked""",
    )
    tail_sql = """substring_index(marked, '"', -1)"""
    flips_sql = rf"(octet_length({tail_sql}) - octet_length(replace({tail_sql}, '\n'))) % 2 = 1 AS flips"
    return lines.selectExpr(
        *_SPLIT_KEYS,
        "size",
        "line",
        "value",
        """contains(marked, '"') AS resets""",
        flips_sql,
    )


def _read_whole_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    contents = spark.read.text(list(map(literal_path, paths)), wholetext=True)
    strip_bom_sql = "trim(LEADING '\N{BYTE ORDER MARK}' FROM value) AS value"
    return contents.selectExpr(
        "_metadata.file_path AS file", "0L AS split", "0L AS line", strip_bom_sql
    )


def _read_lines_in_fixed_splits(spark: SparkSession, files: FileGroup) -> DataFrame:
    """Read lines with stable splits across jobs. By default, split size depends on the currently available cores."""
    # A scan uses the config of the session that created it, so a private clone keeps that config fixed.
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set(
        _MIN_PARTITIONS_CONF,
        spark.conf.get(_MIN_PARTITIONS_CONF, None)
        or spark.sparkContext.defaultParallelism,
    )
    lines = _read_lines(cloned_session, files.paths, files.separator)
    return spark.createDataFrame([], lines.schema).limit(0).union(lines)


def _with_quote_state(
    df: DataFrame, window: WindowSpec, initial_state: Column
) -> DataFrame:
    """Flag whether each row starts ``inside`` a quoted cell, given the ``initial_state`` of the first row."""
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("flipped", F.count_if("flips").over(preceding_rows))
    flips_before_reset = F.coalesce(
        F.max(F.when(F.col("resets"), F.col("flipped"))).over(preceding_rows),
        -initial_state.cast("int"),
    )
    return df.withColumn("inside", (F.col("flipped") - flips_before_reset) % 2 == 1)


def _scan_splits(lines: DataFrame) -> DataFrame:
    """Return one row per split with its sequence ``number`` and quote state.

    ``continues`` flags a split that starts mid-record, and ``origin`` is the split where that record began.
    ``broken`` flags a split that contains part of a multiline record.
    """
    splits = lines.groupBy(_SPLIT_KEYS).agg(
        F.expr("max(if(resets, line, -1)) AS last_reset"),
        F.expr("collect_list(if(flips, line, NULL)) AS flipping"),
        F.expr("any(resets != flips) AS can_close"),
        F.expr("sum(octet_length(value) + 1) AS bytes"),
    )
    splits = splits.selectExpr(
        *_SPLIT_KEYS,
        "can_close",
        "bytes",
        "last_reset >= 0 AS resets",
        "size(filter(flipping, line -> line >= last_reset)) % 2 = 1 AS flips",
        "size(flipping) > 0 AS has_break",
    )
    file_window = Window.partitionBy("file").orderBy("split")
    splits = _with_quote_state(splits, file_window, F.lit(False)).withColumn(
        "enclosed", F.expr("inside AND NOT can_close")
    )
    origin = F.max(F.when(~F.col("enclosed"), F.col("split"))).over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return splits.withColumn("origin", origin).selectExpr(
        *_SPLIT_KEYS,
        "origin",
        "row_number() OVER (ORDER BY file, split) - 1 AS number",
        "inside AS continues",
        "inside OR has_break AS broken",
        "sum(if(enclosed, bytes, 0)) OVER (PARTITION BY file, origin) AS enclosed_bytes",
    )


def _read_multiline_records(
    spark: SparkSession, files: FileGroup, in_order: bool
) -> DataFrame:
    """Read the files as lines, merging the lines that a quoted cell spans into a single row."""
    lines = _read_lines_in_fixed_splits(spark, files)
    splits, metrics = materialize_with_metrics(
        pin,
        _scan_splits(lines),
        splits=F.count("*"),
        broken=F.count_if("broken"),
        longest=F.max("enclosed_bytes"),
        file=F.max_by("file", "enclosed_bytes"),
    )
    if metrics["longest"] > (limit := RECORD_BYTES.get(spark)):
        raise CsvInputError(
            f"{unquote(metrics['file'])} has a quote that stays open for more than {limit} bytes"
        )
    lines = lines.join(broadcast_if_small(splits, metrics["splits"]), _SPLIT_KEYS)
    merged = _merge_continuation_lines(
        lines.filter("broken").repartitionById(max(metrics["broken"], 1), "number"),
        files.separator,
    )
    if metrics["broken"] < metrics["splits"]:
        merged = merged.unionByName(lines.filter("NOT broken").select(merged.columns))
    return (
        merged.repartitionById(metrics["splits"], "number").sortWithinPartitions("line")
        if in_order
        else merged
    )


def _merge_continuation_lines(lines: DataFrame, separator: str) -> DataFrame:
    def build_concat_aggs(order_by: str) -> list[Column]:
        text = F.array_join(
            F.expr(f"sort_array(collect_list(struct({order_by}, value))).value"),
            separator,
        )
        return [
            text.alias("value"),
            F.expr(f"max_by(unclosed, {order_by}) AS unclosed"),
        ]

    split_window = Window.partitionBy("number").orderBy("line")
    lines = _with_quote_state(lines, split_window, F.col("continues")).withColumns(
        {
            "start": F.max(F.when(~F.col("inside"), F.col("line"))).over(split_window),
            "unclosed": F.expr("(inside AND NOT resets) != flips"),
        }
    )
    fragments = lines.groupBy("start", "number", *_SPLIT_KEYS, "origin").agg(
        *build_concat_aggs("line")
    )
    is_complete = F.expr("start IS NOT NULL AND NOT unclosed")
    # A split has at most two incomplete fragments. A cross-split record sorts last in the split where it began.
    cross_split_records = fragments.filter(~is_complete).groupBy(
        "file", F.expr("if(start IS NULL, origin, split) AS home")
    )
    cross_split_records = cross_split_records.agg(
        F.min("number").alias("number"), *build_concat_aggs("split")
    )
    complete_records = fragments.filter(is_complete).selectExpr(
        *_SPLIT_KEYS, "number", "start AS line", "value"
    )
    return complete_records.union(
        cross_split_records.selectExpr(
            "file", "home", "number", str(_LAST_LINE), "value"
        )
    )
