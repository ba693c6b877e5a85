"""Export one bundle per championship: the six CSV inputs of the dashboard job, plus a manifest for verification.

::

    series_bundles/series_id=7/races.csv, results.csv, ...    the series' data files
    series_bundles/series_id=7/_manifest.json                 its six manifest entries, shipped with the files
    series_bundles/manifest.parquet                           written last, so it marks a complete run

Rows are range-partitioned regardless of file boundaries, so a series of any size is written in parallel.
"""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboard.config import get_shuffle_partitions
from pitboard.operators.combine import union_all
from pitboard.sources.csv_files import FILE_ALIASES, format_csv_line
from pitboard.sources.files import Files
from pitboard.sources.json_files import write_documents
from pitboard.sources.mounted_files import (
    partition_folder_name,
    commit_staged_files,
    merge_staged_parts,
    write_staged_files,
)
from pitboard.sources.schemas import (
    DASHBOARD_FACTS,
    DASHBOARD_INPUTS,
    SCHEMAS,
    id_column,
    source_columns,
)
from pitboard.sources.tables import ParquetTables, store_table, table_path
from pitboard.sources.whole_files import compute_file_digests, join_parts
from pitboard.sources.workspace import run_concurrently, new_scratch_path, stage

_FILE_KEY_COLUMNS = ["series_id", "file_name"]
# Captures the series id and file name from either a final path or a part-file path.
_BUNDLE_PATH_PATTERN = r"/series_id=(-?[0-9]+)/(?:file_name=)?([a-z_]+\.csv)[^=]*$"


def series_source_bundles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each championship's races, results, standings, drivers and teams as CSV files, and store their manifest.

    Each bundle contains all years and all row versions for its series, plus one copy of each known driver and
    team they reference. Existing bundles are left in place until all new files are complete.
    """
    fs = Files(spark)
    output_dir = output_dir or new_scratch_path(spark)
    folder = f"{output_dir}/series_bundles"
    lines = stage(_build_bundle_lines(ParquetTables(spark, data_dir)))
    with fs.temporary_folder(output_dir) as staging:
        stage_files = (
            _stage_via_mount if fs.mounted_path(staging) else _stage_via_hadoop
        )
        manifest_df, commit = stage_files(lines, staging, folder)
        manifest_json_df = manifest_df.select(
            *_FILE_KEY_COLUMNS, F.to_json(F.struct("*")).alias("line")
        )
        write_documents(
            manifest_json_df,
            "series_id",
            ["file_name"],
            folder,
            "_manifest.json",
            keep_others=False,
        )
        commit()
    return store_table(manifest_df, folder, "manifest")


def verify_bundles(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the files that do not match the manifest, each with a ``fault`` of missing, unlisted or altered."""
    folder = f"{output_dir}/series_bundles"
    expected_df = spark.read.parquet(table_path(folder, "manifest")).selectExpr(
        *_FILE_KEY_COLUMNS, "sha256 AS listed"
    )
    actual_df = _build_manifest(
        spark, Files(spark).matching(folder, "series_id=*/*.csv")
    )
    fault = "CASE WHEN sha256 IS NULL THEN 'missing' WHEN listed IS NULL THEN 'unlisted' ELSE 'altered' END AS fault"
    return (
        expected_df.join(actual_df, _FILE_KEY_COLUMNS, "full")
        .filter("NOT sha256 <=> listed")
        .selectExpr(*_FILE_KEY_COLUMNS, fault)
    )


def _build_bundle_lines(tables: ParquetTables) -> DataFrame:
    """Build one row per CSV ``line`` of every bundle file, with ``id`` as the sort key."""
    race_series_df = tables["races"].select("race_id", "series_id")
    dfs = {"races": tables["races"]} | {
        table: tables[table].join(race_series_df, "race_id")
        for table in DASHBOARD_FACTS
    }
    for table in ("drivers", "constructors"):
        join_key = id_column(table)
        referenced_ids_df = union_all(
            dfs[fact].select("series_id", join_key)
            for fact in DASHBOARD_FACTS
            if join_key in SCHEMAS[fact]
        )
        dfs[table] = tables[table].join(referenced_ids_df.distinct(), join_key)

    file_names = {
        table: f"{FILE_ALIASES.get(table, table)}.csv" for table in DASHBOARD_INPUTS
    }
    line_dfs = [
        dfs[table].select(
            "series_id",
            F.lit(name).alias("file_name"),
            F.lit(True).alias("is_row"),
            F.col(id_column(table)).alias("id"),
            format_csv_line(source_columns(table), bare_marker=True).alias("line"),
        )
        for table, name in file_names.items()
    ]
    headers = ", ".join(
        f"'{name}', '{_to_camel_case(','.join(source_columns(table)))}'"
        for table, name in file_names.items()
    )
    header_expr = f"stack({len(file_names)}, {headers}) AS (file_name, line)"
    return union_all(
        [
            *line_dfs,
            race_series_df.select("series_id")
            .distinct()
            .selectExpr("*", "false AS is_row", header_expr),
        ]
    )


def _to_camel_case(text: str) -> str:
    return re.sub("_(.)", lambda match: match[1].upper(), text)


def _stage_via_mount(
    lines: DataFrame, staging: str, folder: str
) -> tuple[DataFrame, Callable[[], object]]:
    """Write the files to a mounted staging directory. Return their manifest and a callback that commits them."""
    staged_df = merge_staged_parts(
        write_staged_files(_sort_lines(lines), _FILE_KEY_COLUMNS, staging),
        _FILE_KEY_COLUMNS,
        staging,
    )
    manifest_df = staged_df.selectExpr(
        *_FILE_KEY_COLUMNS, "line_count - 1 AS row_count", "byte_count", "sha256"
    )
    target_path = F.concat_ws("/", partition_folder_name("series_id"), "file_name")
    return manifest_df, lambda: commit_staged_files(
        staged_df, target_path, staging, folder
    )


def _stage_via_hadoop(
    lines: DataFrame, staging: str, folder: str
) -> tuple[DataFrame, Callable[[], object]]:
    """Like ``_stage_via_mount``, but for storage accessible only through Spark's readers and writers."""
    spark = lines.sparkSession
    fs = Files(lines.sparkSession)
    staged_paths = _write_files(lines, f"{staging}/parts")
    counts_df = lines.groupBy(_FILE_KEY_COLUMNS).agg(
        F.count_if("is_row").alias("row_count")
    )

    def commit_file(staged_path: str) -> None:
        series_id, file_name = re.search(_BUNDLE_PATH_PATTERN, staged_path).groups()
        fs.rename(staged_path, f"{folder}/series_id={series_id}/{file_name}")

    return stage(
        counts_df.join(_build_manifest(spark, staged_paths), _FILE_KEY_COLUMNS)
    ), lambda: run_concurrently(spark, commit_file, staged_paths)


def _sort_lines(lines: DataFrame) -> DataFrame:
    spark = lines.sparkSession
    sort_cols = [*_FILE_KEY_COLUMNS, "is_row", "id", "line"]
    # Salt the range key with the input partition id, so that even duplicate rows can be spread across partitions.
    salted_df = lines.withColumn("reader", F.spark_partition_id())
    sorted_df = salted_df.repartitionByRange(
        get_shuffle_partitions(spark), *sort_cols, "reader"
    ).sortWithinPartitions(sort_cols)
    return sorted_df.select(*_FILE_KEY_COLUMNS, "line")


def _write_files(lines: DataFrame, folder: str) -> list[str]:
    """Write part files to a staging directory, merge them per output file, and return the merged paths."""
    spark = lines.sparkSession
    _sort_lines(lines).write.partitionBy(_FILE_KEY_COLUMNS).option(
        "maxRecordsPerFile", 0
    ).text(folder, "none")
    parts_by_dir: dict[str, list[str]] = {}
    for part_path in Files(spark).matching(folder, "*/*/part-*"):
        parts_by_dir.setdefault(part_path.rpartition("/")[0], []).append(part_path)
    return join_parts(spark, list(parts_by_dir.values()))


def _build_manifest(spark: SparkSession, paths: list[str]) -> DataFrame:
    series_id, file_name = (
        F.regexp_extract("path", _BUNDLE_PATH_PATTERN, group) for group in (1, 2)
    )
    return compute_file_digests(spark, paths).select(
        series_id.try_cast("bigint").alias("series_id"),
        file_name.alias("file_name"),
        "byte_count",
        "sha256",
    )
