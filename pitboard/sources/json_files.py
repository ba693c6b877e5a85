"""Write UTF-8 JSON files, read them back and flatten them to one row per leaf value."""

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboard.config import get_shuffle_partitions
from pitboard.sources.files import Files
from pitboard.sources.mounted_files import (
    partition_folder_name,
    commit_staged_files,
    read_partition_folders,
    write_staged_files,
)
from pitboard.sources.whole_files import join_parts
from pitboard.sources.workspace import run_concurrently


def write_records(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite a JSON Lines dataset, keeping null fields, and return a DataFrame that reads it back."""
    path = f"{folder}/{name}"
    df.write.mode("overwrite").json(path, ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(path, mode="FAILFAST")


def write_document(df: DataFrame, order_by: Sequence[str], path: str) -> None:
    """Write the ``line`` column in order to a single file, replacing any existing file once the write completes.

    Each task sorts one range partition and writes a part file, then ``join_parts`` concatenates the parts.
    Range partitioning samples the input, so it is read twice.
    """
    spark = df.sparkSession
    fs_client = Files(df.sparkSession)
    if fs_client.is_folder(path):
        raise IsADirectoryError(f"{path} is a folder, but the document is one file")
    with fs_client.temporary_folder(fs_client.parent(path)) as staging_folder:
        sorted_df = (
            df.repartitionByRange(*order_by)
            .sortWithinPartitions(*order_by)
            .select("line")
        )
        sorted_df.write.option("maxRecordsPerFile", 0).text(
            f"{staging_folder}/parts", compression="none"
        )
        (merged_path,) = join_parts(
            spark, [fs_client.matching(staging_folder, "parts/part-*")]
        )
        fs_client.rename(merged_path, path, replace=True)


def write_documents(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    path: str,
    name: str,
    keep_others: bool,
) -> None:
    """Write the ``line`` column in order to one file per integer key: ``<path>/<key>=<value>/<name>``.

    With ``keep_others``, documents for other keys are preserved, and each existing document is replaced
    only once its new version is complete.
    """
    spark = df.sparkSession
    fs_client = Files(df.sparkSession)
    sorted_df = (
        df.repartition(get_shuffle_partitions(spark), key)
        .sortWithinPartitions(key, *order_by)
        .select(key, "line")
    )

    def overwrite(output_df: DataFrame, folder: str) -> None:
        writer = output_df.write.mode("overwrite").options(
            partitionOverwriteMode="static", maxRecordsPerFile=0
        )
        writer.partitionBy(key).text(folder, compression="none")

    def commit_part(part_path: str) -> None:
        folder = f"{path}/{part_path.split('/')[-2]}"
        fs_client.ensure_folder(folder)
        fs_client.rename(part_path, f"{folder}/{name}", replace=True)

    if fs_client.mounted_path(path):
        if not keep_others:
            overwrite(sorted_df.limit(0), path)
        with fs_client.temporary_folder(path) as staging_folder:
            target_col = F.concat(partition_folder_name(key), F.lit(f"/{name}"))
            commit_staged_files(
                write_staged_files(sorted_df, [key], staging_folder),
                target_col,
                staging_folder,
                path,
            )
    else:
        with (
            fs_client.temporary_folder(path) if keep_others else nullcontext(path)
        ) as write_folder:
            overwrite(sorted_df, write_folder)
            run_concurrently(
                spark, commit_part, fs_client.matching(write_folder, f"{key}=*/part-*")
            )


def read_documents(spark: SparkSession, key: str, path: str) -> DataFrame:
    """Read the lines written by ``write_documents`` into a ``value`` column, with each document's integer key."""
    if Files(spark).mounted_path(path):
        return read_partition_folders(spark, key, path)
    lines_df = spark.read.text(path)
    return lines_df.withColumn(
        key, (F.col(key) if key in lines_df.columns else F.lit(None)).cast("bigint")
    )


def flatten_json(df: DataFrame, depth: int) -> DataFrame:
    """Flatten the ``json`` column, rooted at ``path`` and nested at most ``depth`` levels, to one row per leaf.

    Paths are JSON Pointers. ``kind`` is text, number, boolean, null, empty_list or empty_object.
    """
    nodes_df = df.selectExpr("path", "parse_json(json) AS node")
    children_expr = """inline_outer(coalesce(
        map_entries(try_cast(node AS map<string, variant>)),
        transform(try_cast(node AS array<variant>), (value, index) -> struct(string(index) AS key, value))))"""
    for _ in range(depth):
        nodes_df = nodes_df.selectExpr("path", "node", children_expr).selectExpr(
            "concat_ws('/', path, replace(replace(key, '~', '~0'), '/', '~1')) AS path",
            "if(key IS NULL, node, value) AS node",
        )
    kind_expr = """CASE left(coalesce(to_json(node), 'null'), 1)
        WHEN '"' THEN 'text' WHEN 'n' THEN 'null' WHEN '[' THEN 'empty_list' WHEN '{' THEN 'empty_object'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END"""
    return nodes_df.withColumn("kind", F.expr(kind_expr)).selectExpr(
        "path",
        "kind",
        "if(kind IN ('text', 'boolean'), CAST(node AS string), NULL) AS text_value",
        "if(kind = 'number', CAST(node AS double), NULL) AS number_value",
    )
