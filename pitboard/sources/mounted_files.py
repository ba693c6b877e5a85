"""Write, commit and read many small text files on a mounted file system directly from Spark tasks.

Without its native library, Hadoop spawns several processes for each local file that it creates or renames, and Spark
runs one listing task per folder. With one file per key, this overhead far exceeds the time spent on the data itself.
"""

import hashlib
import os
import zlib
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pitboard.config import get_shuffle_partitions
from pitboard.sources.files import Files
from pitboard.sources.whole_files import (
    PAGE_BYTES,
    CHECKSUM_HEADER,
    compute_file_digests,
    join_parts,
)
from pitboard.sources.workspace import stage

_BATCH_BYTES = 4 << 20
_STAGED_FILE_SCHEMA = (
    "draft string, line_count bigint, byte_count bigint, sha256 string"
)


def partition_folder_name(key: str) -> Column:
    """Return the Hive-style partition folder name that Spark's writers use for an integer key."""
    return F.expr(
        f"'{key}=' || coalesce(string(`{key}`), '__HIVE_DEFAULT_PARTITION__')"
    )


def write_staged_files(
    df: DataFrame, keys: Sequence[str], staging_folder: str
) -> DataFrame:
    """Write the ``line`` column to one staged file per group of consecutive rows with equal keys in a task.

    Returns one row per file: the keys, ``draft`` (the path relative to the staging folder), ``line_count``,
    ``byte_count`` and ``sha256``. Each task attempt uses its own subfolder, and the paths sort in line order.
    """
    root, keys = Files(df.sparkSession).mounted_path(staging_folder), list(keys)

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple[pa.Scalar, ...], pa.Array]]:
        for batch in filter(len, batches):
            run_ends = {
                end
                for key in keys
                for end in pc.run_end_encode(batch[key]).run_ends.to_pylist()
            }
            for start, end in pairwise([0, *sorted(run_ends)]):
                yield tuple(batch[key][start] for key in keys), batch["line"][start:end]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt_folder = f"{TaskContext.get().partitionId():09d}-{uuid4().hex}"
        file_records = []
        Path(root, attempt_folder).mkdir()
        for key_values, chunks in groupby(split_by_key(batches), itemgetter(0)):
            staged_path = f"{attempt_folder}/{len(file_records):09d}"
            digest = hashlib.sha256()
            line_count = 0
            with open(f"{root}/{staged_path}", "wb") as sink:
                for _, lines in chunks:
                    line_list = pa.ListArray.from_arrays([0, len(lines)], lines)
                    content = (
                        pc.binary_join(line_list, pa.scalar(b"\n", lines.type))[
                            0
                        ].as_py()
                        + b"\n"
                    )
                    sink.write(content)
                    digest.update(content)
                    line_count += len(lines)
                file_records.append(
                    (
                        *key_values,
                        staged_path,
                        line_count,
                        sink.tell(),
                        digest.hexdigest(),
                    )
                )
        if file_records:
            column_names = [*keys, "draft", "line_count", "byte_count", "sha256"]
            yield pa.record_batch(
                [pa.array(column) for column in zip(*file_records)], column_names
            )

    key_schema = ", ".join(f"`{key}` {dtype}" for key, dtype in df.select(keys).dtypes)
    return df.select(*keys, F.col("line").cast("binary")).mapInArrow(
        write, f"{key_schema}, {_STAGED_FILE_SCHEMA}"
    )


def merge_staged_parts(
    parts_df: DataFrame, keys: Sequence[str], staging_folder: str
) -> DataFrame:
    """Merge the staged parts of range-partitioned, sorted lines into one staged file per key.

    Only a file that spans a partition boundary has multiple parts, so the driver collects at most one row per task.
    """
    spark = parts_df.sparkSession
    file_aggs = F.expr("collect_list(draft) AS parts"), F.expr(
        "sum(line_count) AS line_count"
    )
    single_part_aggs = (
        F.min(name).alias(name) for name in ("draft", "byte_count", "sha256")
    )
    files_df = stage(parts_df.groupBy(*keys).agg(*file_aggs, *single_part_aggs))
    multipart_df = files_df.filter("size(parts) > 1")
    merged_paths = join_parts(
        spark,
        [
            [f"{staging_folder}/{part}" for part in row.parts]
            for row in multipart_df.collect()
        ],
    )
    # A merged file shares a folder with its first part, which is the last file that its task wrote.
    task_folder = F.substring_index("draft", "/", 1)
    digests_df = compute_file_digests(spark, merged_paths).withColumn(
        "draft", F.substring_index("path", "/", -2)
    )
    merged_df = multipart_df.select(
        *keys, "line_count", task_folder.alias("task")
    ).join(digests_df.withColumn("task", task_folder), "task")
    return stage(
        files_df.filter("size(parts) = 1")
        .drop("parts")
        .unionByName(merged_df.drop("task", "path"))
    )


def commit_staged_files(
    staged_df: DataFrame, target_col: Column, staging_folder: str, folder: str
) -> None:
    """Move each staged file to its ``target_col`` path under ``folder``, atomically replacing any existing file."""
    fs_client = Files(staged_df.sparkSession)
    staging_root = fs_client.mounted_path(staging_folder)
    target_root = fs_client.mounted_path(folder)

    def commit_file(row: Row) -> None:
        staged_path = Path(staging_root, row.draft)
        target_path = Path(target_root, row.target)
        target_path.parent.mkdir(parents=True, exist_ok=True)
        try:
            staged_path.replace(target_path)
        except FileNotFoundError:
            # An earlier attempt of this task may have already committed the file.
            if target_path.stat().st_size != row.byte_count:
                raise
        # Regenerate the .crc file, or Hadoop would verify the new file against stale checksums.
        if (crc_path := target_path.with_name(f".{target_path.name}.crc")).exists():
            with target_path.open("rb") as source, crc_path.open("wb") as sink:
                sink.write(CHECKSUM_HEADER)
                while page := source.read(PAGE_BYTES):
                    sink.write(zlib.crc32(page).to_bytes(4, "big"))

    staged_df.select("draft", "byte_count", target_col.alias("target")).foreach(
        commit_file
    )


def read_partition_folders(spark: SparkSession, key: str, folder: str) -> DataFrame:
    """Read the lines of non-hidden files in ``<folder>/<key>=<number>/`` as ``value``, with their partition key."""
    root = Files(spark).mounted_path(folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines, line_folders, buffered_bytes = [], [], 0
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            for path in Path(root, name).glob("[!._]*"):
                with path.open("rb") as source:
                    for line in source:
                        lines.append(line.removesuffix(b"\n"))
                        line_folders.append(name)
                        if (
                            buffered_bytes := buffered_bytes + len(line)
                        ) >= _BATCH_BYTES:
                            yield pa.record_batch(
                                {"value": lines, "name": line_folders}
                            )
                            lines, line_folders, buffered_bytes = [], [], 0
        if lines:
            yield pa.record_batch({"value": lines, "name": line_folders})

    folder_names = pa.array(
        [name for name in os.listdir(root) if name.startswith(f"{key}=")], pa.string()
    )
    num_tasks = max(min(len(folder_names), get_shuffle_partitions(spark)), 1)
    folders_df = spark.createDataFrame(pa.table({"name": folder_names})).repartition(
        num_tasks
    )
    return folders_df.mapInArrow(read, "value binary, name string").selectExpr(
        "string(value) AS value",
        f"try_cast(substring_index(name, '=', -1) AS bigint) AS `{key}`",
    )
