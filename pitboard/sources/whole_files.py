"""Concatenate the part files written by Spark tasks into single files, and compute their checksums."""

import hashlib
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from pitboard.config import COPY_BYTES, get_shuffle_partitions
from pitboard.operators.combine import union_all
from pitboard.sources.files import Files, literal_path
from pitboard.sources.workspace import run_concurrently

_BUFFER_BYTES = 1 << 20
PAGE_BYTES = 4096
# Header of a Hadoop .crc file: the magic bytes, then the number of bytes covered by each CRC-32.
CHECKSUM_HEADER = b"crc\0" + PAGE_BYTES.to_bytes(4, "big")
_DIGEST_SCHEMA = "path string, byte_count bigint, sha256 string"


def join_parts(spark: SparkSession, part_groups: Sequence[Sequence[str]]) -> list[str]:
    """Concatenate each group of text part files in task order and return the resulting paths.

    Each group needs its own staging folder. HDFS relinks the parts' blocks. On a mounted file system, offsets
    are computed from the part sizes, so tasks write their byte ranges in parallel. Other stores allow only one
    writer per file, so a single task streams the completed parts into it. No data passes through the driver.
    """
    # Task numbers are only zero-padded to five digits, so sort by length first to keep numeric order.
    part_groups = [
        tuple(sorted(parts, key=lambda part: (len(part), part)))
        for parts in part_groups
    ]
    fs_client = Files(spark)
    multipart_groups = [parts for parts in part_groups if len(parts) > 1]
    if not multipart_groups:
        merged_paths = {}
    elif fs_client.can_concatenate(multipart_groups[0][0]):
        merged_paths = run_concurrently(spark, fs_client.concatenate, multipart_groups)
    elif fs_client.mounted_path(multipart_groups[0][0]):
        merged_paths = _fill_ranges(spark, multipart_groups)
    else:
        merged_paths = run_concurrently(
            spark, lambda parts: _concat_by_streaming(spark, parts), multipart_groups
        )
    return [merged_paths.get(parts, parts[0]) for parts in part_groups]


def _fill_ranges(
    spark: SparkSession, part_groups: Sequence[tuple[str, ...]]
) -> dict[tuple[str, ...], str]:
    # Align ranges to page boundaries rather than part boundaries, so that no two nodes write to the same page.
    fs_client = Files(spark)
    range_size = -(-COPY_BYTES.get(spark) // PAGE_BYTES) * PAGE_BYTES
    targets = {parts: f"{fs_client.parent(parts[0])}/joined" for parts in part_groups}
    ranges = defaultdict(list)
    for parts, target in targets.items():
        (path := Path(fs_client.mounted_path(target))).touch()
        # Without its own .crc file, Hadoop would verify this file against the checksums of the one it replaces.
        (crc_path := path.with_name(f".{path.name}.crc")).write_bytes(CHECKSUM_HEADER)
        start = 0
        for part in parts:
            end, source = start + fs_client.size(part), fs_client.mounted_path(part)
            for range_start in range(start // range_size * range_size, end, range_size):
                copy_start = max(range_start, start)
                ranges[path, crc_path, range_start].append(
                    (
                        source,
                        copy_start - start,
                        min(range_start + range_size, end) - copy_start,
                    )
                )
            start = end

    # Idempotent: a retried task writes the same bytes at the same offsets.
    def write_range(
        task: tuple[tuple[Path, Path, int], list[tuple[str, int, int]]],
    ) -> None:
        (path, crc_path, range_start), segments = task
        data = bytearray()
        for source, source_offset, size in segments:
            with open(source, "rb") as stream:
                stream.seek(source_offset)
                data += stream.read(size)
        checksums = (
            zlib.crc32(data[i : i + PAGE_BYTES]).to_bytes(4, "big")
            for i in range(0, len(data), PAGE_BYTES)
        )
        writes = (path, range_start, data), (
            crc_path,
            len(CHECKSUM_HEADER) + range_start // PAGE_BYTES * 4,
            b"".join(checksums),
        )
        for file_path, offset, content in writes:
            with open(file_path, "r+b") as sink:
                sink.seek(offset)
                sink.write(content)

    spark.sparkContext.parallelize(list(ranges.items()), max(len(ranges), 1)).foreach(
        write_range
    )
    return targets


def _concat_by_streaming(spark: SparkSession, parts: Sequence[str]) -> str:
    fs_client = Files(spark)
    folder = f"{fs_client.parent(parts[0])}/joined"
    # A single scan would order the parts by size. A union preserves their order.
    lines_df = union_all(
        spark.read.text(literal_path(part), lineSep="\n") for part in parts
    )
    lines_df.coalesce(1).write.option("maxRecordsPerFile", 0).text(
        folder, compression="none"
    )
    return fs_client.matching(folder, "part-*")[0]


def compute_file_digests(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the ``path``, ``byte_count`` and hex ``sha256`` digest of each non-empty file.

    Spark reads each small file as one value. Larger files are streamed through PyArrow, which must support
    their file system.
    """
    if not paths:
        return spark.createDataFrame([], _DIGEST_SCHEMA).limit(0)

    def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = []
            for path in batch["path"].to_pylist():
                file_system, file_path = fs.FileSystem.from_uri(
                    quote(re.sub("^s3a:", "s3:", path), safe="/:@")
                )
                digest = hashlib.sha256()
                with file_system.open_input_stream(
                    file_path, compression=None
                ) as source:
                    while chunk := source.read(_BUFFER_BYTES):
                        digest.update(chunk)
                digests.append(digest.hexdigest())
            yield batch.append_column("sha256", pa.array(digests, pa.string()))

    files_df = spark.read.format("binaryFile").load(list(map(literal_path, paths)))
    max_bytes = COPY_BYTES.get(spark)
    metadata_cols = "path", "length AS byte_count"
    small_df = files_df.filter(f"length <= {max_bytes}").selectExpr(
        *metadata_cols, "sha2(content, 256) AS sha256"
    )
    large_df = files_df.filter(f"length > {max_bytes}").selectExpr(*metadata_cols)
    return small_df.union(
        large_df.repartition(get_shuffle_partitions(spark), "path").mapInArrow(
            hash_files, _DIGEST_SCHEMA
        )
    )
