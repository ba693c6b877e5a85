"""Helpers for running Python functions on Arrow batches and materialising expensive intermediate results."""

import io
import re
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from importlib import resources
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitboard.config import get_shuffle_partitions
from pitboard.sources.files import Files
from pitboard.sources.workspace import (
    new_scratch_path,
    session_folder,
    shuffles_freed,
    stage,
)

ColumnBatch = dict[str, object]

# Small enough for a batch's working arrays to fit in the CPU cache.
_SLICE_BYTES = 1 << 19
_lock = Lock()


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Ship this library to the executors and run ``mapInArrow`` with a function that yields dicts of columns."""
    ship_library(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return rows.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_text_batches(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], ColumnBatch],
    schema: str,
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches holding about ``slice_bytes`` of ``text``. Individual texts are never split."""
    return map_partitions(
        rows, lambda batches: map(func, slices(batches, slice_bytes)), schema
    )


def slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices holding about ``slice_bytes`` of ``text`` each."""
    for batch in filter(len, batches):
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // slice_bytes
        )
        boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(batch)]
        yield from (
            batch.slice(start, end - start)
            for start, end in zip(boundaries, boundaries[1:])
        )


def _to_record_batch(columns: ColumnBatch, schema: pa.Schema) -> pa.RecordBatch:
    def to_array(values: object, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.RecordBatch.from_arrays(
        [to_array(columns[field.name], field.type) for field in schema], schema=schema
    )


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` using the session's shuffle partition count, for small but compute-heavy inputs."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def settle(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` with ``stage`` and eagerly clean up the upstream shuffle files."""
    with shuffles_freed(rows.sparkSession):
        return stage(rows)


def create_task_folder(spark: SparkSession, folder: str | None = None) -> str:
    """Create a folder that tasks write to directly and return its URI. Defaults to a new shared scratch path."""
    fs_client = Files(spark)
    folder = folder or new_scratch_path(spark)
    fs_client.ensure_folder(folder)
    return fs_client.uri(folder)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to an Arrow filesystem and path for use in tasks, mapping Hadoop's ``s3a`` scheme to ``s3``."""
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    with _lock:
        _add_library_to_context(spark.sparkContext)


@cache
def _add_library_to_context(context: SparkContext) -> None:
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        pending = [("pitboard", resources.files("pitboard"))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    spark = SparkSession.active()
    fs_client = Files(spark)
    path = f"{session_folder(spark)}/pitboard-tasks.zip"
    fs_client.create(path, zip_buffer.getvalue())
    context.addPyFile(fs_client.uri(path))
