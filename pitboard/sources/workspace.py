"""Materialize intermediate results in the cluster's shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from queue import Empty, SimpleQueue
from threading import Lock, Thread
from typing import Any, TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from pitboard.sources.files import Files
from pitboard.sources.tables import store_table

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_THREADS = 8
_OBSERVATION_WAIT_SECONDS = 10
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_lock = Lock()
_saved_cleanup_settings: dict[SparkSession, list[str]] = defaultdict(list)
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a single-machine session gets a default."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="pitboard-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


@cache
def session_folder(spark: SparkSession) -> str:
    """Return this session's subfolder of the checkpoint folder. It is deleted when the application exits."""
    return Files(spark).application_folder(get_checkpoint_folder(spark), "pitboard")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path, cleaned up on application exit or by the enclosing ``materialize_and_clean_up``."""
    return f"{_step_folder.get() or session_folder(spark)}/{uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Materialize rows as a reliable checkpoint, to reuse them or truncate their lineage."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize rows as Parquet.

    Prefer this to ``pin`` for large or joined tables, as it enables pruning and accurate size statistics.
    """
    return store_table(
        rows, new_scratch_path(rows.sparkSession), "staged", partition_by
    )


def make_iteration_stager(spark: SparkSession) -> Callable[[DataFrame], DataFrame]:
    """Return a ``stage`` function for loops that writes each iteration's state and then deletes the previous one."""
    fs_client = Files(spark)
    parent = new_scratch_path(spark)
    folders = []

    def stage_next(rows: DataFrame) -> DataFrame:
        folders.append(fs_client.new_folder(parent, "state"))
        staged_df = store_table(rows, folders[-1], "staged")
        while len(folders) > 1:
            fs_client.discard(folders.pop(0))
        return staged_df

    return stage_next


def materialize_and_clean_up(
    spark: SparkSession,
    compute: Callable[[], DataFrame],
    keep: Callable[[DataFrame], DataFrame] = stage,
) -> DataFrame:
    """Materialize the result of ``compute`` with ``keep``, then delete the scratch tables it created in this thread."""
    fs_client, context = Files(spark), copy_context()
    folder = fs_client.new_folder(session_folder(spark), "step")
    context.run(_step_folder.set, folder)
    try:
        return keep(context.run(compute))
    finally:
        fs_client.discard(folder)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within this block, delete shuffle files when their query ends instead of waiting for garbage collection."""
    # Multiple threads may be in this block at once. The last one to exit restores the original setting.
    with _cleanup_lock:
        _saved_cleanup_settings[spark].append(spark.conf.get(_SHUFFLE_CLEANUP_CONF))
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, _saved_cleanup_settings[spark].pop())


def materialize_with_metrics(
    keep: Callable[[DataFrame], DataFrame], rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize rows with ``pin`` or ``stage`` and compute aggregate metrics in the same pass."""
    aggs = [metric.alias(name) for name, metric in metrics.items()]
    observation = Observation()
    metrics_queue = SimpleQueue()
    materialized_df = keep(rows.observe(observation, *aggs))
    # Observed metrics arrive in a listener event that a busy cluster may drop, which would block forever.
    Thread(target=lambda: metrics_queue.put(observation.get), daemon=True).start()
    try:
        return materialized_df, metrics_queue.get(timeout=_OBSERVATION_WAIT_SECONDS)
    except Empty:
        return materialized_df, materialized_df.agg(*aggs).first().asDict()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``action`` on each item in a thread pool, so the jobs share the cluster. Returns the results by item."""
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}


def run_in_background(
    spark: SparkSession, step: Callable[[], Result]
) -> Callable[[], Result]:
    """Start a shared upstream step in a background thread and return a function that waits for its result."""
    pool = ThreadPoolExecutor(1)
    future = pool.submit(inheritable_thread_target(spark)(step))
    pool.shutdown(wait=False)
    return future.result
