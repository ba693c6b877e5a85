"""Helpers for handling data skew and choosing an execution strategy based on data size."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitboard.config import BROADCAST_LIMIT
from pitboard.sources.workspace import stage


class SizeSplit(NamedTuple):
    """Rows of small groups (``ordinary``) and, if any, of large groups with their ``group_size`` (``crowded``)."""

    ordinary: DataFrame
    crowded: DataFrame | None


def split_by_size(rows: DataFrame, keys: Sequence[str], limit: int) -> SizeSplit:
    """Separate groups with more than ``limit`` rows from the rest.

    Triggers a job immediately, and both outputs read the input again, so ``pin`` inputs that are
    expensive to compute. Keys must not be null.
    """
    hot_keys = (
        rows.groupBy(*keys)
        .agg(F.expr("count(*) AS group_size"))
        .filter(f"group_size > {limit}")
    )
    if hot_keys.isEmpty():
        return SizeSplit(rows, None)
    hot_keys = stage(hot_keys)
    return SizeSplit(
        rows.join(hot_keys, list(keys), "left_anti"), rows.join(hot_keys, list(keys))
    )


def join_aggregated(
    rows: DataFrame, aggregated: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join rows to a DataFrame that was just aggregated by the join keys.

    Spark only splits a skewed join key if both sides come directly from a shuffle. The aggregate is
    already partitioned by its keys, so a rebalance hint is needed to force that shuffle.
    """
    return rows.join(aggregated.hint("rebalance"), list(keys))


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, like a window function but without sending a group to one task.

    Reads the input twice.
    """
    return join_aggregated(rows, rows.groupBy(*keys).agg(*aggregates), keys)


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` is within ``BROADCAST_LIMIT``.

    Spark has no size statistics for a checkpoint, so without the hint it shuffles both sides of a join.
    """
    return (
        F.broadcast(rows)
        if row_count <= BROADCAST_LIMIT.get(rows.sparkSession)
        else rows
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate in bytes. For a plain scan, this is the total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def will_be_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto-broadcast join threshold."""
    return (
        estimated_bytes(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
