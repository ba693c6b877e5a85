"""Running aggregates (prefix scans) over ordered groups of any size.

A window function processes each group in a single task. These scans split a large group into consecutive
blocks, scan the blocks in parallel, and merge each block's results with the aggregate of the preceding blocks.

All scans are exclusive: they cover only the rows before the current one. The ordering must have no ties,
and keys must not be null.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pitboard.config import WINDOW_LIMIT
from pitboard.operators.skew import split_by_size
from pitboard.sources.workspace import pin

Order = Sequence[str | Column]


class ScanAggregate(NamedTuple):
    """An aggregate of ``value`` and a function to merge its partial results, any of which may be null."""

    value: str | Column
    aggregate: Callable[[str | Column], Column]
    merge: Callable[[Column, Column], Column]


def sum_before(value: str | Column) -> ScanAggregate:
    """Define a running sum over the preceding rows, or 0 if there are none."""
    return ScanAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def count_before() -> ScanAggregate:
    """Define a running count of the preceding rows."""
    return sum_before(F.lit(1))


def min_before(value: str | Column) -> ScanAggregate:
    """Define a running minimum over the preceding rows, or null if there are none."""
    return ScanAggregate(value, F.min, F.least)


def max_before(value: str | Column) -> ScanAggregate:
    """Define a running maximum over the preceding rows, or null if there are none."""
    return ScanAggregate(value, F.max, F.greatest)


def scan_groups(
    rows: DataFrame, keys: Sequence[str], order: Order, /, **folds: ScanAggregate
) -> DataFrame:
    """Add a column per running aggregate, for groups that are mostly small. Reads the input more than once."""
    small_groups, large_groups = split_by_size(
        rows, keys, WINDOW_LIMIT.get(rows.sparkSession)
    )
    window = _preceding_rows_window(keys, order)
    scanned = small_groups.withColumns(
        {
            name: agg.merge(agg.aggregate(agg.value).over(window), F.lit(None))
            for name, agg in folds.items()
        }
    )
    if large_groups is None:
        return scanned
    return scanned.unionByName(
        scan_large_groups(large_groups.drop("group_size"), keys, order, **folds)
    )


def scan_large_groups(
    rows: DataFrame, keys: Sequence[str], order: Order, /, **folds: ScanAggregate
) -> DataFrame:
    """Add a column per running aggregate, for groups of unbounded size or the whole table if ``keys`` is empty."""
    # Range partition boundaries are sampled, so materialize the result to give both branches the same blocks.
    blocks = pin(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_block", F.spark_partition_id()
        )
    )
    return prefix_scan_by_block(blocks, keys, "_block", order, **folds).drop("_block")


def prefix_scan_by_block(
    rows: DataFrame,
    keys: Sequence[str],
    block: str,
    order: Order,
    /,
    **folds: ScanAggregate,
) -> DataFrame:
    """Add a column per running aggregate, ordering rows by ``block`` and then by ``order`` within each block."""
    block_totals = rows.groupBy(*keys, block).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in folds.items())
    )
    block_window = _preceding_rows_window(keys, [block])
    prefix_cols = (
        agg.aggregate(name).over(block_window).alias(name)
        for name, agg in folds.items()
    )
    block_prefixes = block_totals.select(
        *keys, block, F.struct(*prefix_cols).alias("_carry")
    )

    row_window = _preceding_rows_window([*keys, block], order)
    local_scans = rows.withColumns(
        {name: agg.aggregate(agg.value).over(row_window) for name, agg in folds.items()}
    )
    merged_cols = {
        name: agg.merge(F.col(name), F.col(f"_carry.{name}"))
        for name, agg in folds.items()
    }
    return (
        local_scans.join(block_prefixes, [*keys, block])
        .withColumns(merged_cols)
        .drop("_carry")
    )


def _preceding_rows_window(keys: Sequence[str], order: Order) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
