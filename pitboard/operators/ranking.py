"""Top-k and ranking operators that avoid sorting all rows in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitboard.config import WINDOW_LIMIT
from pitboard.operators.scans import Order, count_before, scan_large_groups, sum_before
from pitboard.operators.skew import split_by_size


def top_k(df: DataFrame, keys: Sequence[str], order: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows per group, or overall if ``keys`` is empty, numbered in ``rank``.

    Each map task keeps only its local top ``k`` per group before the shuffle, provided ``k`` is
    within ``spark.sql.optimizer.windowGroupLimitThreshold`` (default 1000). Sorting is fastest
    with the highest-cardinality key first.
    """
    candidates = df if keys else df.orderBy(*order).limit(k)
    ranked = candidates.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(f"rank <= {k}")


def first_per_group(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group, with all its columns."""
    return top_k(df, keys, order, 1).drop("rank")


def number_rows(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Add a 1-based row number, ``rank``, within large groups or across the whole table if ``keys`` is empty."""
    return scan_large_groups(df, keys, order, rank=count_before()).withColumn(
        "rank", F.expr("rank + 1")
    )


def with_rank_counts(
    df: DataFrame, keys: Sequence[str], /, **scores: Sequence[str]
) -> DataFrame:
    """Rank each row within its group by one or more lists of score columns, in descending order.

    Adds ``group_size`` and, for each list, a struct counting the higher-ranked rows (``ahead``) and the
    tied rows, including the current one (``level``). Scores must not be null. Reads the input more than once.
    """
    small_groups, large_groups = split_by_size(
        df, keys, WINDOW_LIMIT.get(df.sparkSession)
    )
    group_window = Window.partitionBy(*keys)
    for name, columns in scores.items():
        rank_window = group_window.orderBy(*map(F.desc, columns))
        ahead_count = F.rank().over(rank_window).cast("bigint") - 1
        tie_count = F.count("*").over(rank_window) - ahead_count
        small_groups = small_groups.withColumn(
            name, F.struct(ahead_count.alias("ahead"), tie_count.alias("level"))
        )
    small_groups = small_groups.withColumn(
        "group_size", F.count("*").over(group_window)
    )
    if large_groups is None:
        return small_groups

    ranked = large_groups
    for name, columns in scores.items():
        ties = large_groups.groupBy(*keys, *columns).agg(F.expr("count(*) AS level"))
        ties = scan_large_groups(
            ties,
            keys,
            [F.desc(column) for column in columns],
            ahead=sum_before("level"),
        )
        ranked = ranked.join(
            ties.select(*keys, *columns, F.struct("ahead", "level").alias(name)),
            [*keys, *columns],
        )
    return small_groups.unionByName(ranked)
