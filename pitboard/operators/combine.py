"""DataFrame unions and deduplication of versioned rows."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(
        union_all(dfs[middle:]), allowMissingColumns=True
    )


def latest_version(rows: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Deduplicate by key, keeping the highest version. Rows with the same key and version must be identical.

    Aggregating each column separately means duplicates are combined before the shuffle, unused
    columns are pruned, and fixed-width columns need no sort.
    """
    aggs = (
        F.max_by(name, version).alias(name) for name in rows.columns if name not in keys
    )
    return rows.groupBy(*keys).agg(*aggs)


def get_earliest_version(
    rows: DataFrame, keys: Sequence[str], version: str
) -> DataFrame:
    """Deduplicate like ``latest_version``, but keep the lowest version."""
    aggs = (
        F.min_by(name, version).alias(name) for name in rows.columns if name not in keys
    )
    return rows.groupBy(*keys).agg(*aggs)
