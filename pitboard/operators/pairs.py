"""Self-joins that generate all pairs of members within each group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitboard.config import PAIR_LIMIT, get_shuffle_partitions
from pitboard.operators.skew import split_by_size


def generate_group_pairs(df: DataFrame, keys: Sequence[str], member: str) -> DataFrame:
    """Return all pairs of rows in each group as structs ``a`` and ``b``, with the smaller ``member`` in ``a``.

    The self-join of a large group is split into square tiles of bounded size to distribute it across
    the cluster. Reads the input more than once.
    """
    limit = PAIR_LIMIT.get(df.sparkSession)
    small_groups, large_groups = split_by_size(df, keys, limit)
    pairs = generate_small_group_pairs(small_groups, keys, member)
    if large_groups is None:
        return pairs

    record = F.struct(*(name for name in df.columns if name not in keys))
    bucket_count = f"ceil(group_size / {limit})"
    member_bucket = F.expr(f"pmod(xxhash64({member}), {bucket_count})")
    all_buckets = F.expr(f"explode(sequence(0, {bucket_count} - 1))")
    tile_keys = [*keys, "_row", "_column"]
    left = large_groups.select(
        *keys,
        record.alias("a"),
        member_bucket.alias("_row"),
        all_buckets.alias("_column"),
    )
    right = large_groups.select(
        *keys,
        record.alias("b"),
        all_buckets.alias("_row"),
        member_bucket.alias("_column"),
    )
    tiled_pairs = left.repartition(
        get_shuffle_partitions(df.sparkSession), *tile_keys
    ).join(right.hint("shuffle_hash"), tile_keys)
    return pairs.unionByName(
        tiled_pairs.filter(f"a.{member} < b.{member}").drop("_row", "_column")
    )


def generate_small_group_pairs(
    df: DataFrame, keys: Sequence[str], member: str
) -> DataFrame:
    """Return the same pairs as ``generate_group_pairs`` using a plain self-join, for groups known to be small."""
    records = df.select(
        *keys, F.struct(*(name for name in df.columns if name not in keys)).alias("a")
    )
    return records.join(records.withColumnRenamed("a", "b"), list(keys)).filter(
        f"a.{member} < b.{member}"
    )
