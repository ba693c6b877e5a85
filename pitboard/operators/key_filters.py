"""Runtime join filters that drop non-matching rows before the shuffle.

Spark only injects such a filter itself when the other side is a plain scan of a few megabytes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitboard.config import FILTER_KEYS

# Four keys per 64-bit word, each setting four bits, give a false-positive rate of about 1 in 200.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def build_bloom_predicate(keys_df: DataFrame, column: str) -> Column:
    """Build a predicate on an integer column that matches all its values in ``keys_df``, with few false positives.

    Combines a min/max range check, which is pushed down to skip whole row groups, with a Bloom filter of two
    bytes per key, built on the cluster when the query runs. The keys are counted eagerly. Above ``FILTER_KEYS``
    keys the Bloom filter is omitted, because every task needs a copy of it.
    """
    key_count, min_key, max_key = keys_df.agg(
        F.count(column), F.min(column), F.max(column)
    ).first()
    in_range = F.col(column).between(min_key, max_key) if key_count else F.lit(False)
    if not 0 < key_count <= FILTER_KEYS.get(keys_df.sparkSession):
        return in_range

    word_count = key_count // _KEYS_PER_WORD + 1
    hash_sql = f"xxhash64(bigint(`{column}`))"
    word_index = F.expr(
        f"int(shiftrightunsigned({hash_sql}, {6 * _BITS_PER_KEY}) % {word_count})"
    )
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {6 * n}) & 63))"
            for n in range(_BITS_PER_KEY)
        )
    )
    zero_words = keys_df.sparkSession.range(word_count, numPartitions=1).selectExpr(
        "int(id) AS word", "0L AS bits"
    )
    filter_words = (
        zero_words.union(keys_df.select(word_index, bitmask))
        .groupBy("word")
        .agg(F.expr("bit_or(bits) AS bits"))
    )
    bloom_filter = filter_words.agg(
        F.expr("sort_array(collect_list(struct(word, bits))).bits")
    ).scalar()
    return in_range & (F.get(bloom_filter, word_index).bitwiseAND(bitmask) == bitmask)
