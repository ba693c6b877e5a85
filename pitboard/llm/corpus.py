"""The documents table and the column expressions shared by all operators."""

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitboard.operators.key_filters import build_bloom_predicate
from pitboard.sources.tables import quoted, table_path

DOCUMENT_KEY_TYPE = "struct<id:bigint,variant:bigint>"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def split_on_whitespace(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``. Spark would otherwise recompute it per reference and per array element."""
    return F.transform(F.array(value), func)[0]


def document_key() -> Column:
    """Build a join key that distinguishes documents even with null or reused ids. Exact duplicate rows share a key."""
    return F.struct(
        F.col("doc_id").cast("long").alias("id"),
        F.xxhash64(text_or_empty()).alias("variant"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc`` (the document key) and ``text`` (never null) for each row."""
    return docs.select(document_key().alias("doc"), text_or_empty().alias("text"))


def get_unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any existing column."""
    return "_" * (1 + max(map(len, df.columns)))


def find_dropped_or_duplicate_keys(keep_flags: DataFrame) -> DataFrame:
    """Return the keys that are dropped or duplicated, given each row's ``key`` and ``kept`` flag."""
    key_stats = keep_flags.groupBy("key").agg(
        F.expr("any(kept) AS kept"), F.expr("count(*) AS rows")
    )
    return key_stats.filter("rows > 1 OR NOT kept").drop("rows")


def filter_and_deduplicate(
    docs: DataFrame, key: Column, flagged_keys: DataFrame
) -> DataFrame:
    """Remove rows with dropped keys and deduplicate the rest by key, preserving all columns.

    For each key, keep the row whose non-text columns sort first as JSON. ``flagged_keys`` is the materialized
    output of ``find_dropped_or_duplicate_keys``. A Bloom filter over it lets most rows skip the shuffle; only
    possible matches are shuffled and joined.
    """
    key_col = get_unused_column_name(docs)
    tiebreak_cols = [quoted(column) for column in docs.columns if column != "text"]
    hash_col, rank_col = f"{key_col}_", f"{key_col}__"
    maybe_flagged = build_bloom_predicate(
        flagged_keys.select(F.xxhash64("key").alias(hash_col)), hash_col
    )
    keyed = docs.withColumns({key_col: key, hash_col: F.xxhash64(key)})
    # Spark also applies the rank limit before the shuffle, so heavily duplicated rows stay cheap.
    row_number = F.row_number().over(
        Window.partitionBy(key_col).orderBy(F.to_json(F.struct(*tiebreak_cols)))
    )
    deduplicated = (
        keyed.filter(maybe_flagged)
        .withColumn(rank_col, row_number)
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )
    dropped_keys = flagged_keys.filter("NOT kept").select(F.col("key").alias(key_col))
    return (
        keyed.filter(~maybe_flagged)
        .drop(key_col, hash_col)
        .union(
            deduplicated.join(dropped_keys, key_col, "left_anti").drop(
                key_col, hash_col
            )
        )
    )
