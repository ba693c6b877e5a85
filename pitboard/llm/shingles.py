"""Word shingling, and an exact prefilter for shingle sets that cannot be similar to any other set."""

from dataclasses import dataclass
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitboard.config import get_shuffle_partitions
from pitboard.llm.arrays import (
    Words,
    binary_array,
    changes,
    flatten_to_bytes,
    gram_hashes,
    list_array,
    lengths_to_offsets,
    spans,
    stable_argsort,
)
from pitboard.llm.corpus import DOCUMENT_KEY_TYPE, select_keyed_texts
from pitboard.llm.runtime import ColumnBatch, map_text_batches

# The prefilter probes the percentage of a set that a similar set may lack, plus this many percentage points.
_PROBE_MARGIN = 20
_BUCKET_SHINGLES = 1 << 20
_PACK_BATCH_BYTES = 8 << 20
_SHARED_OWNER = -1


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 50 < self.percent <= 100:
            raise ValueError(
                "words must be at least 1, and percent above 50 and at most 100"
            )


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with at least one word but fewer than ``shingle_size`` produces a single shingle.
    """
    words = Words.of(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    starts = lengths_to_offsets(word_counts + shingle_size)
    padded = np.zeros(starts[-1], np.uint64)
    padded[spans(starts[:-1], word_counts)] = words.hashes()
    hashes = gram_hashes(padded, shingle_size).view(np.int64)
    ends = starts[:-1] + np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    sorted_shingles = (
        np.sort(hashes[start:end]) for start, end in zip(starts.tolist(), ends.tolist())
    )
    return [shingles[changes(shingles)] for shingles in sorted_shingles]


def profile_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc`` with its shingle set's ``digest``, ``size`` and ``probe`` (the low-hash shingles)."""
    probe_percent = 100 - config.percent + _PROBE_MARGIN
    hash_threshold = ((1 << 64) - 1) * probe_percent // 100 - (1 << 63)

    def profile_batch(batch: pa.RecordBatch) -> ColumnBatch:
        shingle_sets = compute_shingle_sets(batch["text"], config.words)
        return {
            "doc": batch["doc"],
            "digest": [sha256(shingles).digest() for shingles in shingle_sets],
            "size": list(map(len, shingle_sets)),
            "probe": [
                shingles[: shingles.searchsorted(hash_threshold)].tobytes()
                for shingles in shingle_sets
            ],
        }

    return map_text_batches(
        select_keyed_texts(docs),
        profile_batch,
        f"doc {DOCUMENT_KEY_TYPE}, digest binary, size long, probe binary",
    )


def load_shingle_sets(
    docs: DataFrame, nodes_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute the ``size`` and ``shingles`` of each ``node`` in ``nodes_df`` from the text of its ``doc``."""

    def shingle_batch(batch: pa.RecordBatch) -> ColumnBatch:
        shingle_sets = compute_shingle_sets(batch["text"], config.words)
        sizes = np.array(list(map(len, shingle_sets)))
        return {
            "node": batch["node"],
            "size": sizes,
            "shingles": list_array(
                np.concatenate(shingle_sets), lengths_to_offsets(sizes)
            ),
        }

    texts_df = (
        select_keyed_texts(docs).join(nodes_df, "doc").select("node", "text").distinct()
    )
    return map_text_batches(
        texts_df, shingle_batch, "node long, size long, shingles array<long>"
    )


def count_unshared_shingles(probes_df: DataFrame, total_shingles: int) -> DataFrame:
    """For each ``node``, count the shingles in its ``probe`` that appear in no other set.

    ``total_shingles`` is the approximate count across all probes and determines the number of buckets.
    """
    num_partitions = get_shuffle_partitions(probes_df.sparkSession)
    buckets = max(total_shingles // _BUCKET_SHINGLES, 4 * num_partitions)
    packed_df = map_text_batches(
        probes_df.selectExpr("node", "probe AS text"),
        partial(_pack_shingles_by_bucket, buckets=buckets),
        "bucket long, shingles binary, owners binary",
        _PACK_BATCH_BYTES,
    )
    # Assign buckets round-robin: they are equally sized and few per task, so hash partitioning would cause skew.
    partitioned_df = packed_df.withColumn(
        "task", F.expr(f"int(bucket % {num_partitions})")
    ).repartitionById(num_partitions, "task")
    counts_df = partitioned_df.groupBy("task", "bucket").applyInArrow(
        _count_unshared_in_bucket, "node long, private long"
    )
    return counts_df.groupBy("node").agg(F.sum("private").alias("private"))


def _deduplicate_shingles(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles in input order, with their owners. Repeated shingles get ``_SHARED_OWNER``."""
    order = np.argsort(shingles)
    is_group_start = changes(shingles[order])
    is_first = np.empty(len(order), bool)
    is_last = np.empty(len(order), bool)
    is_first[order], is_last[order] = is_group_start, np.roll(is_group_start, -1)
    return shingles[is_first], np.where(is_last, owners, _SHARED_OWNER)[is_first]


def _pack_shingles_by_bucket(batch: pa.RecordBatch, buckets: int) -> ColumnBatch:
    data, offsets = flatten_to_bytes(batch["text"])
    shingles, owners = _deduplicate_shingles(
        data.view(np.int64), np.repeat(batch["node"].to_numpy(), np.diff(offsets) // 8)
    )
    bucket_ids = shingles % buckets
    order = stable_argsort(bucket_ids)
    starts = np.flatnonzero(changes(bucket_ids[order]))
    byte_offsets = 8 * np.append(starts, len(order))
    return {
        "bucket": bucket_ids[order[starts]],
        "shingles": binary_array(shingles[order], byte_offsets),
        "owners": binary_array(owners[order], byte_offsets),
    }


def _count_unshared_in_bucket(parcels: pa.Table) -> pa.Table:
    columns = (
        flatten_to_bytes(parcels[name].combine_chunks())[0].view(np.int64)
        for name in ("shingles", "owners")
    )
    owners = _deduplicate_shingles(*columns)[1]
    nodes, counts = np.unique(owners[owners != _SHARED_OWNER], return_counts=True)
    return pa.table({"node": nodes, "private": counts})
