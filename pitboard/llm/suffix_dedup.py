"""Exact deduplication of long byte substrings using suffix arrays.

``segments`` partitions all occurrences of a substring into the same bucket. Each task concatenates its buckets
into shards, splits them into ``phrases``, and sorts each shard's phrase suffixes in external memory. All duplicates
are derived from the suffix order and longest common prefixes (LCP), so a duplicated segment is added to the shard twice.
"""

from collections.abc import Iterable, Iterator
from contextlib import closing
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboard.llm import segments
from pitboard.llm.arrays import binary_array, changes, flatten_to_bytes
from pitboard.llm.corpus import evaluate_once, read_documents
from pitboard.llm.induced_sort import MAX_SYMBOLS, sort_suffixes
from pitboard.llm.phrases import Phrasing, assign_phrase_ids, window_starts
from pitboard.llm.runtime import ColumnBatch, create_task_folder
from pitboard.llm.spill import BucketQueue, Spill

_NEIGHBOUR_DTYPE = np.dtype([("suffix", "i4"), ("common", "i4")])
_DIGEST_BYTES = 32


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 400,
    shard_bytes: int = 250 << 20,
    memory_bytes: int = 32 << 20,
    bucket_segments: int = segments.BUCKET_SEGMENTS,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs at another position in any document.

    Returns each row's ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans``, and the ``kept`` bytes, which
    may end mid-character. Null text is treated as empty. Ids are ignored, so repeated rows count as duplicates.
    Each task buffers ``memory_bytes`` of text and queue data and spills the rest to the shared folder, regardless of
    ``shard_bytes``. These two settings and ``bucket_segments`` only affect performance.
    """
    if not 1 <= shard_bytes <= MAX_SYMBOLS // 4:
        raise ValueError(f"shard_bytes must lie between 1 and {MAX_SYMBOLS // 4}")
    windows = segments.Windows(length, gram=min(length, 64), by_word=False)
    location = create_task_folder(docs.sparkSession)
    search_batches = partial(
        search_buckets,
        length=length,
        shard_bytes=shard_bytes,
        location=location,
        memory=memory_bytes,
    )

    def find_duplicates(buckets: DataFrame) -> DataFrame:
        segment_rows = buckets.select("key", "digest", "text", "copies")
        return segments.map_buckets(
            segment_rows, search_batches, "digest binary, begin int, end int"
        )

    def remove_spans(data: Column) -> Column:
        retained = segments.slice_between_spans(
            F.length(data),
            lambda start, size: F.substring(data, start, size).cast("string"),
        )
        return F.concat_ws("", retained).cast("binary")

    with_spans = segments.with_removed_spans(
        docs,
        segments.find_windows(docs, windows, find_duplicates, bucket_segments),
        length,
    )
    return with_spans.select(
        F.col("doc.id").alias("doc_id"),
        F.octet_length("text").cast("long").alias("n_bytes"),
        segments.count_removed_units().alias("n_removed"),
        "spans",
        evaluate_once(F.col("text").cast("binary"), remove_spans).alias("kept"),
    )


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed per document by 400-byte substring deduplication, and a hash of the remaining bytes."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def search_buckets(
    batches: Iterable[pa.RecordBatch],
    length: int,
    shard_bytes: int,
    location: str,
    memory: int,
) -> Iterator[ColumnBatch]:
    """Yield one task's duplicate window ranges, keyed by segment ``digest``. Batches must contain whole buckets."""
    for _, shard in groupby(_assign_shard_ids(batches, shard_bytes), itemgetter(0)):
        with closing(Spill(location, memory)) as spill:
            yield from _search_shard(
                map(itemgetter(1), shard), Phrasing.for_windows(length), spill
            )


def _assign_shard_ids(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (shard id, batch) pairs, appending a second copy of each duplicated segment to its batch."""
    total_bytes = 0
    for batch in batches:
        batch = pa.concat_batches([batch, batch.filter(batch["copies"].to_numpy() > 1)])
        yield total_bytes // shard_bytes, batch
        total_bytes += batch["text"].nbytes


def _search_shard(
    batches: Iterable[pa.RecordBatch], phrasing: Phrasing, spill: Spill
) -> Iterator[ColumnBatch]:
    # Each batch is prepended to the shard's text. ``phrase_totals`` holds the cumulative phrase count after each batch.
    batch_page_ids = []
    neighbours = BucketQueue(spill)
    phrase_totals = [0]

    def iter_reversed_phrase_ids() -> Iterator[np.ndarray]:
        for batch in batches:
            data, offsets = flatten_to_bytes(batch["text"])
            anchors = phrasing.anchors(data)
            n_originals = len(batch) - (batch["copies"].to_numpy() > 1).sum() // 2
            digests = flatten_to_bytes(batch["digest"].slice(0, n_originals))[0]
            batch_page_ids.append(
                list(map(spill.put, (data, offsets, anchors.ravel(), digests)))
            )
            # Equal windows share a bucket and therefore a batch, so phrase ids can be assigned per batch.
            phrase_ids = assign_phrase_ids(data, anchors[:, 0]) + np.int64(
                phrase_totals[-1] + 1
            )
            phrase_totals.append(phrase_totals[-1] + len(phrase_ids))
            yield phrase_ids[::-1]

    for suffixes, lcp in sort_suffixes(iter_reversed_phrase_ids(), spill):
        records = np.empty(len(suffixes), _NEIGHBOUR_DTYPE)
        records["suffix"], records["common"] = suffixes, lcp
        neighbours.push(np.searchsorted(phrase_totals, suffixes), records)

    for batch_number, page_ids in enumerate(batch_page_ids, 1):
        data, offsets, anchors, digests = map(spill.take, page_ids)
        for records in neighbours.pop(batch_number):
            classes = phrasing.classes(
                anchors[::2],
                phrase_totals[batch_number] - records["suffix"],
                records["common"],
            )
            starts = phrasing.repeated(
                data,
                window_starts(offsets, phrasing.length),
                anchors.reshape(-1, 2),
                classes,
            )
            yield _window_starts_to_ranges(
                starts, offsets, digests.reshape(-1, _DIGEST_BYTES)
            )


def _window_starts_to_ranges(
    starts: np.ndarray, offsets: np.ndarray, digests: np.ndarray
) -> ColumnBatch:
    """Merge ascending window starts into per-segment ranges, skipping the appended copies, which have no digest."""
    starts = starts[starts < offsets[len(digests)]]
    is_run_start = np.append(changes(starts - np.arange(len(starts))), False)
    is_run_start[np.searchsorted(starts, offsets)] = True
    run_starts = np.flatnonzero(is_run_start[:-1])
    row_idx = np.searchsorted(offsets, starts[run_starts], "right") - 1
    begin = starts[run_starts] - offsets[row_idx]
    digest = digests[row_idx].ravel()
    return {
        "digest": binary_array(digest, _DIGEST_BYTES * np.arange(len(row_idx) + 1)),
        "begin": begin,
        "end": begin + np.diff(run_starts, append=len(starts)),
    }
