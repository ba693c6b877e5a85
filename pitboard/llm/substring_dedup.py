"""Cross-document passage deduplication using super-k-mer partitioning.

``segments`` packs windows that share a minimiser into one string and shuffles it to their bucket. This
module expands each bucket into its windows and sorts them to get exact occurrence counts.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboard.llm import segments
from pitboard.llm.arrays import Words, changes, gram_hashes, spans
from pitboard.llm.corpus import evaluate_once, read_documents, split_on_whitespace
from pitboard.llm.runtime import ColumnBatch

_NO_DOC_ID = np.iinfo(np.int64).max


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    minimiser: int = 10,
    bucket_segments: int = segments.BUCKET_SEGMENTS,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Returns each row's ``doc_id``, ``n_words``, ``n_removed``, the removed word ``spans``, and ``text``: the
    remaining words joined by single spaces. Null text is treated as empty. Rows that share an id are not
    deduplicated against each other, and rows with a null id neither lose words nor cause removals. The
    ``minimiser`` length and the bucket split threshold ``bucket_segments`` only affect performance.
    """

    def find_duplicates(buckets: DataFrame) -> DataFrame:
        search_batches = partial(map, partial(_find_repeated_windows, window=window))
        return segments.map_buckets(
            buckets, search_batches, "digest binary, begin int, end int, first_id long"
        )

    def remove_spans(words: Column) -> Column:
        retained = segments.slice_between_spans(
            F.size(words), lambda start, length: F.slice(words, start, length)
        )
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.concat_ws(" ", F.flatten(retained)).alias("text"),
        )

    duplicates = segments.find_windows(
        docs,
        segments.Windows(window, minimiser, by_word=True),
        find_duplicates,
        bucket_segments,
    )
    with_spans = segments.with_removed_spans(
        docs, duplicates.filter("first_id < doc.id"), window
    )
    deduped = with_spans.select(
        F.col("doc.id").alias("doc_id"),
        "spans",
        F.inline(
            F.array(evaluate_once(split_on_whitespace(F.col("text")), remove_spans))
        ),
    )
    return deduped.select(
        "doc_id",
        "n_words",
        segments.count_removed_units().alias("n_removed"),
        "spans",
        "text",
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words removed per document by 50-word passage deduplication, and a hash of the remaining text."""
    deduped = remove_repeated_passages(read_documents(spark, data_dir))
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def _find_repeated_windows(batch: pa.RecordBatch, window: int) -> ColumnBatch:
    """Return ranges of duplicate windows, each with the smallest id of a document that contains them."""
    words = Words.of(batch["text"])
    n_windows = np.diff(words.offsets) - window + 1
    starts = spans(words.offsets[:-1], n_windows)
    row_idx = np.repeat(np.arange(len(batch)), n_windows)
    order, is_group_start = _sort_windows(words.codes(), starts, window)

    group_starts = np.flatnonzero(is_group_start)
    occurrences = np.add.reduceat(
        batch["copies"].to_numpy()[row_idx[order]], group_starts
    )
    min_ids = np.minimum.reduceat(
        batch["first_id"].fill_null(_NO_DOC_ID).to_numpy()[row_idx[order]], group_starts
    )
    first_id = np.empty(len(order), np.int64)
    first_id[order] = np.where(occurrences > 1, min_ids, _NO_DOC_ID)[
        np.cumsum(is_group_start) - 1
    ]

    run_starts = np.flatnonzero(changes(first_id) | changes(row_idx))
    run_lengths = np.diff(run_starts, append=len(order))
    is_duplicate = first_id[run_starts] != _NO_DOC_ID
    run_starts = run_starts[is_duplicate]
    run_lengths = run_lengths[is_duplicate]
    begin = starts[run_starts] - words.offsets[row_idx[run_starts]]
    digest = batch["digest"].take(row_idx[run_starts])
    return {
        "digest": digest,
        "begin": begin,
        "end": begin + run_lengths,
        "first_id": first_id[run_starts],
    }


def _sort_windows(
    codes: np.ndarray, starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices that group equal windows, and a mask marking each group's start in that order."""
    windows = sliding_window_view(codes, window)
    hashes = gram_hashes(codes + 1, window)[starts]
    order = np.argsort(hashes)
    is_group_start = changes(hashes[order])
    same_hash_idx = np.flatnonzero(~is_group_start)
    if np.array_equal(
        windows[starts[order[same_hash_idx]]], windows[starts[order[same_hash_idx - 1]]]
    ):
        return order, is_group_start
    # Hash collision: fall back to sorting by window contents.
    ranks = np.unique(windows[starts], axis=0, return_inverse=True)[1].ravel()
    order = np.argsort(ranks)
    return order, changes(ranks[order])
