"""Co-locate identical windows across a corpus for the passage deduplication operators.

A window's minimiser is the smallest hash of its short n-grams, so identical windows share a minimiser.
Consecutive windows with the same minimiser are shuffled as one string, a segment, to that minimiser's
bucket, where a matcher compares them. Three lossless optimisations keep buckets small for any corpus:

- a segment with a unique minimiser cannot contain duplicates, so it is filtered out before the shuffle;
- identical segments are deduplicated before bucketing, and the matches are joined back to every copy;
- a bucket that is still oversized is split recursively by the minimisers of longer n-grams, down to
  single windows if necessary.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitboard.llm.arrays import (
    Words,
    changes,
    flatten_to_bytes,
    gram_hashes,
    pieces,
    sliding_window_min,
    spans,
)
from pitboard.llm.corpus import DOCUMENT_KEY_TYPE, select_keyed_texts
from pitboard.llm.runtime import (
    ColumnBatch,
    repartition_by_keys,
    map_partitions,
    map_text_batches,
    settle,
    slices,
)
from pitboard.operators.skew import broadcast_if_small, join_aggregated, split_by_size
from pitboard.sources.workspace import materialize_with_metrics

# Takes distinct segments with their bucket ``key``, ``digest``, ``text``, number of ``copies``, and the minimum
# ``first_id`` across those copies. Returns half-open window ranges [``begin``, ``end``), keyed by ``digest``.
WindowMatcher = Callable[[DataFrame], DataFrame]

BUCKET_SEGMENTS = 1024
_BLOCK_WINDOWS = 1 << 15
_REFINEMENT_FACTOR = 8


class Windows(NamedTuple):
    """Sliding windows of ``length`` units (words or bytes), with minimisers over n-grams of ``gram`` units."""

    length: int
    gram: int
    by_word: bool

    def finer(self) -> "Windows":
        return self._replace(
            gram=self.length - (self.length - self.gram) // _REFINEMENT_FACTOR
        )


def find_windows(
    docs: DataFrame, windows: Windows, matcher: WindowMatcher, max_bucket_size: int
) -> DataFrame:
    """Return the window ranges found by ``matcher``, keyed by ``doc``, with any extra columns it adds."""
    if not 1 <= windows.gram <= windows.length:
        raise ValueError(
            "a minimiser must have at least one unit, and no more than a window"
        )
    texts_df = select_keyed_texts(docs).withColumn("text", F.col("text").cast("binary"))
    extract_metadata = partial(_extract_segment_metadata, windows=windows)
    runs_df = settle(
        map_text_batches(
            texts_df,
            extract_metadata,
            f"doc {DOCUMENT_KEY_TYPE}, key long, shift int, at int, size int, hits byte",
        )
    )
    repeated_keys_df = (
        runs_df.groupBy("key")
        .agg(F.sum("hits").alias("total"))
        .filter("total > 1")
        .select("key")
    )
    candidate_runs = join_aggregated(runs_df, repeated_keys_df, ["key"]).groupBy("doc")
    candidate_runs = candidate_runs.agg(
        F.collect_set(F.struct("shift", "key", "at", "size")).alias("runs")
    )

    def extract_segment(run: Column) -> Column:
        text = F.substring("text", run["at"] + 1, run["size"])
        if windows.by_word:
            text = F.regexp_replace(
                text.cast("string"), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
            ).cast("binary")
        return F.struct(
            run["key"].alias("key"), run["shift"].alias("shift"), text.alias("text")
        )

    segments_df = join_aggregated(texts_df, candidate_runs, ["doc"]).select(
        F.col("doc").alias("origin"),
        F.inline(F.transform(F.sort_array("runs"), extract_segment)),
    )
    segments_df = segments_df.withColumns(
        {"first_id": F.col("origin.id"), "copies": F.lit(1)}
    )
    return _match_segments(
        segments_df, windows, matcher, max_bucket_size
    ).withColumnRenamed("origin", "doc")


def _match_segments(
    segments_df: DataFrame,
    windows: Windows,
    matcher: WindowMatcher,
    max_bucket_size: int,
) -> DataFrame:
    """Run ``matcher`` on the distinct segments and map its ranges back to each ``origin``, offset by ``shift`` units."""
    segments_df = settle(segments_df.withColumn("digest", F.unhex(F.sha2("text", 256))))
    aggregations = F.min("first_id").alias("first_id"), F.sum("copies").alias("copies")
    distinct_df = settle(
        segments_df.groupBy("key", "digest", "text").agg(*aggregations)
    )
    regular_df, oversized_df = (
        split_by_size(distinct_df, ["key"], max_bucket_size)
        if windows.gram < windows.length
        else (distinct_df, None)
    )
    matches_df = matcher(regular_df)
    if oversized_df is not None:
        schema = "origin binary, key long, shift int, text binary, first_id long, copies long"
        subdivided_df = map_text_batches(
            repartition_by_keys(oversized_df, "digest"),
            partial(_subdivide_segments, windows=windows.finer()),
            schema,
        )
        matches_df = matches_df.unionByName(
            _match_segments(
                subdivided_df, windows.finer(), matcher, max_bucket_size
            ).withColumnRenamed("origin", "digest")
        )
    joined_df = segments_df.select("digest", "origin", "shift").join(
        matches_df, "digest"
    )
    return joined_df.withColumns(
        {bound: F.col(bound) + F.col("shift") for bound in ("begin", "end")}
    ).drop("digest", "shift")


def with_removed_spans(
    docs: DataFrame, matches_df: DataFrame, length: int
) -> DataFrame:
    """Return each row's ``doc`` and ``text`` with the merged ``spans`` of units covered by matched windows."""
    covered_range = F.struct("begin", (F.col("end") + length - 1).alias("end"))
    # Each window belongs to at most one range, so sorting ranges by begin also sorts them by end.
    spans_df = (
        matches_df.groupBy("doc")
        .agg(F.sort_array(F.collect_set(covered_range)).alias("ranges"))
        .selectExpr(
            "doc",
            "zip_with(filter(ranges, (r, i) -> (r.begin <= get(ranges, i - 1).end) IS NOT TRUE),"
            " filter(ranges, (r, i) -> (get(ranges, i + 1).begin <= r.end) IS NOT TRUE),"
            " (opening, closing) -> struct(opening.begin, closing.end)) AS spans",
        )
    )
    spans_df, metrics = materialize_with_metrics(
        settle, spans_df, spans=F.zeroifnull(F.sum(F.size("spans")))
    )
    joined_df = select_keyed_texts(docs).join(
        broadcast_if_small(spans_df, metrics["spans"]), "doc", "left"
    )
    return joined_df.withColumn("spans", F.coalesce("spans", F.array()))


def count_removed_units() -> Column:
    return F.expr(
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.begin)"
    )


def slice_between_spans(
    size: Column, slice_func: Callable[[Column, Column], Column]
) -> Column:
    """Return the slices outside ``spans``, each built by ``slice_func`` from a 1-based start and a length."""
    starts = F.array_prepend("spans.end", 0)
    stops = F.array_append("spans.begin", size)
    return F.zip_with(
        starts, stops, lambda start, stop: slice_func(start + 1, stop - start)
    )


def map_buckets(
    segments_df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Partition segments by ``key`` and apply ``func`` to small batches that never split a bucket."""
    partitioned_df = repartition_by_keys(segments_df, "key").sortWithinPartitions("key")
    return map_partitions(
        partitioned_df, lambda batches: func(_rebatch_by_bucket(batches)), schema
    )


def _rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered = []
    for batch in slices(batches):
        if last_bucket_start := int(
            np.flatnonzero(changes(batch["key"].to_numpy()))[-1]
        ):
            yield pa.concat_batches([*buffered, batch.slice(0, last_bucket_start)])
            buffered = []
        buffered.append(batch.slice(last_bucket_start))
    if buffered:
        yield pa.concat_batches(buffered)


class _SegmentRuns(NamedTuple):
    """Parallel arrays describing the segments in a batch.

    Each segment has a ``row`` index, a minimiser (``key``), a unit offset (``shift``), a byte offset (``at``),
    a ``size`` in bytes, and a flag for whether its minimiser repeats nearby (``echoes``).
    """

    row: np.ndarray
    key: np.ndarray
    shift: np.ndarray
    at: np.ndarray
    size: np.ndarray
    echoes: np.ndarray


def _extract_segment_metadata(batch: pa.RecordBatch, windows: Windows) -> ColumnBatch:
    runs = _compute_segment_runs(batch["text"], windows)
    return {
        **runs._asdict(),
        "doc": batch["doc"].take(runs.row),
        "hits": 1 + runs.echoes,
    }


def _subdivide_segments(batch: pa.RecordBatch, windows: Windows) -> ColumnBatch:
    runs, (data, offsets) = _compute_segment_runs(
        batch["text"], windows
    ), flatten_to_bytes(batch["text"])
    starts = offsets[runs.row] + runs.at
    parents = batch.drop_columns("text").take(runs.row)
    parent_columns = {
        "origin": parents["digest"],
        "first_id": parents["first_id"],
        "copies": parents["copies"],
    }
    return {
        **runs._asdict(),
        **parent_columns,
        "text": pieces(data, starts, starts + runs.size),
    }


def _compute_segment_runs(texts: pa.Array, windows: Windows) -> _SegmentRuns:
    (data, byte_offsets), length = flatten_to_bytes(texts), windows.length
    words = Words.of(texts) if windows.by_word else None
    units, offsets = (words.hashes(), words.offsets) if words else (data, byte_offsets)
    change_points, keys, repeated_hashes = _minimisers(units, windows)

    bounds = np.unique(
        np.concatenate([change_points, offsets, np.maximum(offsets - length + 1, 0)])
    )
    starts = bounds[:-1]
    counts = np.diff(bounds)
    row = np.searchsorted(offsets, bounds[:-1], "right") - 1
    # Periodic text can keep the same minimiser indefinitely, so split runs every ``length`` windows.
    num_chunks = np.where(starts + length <= offsets[row + 1], -(-counts // length), 0)
    chunk_offsets = spans(np.zeros_like(num_chunks), num_chunks) * length
    starts = np.repeat(starts, num_chunks) + chunk_offsets
    counts = np.repeat(counts, num_chunks) - chunk_offsets
    row = np.repeat(row, num_chunks)
    stops = starts + np.minimum(counts, length) + length - 1

    key = keys[np.searchsorted(change_points, starts, "right") - 1]
    byte_starts, byte_ends = (
        (words.starts[starts], words.ends[stops - 1]) if words else (starts, stops)
    )
    repeats_nearby = np.isin(key, repeated_hashes) | (
        counts > length - windows.gram + 1
    )
    return _SegmentRuns(
        row,
        key.view(np.int64),
        starts - offsets[row],
        byte_starts - byte_offsets[row],
        byte_ends - byte_starts,
        repeats_nearby,
    )


def _minimisers(
    units: np.ndarray, windows: Windows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window indices where the minimiser changes, its new values, and hashes shared by nearby n-grams."""
    change_points = [np.zeros(0, np.int64)]
    keys = [np.zeros(0, np.uint64)]
    repeated_hashes = [np.zeros(0, np.uint64)]
    for block_start in range(0, len(units) - windows.length + 1, _BLOCK_WINDOWS):
        hashes = gram_hashes(
            units[block_start : block_start + _BLOCK_WINDOWS + windows.length - 1],
            windows.gram,
        )
        minima = sliding_window_min(hashes, windows.length - windows.gram + 1)
        block_change_points = np.flatnonzero(changes(minima))
        change_points.append(block_start + block_change_points)
        keys.append(minima[block_change_points])
        low_hashes = np.sort(hashes[hashes <= keys[-1].max()])
        repeated_hashes.append(low_hashes[~changes(low_hashes)])
    change_points = np.concatenate(change_points)
    keys = np.concatenate(keys)
    return (
        change_points[changes(keys)],
        keys[changes(keys)],
        np.concatenate(repeated_hashes),
    )
