import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from pitboard.llm import substring_dedup
from pitboard.llm.substring_dedup import (
    remove_repeated_passages,
    repeated_passage_report,
)
from pitboard.llm.suffix_dedup import remove_repeated_bytes, repeated_bytes_report
from tests.llm.support import to_multiset, generate_text, row, sha256, table, words


def windows(sequence, length):
    return [sequence[i : i + length] for i in range(len(sequence) - length + 1)]


def remove_repeated_windows(sequence, length, is_duplicate):
    removed = [False] * len(sequence)
    for i, window in enumerate(windows(sequence, length)):
        if is_duplicate(window):
            removed[i : i + length] = [True] * length
    return removed, [
        item for item, is_removed in zip(sequence, removed) if not is_removed
    ]


def brute_force_passage_dedup(rows, length):
    first_doc_ids = {}
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None
    ):
        for window in windows(tuple(words(text)), length):
            first_doc_ids.setdefault(window, doc_id)
    for doc_id, text, *_ in rows:
        removed, deduped = remove_repeated_windows(
            tuple(words(text)),
            length,
            lambda ngram: doc_id is not None and first_doc_ids[ngram] < doc_id,
        )
        yield doc_id, len(removed), sum(removed), " ".join(deduped)


def brute_force_byte_dedup(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    ngram_counts = Counter(
        window for _, data in texts for window in windows(data, length)
    )
    for doc_id, data in texts:
        removed, deduped = remove_repeated_windows(
            data, length, lambda ngram: ngram_counts[ngram] > 1
        )
        n_spans = sum(
            is_removed and not prev_removed
            for prev_removed, is_removed in zip([False, *removed], removed)
        )
        yield doc_id, len(data), sum(removed), n_spans, bytes(deduped)


def make_repetitive_rows():
    """Generate rows with a shared passage in different contexts, exact duplicates and periodic texts."""
    rng = random.Random(5)
    passage = generate_text(99, 30)
    texts = [
        f"{generate_text(seed, 15)} {passage} {generate_text(seed + 100, 15)}"
        for seed in range(25)
    ] + [generate_text(77, 40)] * 20
    texts += [
        passage.replace(" ", " \t"),
        "z" * 71,
        "y" * 70,
        "la " * 200,
        "é" * 99,
        "do re mi fa " * 7,
    ]
    texts += [" ".join(rng.choices("ab", k=150)) for _ in range(6)]
    rng.shuffle(texts)
    return [row(*doc) for doc in enumerate(texts)]


def test_passages_match_brute_force(spark, corpus):
    expected = [
        (*counts, sha256(deduped))
        for *counts, deduped in brute_force_passage_dedup(corpus.rows, 50)
    ]
    assert (
        to_multiset(repeated_passage_report(spark, corpus.folder))
        == to_multiset(expected)
        == corpus.by_sql(repeated_passage_report)
    )


def test_bytes_match_brute_force(spark, corpus):
    expected = [
        (*counts, sha256(deduped))
        for *counts, deduped in brute_force_byte_dedup(corpus.rows, 400)
    ]
    assert (
        to_multiset(repeated_bytes_report(spark, corpus.folder))
        == to_multiset(expected)
        == corpus.by_sql(repeated_bytes_report)
    )


def test_passage_dedup_is_exact_with_oversized_buckets(strained_spark):
    result_df = remove_repeated_passages(
        table(strained_spark, make_repetitive_rows()),
        window=12,
        minimiser=3,
        bucket_segments=3,
    )
    assert to_multiset(result_df.drop("spans")) == to_multiset(
        list(brute_force_passage_dedup(make_repetitive_rows(), 12))
    )


def test_byte_dedup_is_exact_with_oversized_buckets_and_low_memory(strained_spark):
    docs = table(strained_spark, make_repetitive_rows())
    result_df = remove_repeated_bytes(
        docs, length=70, memory_bytes=200_000, bucket_segments=3
    )
    assert to_multiset(result_df.withColumn("spans", F.size("spans"))) == to_multiset(
        list(brute_force_byte_dedup(make_repetitive_rows(), 70))
    )


def test_common_prefix_one_byte_below_minimum_length_is_not_removed(spark):
    prefix = generate_text(1, 100).encode("ascii", "ignore").decode()[:399]
    result_df = remove_repeated_bytes(
        table(spark, [row(1, prefix + "x"), row(2, prefix + "y")])
    )
    assert [r.n_removed for r in result_df.collect()] == [0, 0]


def test_sort_windows_resolves_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        substring_dedup, "gram_hashes", lambda codes, _: np.zeros(len(codes), np.uint64)
    )
    order, is_group_start = substring_dedup._sort_windows(
        np.array([1, 2, 1, 2, 3]), np.arange(4), 2
    )
    assert sorted(
        sorted(group) for group in np.split(order, np.flatnonzero(is_group_start)[1:])
    ) == [[0, 2], [1], [3]]
