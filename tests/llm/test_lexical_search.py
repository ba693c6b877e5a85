import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pitboard.llm.lexical_search import SignatureIndex, benchmark_search_report
from pitboard.llm.signatures import (
    QueryBatch,
    BM25Scorer,
    TermCounts,
    build_signature_blocks,
)
from tests.llm.support import (
    to_multiset,
    make_edge_case_rows,
    generate_text,
    row,
    table,
    with_conflicting_columns,
)
from tests.support.tables import Dataset


def _tokenize(text):
    return [
        term.encode().lower()
        for term in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]


def _brute_force_bm25(rows, items, top_k=10, k1_tenths=8, b_percent=90):
    docs = [
        (doc_id, counts)
        for doc_id, text, *_ in rows
        if (counts := Counter(_tokenize(text)))
    ]
    total_terms = sum(counts.total() for _, counts in docs)
    doc_freq = Counter(term for _, counts in docs for term in counts)

    def score(terms, counts):
        length_norm = (
            100 - b_percent + b_percent * counts.total() * len(docs) // total_terms
        )
        return sum(
            math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + k1_tenths * length_norm))
            for term in terms & counts.keys()
        )

    for item_id, text in set(items):
        terms = set(_tokenize(text))
        scored = sorted(
            (-score(terms, counts), doc_id is None, doc_id or 0, doc_id)
            for doc_id, counts in docs
        )
        yield from (
            (item_id, rank, hit[3], -hit[0])
            for rank, hit in enumerate(scored[:top_k], 1)
            if hit[0]
        )


def _create_items_df(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string").coalesce(2)
    )


def test_sample_ranking_matches_sql_and_brute_force(spark):
    sample = Dataset(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001")
    report = benchmark_search_report(spark, sample.folder)
    assert (
        report.schema.simpleString()
        == "struct<item_id:bigint,rank:int,doc_id:bigint,score:bigint>"
    )
    rows, items = (
        [tuple(r.values()) for r in sample.raw(name)]
        for name in ("documents", "benchmark")
    )
    assert to_multiset(report) == to_multiset(_brute_force_bm25(rows, items))
    assert to_multiset(report) == to_multiset(
        [r.values() for r in sample.expected(benchmark_search_report)]
    )


def test_search_handles_edge_cases_across_blocks_without_broadcast(strained_spark):
    rows = (
        make_edge_case_rows()
        + [row(100 - i, "Tied TIED tied") for i in range(30)]
        + [row(None, "tied tied tied")]
    )
    items = [
        (1, generate_text(1, 20)),
        (1, generate_text(1, 20)),
        (1, "one"),
        (None, "ÜNÏCÖDÉ Ünïcödé IT'S 日本語"),
        (2, None),
        (3, ""),
    ]
    items += [
        (4, "?!"),
        (5, "absent"),
        (6, "tied"),
        (7, generate_text(2, 30_000)),
        (8, "X" * 20_000),
    ]
    index = SignatureIndex.build(with_conflicting_columns(table(strained_spark, rows)))
    assert to_multiset(
        index.search(_create_items_df(strained_spark, items), block_terms=200)
    ) == to_multiset(_brute_force_bm25(rows, items))


def test_persisted_index_with_saturated_signatures_returns_exact_results(
    spark, tmp_path
):
    rows = [row(i, generate_text(i % 50, 600 + 40 * (i % 50))) for i in range(90)]
    items = [(i, generate_text(200 + i, 6)) for i in range(12)]
    options = (3, 12, 40)
    docs = table(spark, rows)
    SignatureIndex.build(docs, str(tmp_path), bits_per_key=1)
    result_df = SignatureIndex.open(docs, str(tmp_path)).search(
        _create_items_df(spark, items), *options
    )
    assert to_multiset(result_df) == to_multiset(
        _brute_force_bm25(rows, items, *options)
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "word")]), ([row(1, "word")], [])]
)
def test_empty_documents_or_items_return_no_rows(spark, rows, items):
    result_df = SignatureIndex.build(table(spark, rows)).search(
        _create_items_df(spark, items)
    )
    assert (result_df.columns, result_df.count()) == (
        ["item_id", "rank", "doc_id", "score"],
        0,
    )


def test_score_upper_bounds_hold_and_prune_most_documents():
    texts = pa.array([generate_text(i, 20 + i) for i in range(600)] + ["ka " * 500])
    doc_counts = TermCounts.of(texts)
    query_counts = TermCounts.of(
        pa.array([generate_text(1000 + i, 12) for i in range(20)])
    )
    doc_freq = dict(zip(doc_counts.terms.to_pylist(), np.bincount(doc_counts.term)))
    weights = np.array(
        [
            int(1000 * math.log(602 / doc_freq.get(term, 1)))
            for term in query_counts.terms.to_pylist()
        ]
    )
    scorer = BM25Scorer(len(texts), int(doc_counts.length.sum()), 8, 90)
    queries = QueryBatch(
        query_counts.terms,
        query_counts.term,
        weights[query_counts.term],
        np.searchsorted(query_counts.row, range(21)),
        scorer,
    )

    bounds = np.full((20, len(texts)), -1)
    for rows, slices in build_signature_blocks(doc_counts, bits_per_key=12):
        bounds[:, rows] = queries.bounds(slices, doc_counts.length[rows])
    query_indices, doc_indices = np.indices(bounds.shape).reshape(2, -1)
    scores = queries.scores(texts, doc_indices, query_indices).reshape(bounds.shape)
    assert (bounds >= scores).all()
    assert (bounds >= np.sort(scores)[:, -10, None]).mean() < 0.04
