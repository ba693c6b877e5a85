from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitboard.llm.mixing import (
    mix_by_words,
    mix_sources,
    permute_indices,
    source_mix_report,
)
from tests.llm.support import to_multiset, row, table, words


def compute_target_sizes(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        remaining, total_weight = sum(sizes.values()) - sum(capped.values()), sum(
            weights.values()
        )
        shares = {
            source: remaining * weight / total_weight
            for source, weight in weights.items()
        }
        if not (
            over_cap := [
                source for source in shares if shares[source] > 3 * sizes[source]
            ]
        ):
            return shares | capped
        for source in over_cap:
            capped[source] = 3 * sizes[source]
            del weights[source]


def test_every_source_meets_its_target(spark, corpus):
    report = source_mix_report(spark, corpus.folder).collect()
    sizes = Counter()
    sampled_sizes = Counter()
    for _, text, _, source, _ in corpus.rows:
        sizes[source] += len(words(text))
    expected = [
        (doc_id, len(words(text)), sizes[source])
        for doc_id, text, _, source, _ in corpus.rows
    ]
    assert to_multiset([r[:3] for r in report]) == to_multiset(expected)
    target_sizes = compute_target_sizes(sizes)
    for r in report:
        sampled_sizes[r.source] += r.taken
        assert r.target == pytest.approx(target_sizes[r.source])
        assert r.taken <= 3 * r.size
    assert all(
        abs(sampled_sizes[source] - target) <= 0.5
        for source, target in target_sizes.items()
    )


def test_document_level_mix_preserves_columns(corpus):
    mixed_df = mix_by_words(corpus.docs).documents(corpus.docs)
    assert mixed_df.columns == corpus.docs.columns
    input_counts = to_multiset(corpus.docs)
    assert all(
        count <= 3 * input_counts[r] for r, count in to_multiset(mixed_df).items()
    )


def test_blocks_are_full_mixed_and_independent_of_partitioning(spark, strained_spark):
    rows = [
        row(n, " ".join(f"{n}:{pos}" for pos in range(5 + n % 40)), "abcc"[n % 4])
        for n in range(400)
    ]
    tokens = F.split("text", " ")

    def build_mix(session, num_partitions):
        docs = table(session, rows).repartition(num_partitions)
        weights = session.createDataFrame(
            [("a", 3.0), ("b", 0.0), ("c", 1.0)], "source string, weight double"
        )
        mix = mix_sources(
            docs, tokens, weights, share=0.5, block_tokens=8, shard_blocks=16
        )
        return docs, mix, sorted(mix.blocks(docs, tokens).collect())

    docs, mix, blocks = build_mix(spark, 2)
    assert blocks == build_mix(strained_spark, 5)[2]
    assert sum(len(block.tokens) != 8 for block in blocks) <= 3
    token_counts = Counter(token for block in blocks for token in block.tokens)
    tokens_per_doc = Counter(
        int(token.split(":")[0]) for token in token_counts.elements()
    )
    assert tokens_per_doc == {
        r.doc_id: r.taken for r in mix.usage().filter("taken > 0").collect()
    }
    assert {
        (int(token.split(":")[0]) % 4, count) for token, count in token_counts.items()
    } == {(0, 1), (0, 2), (2, 1), (3, 1)}
    source_a_blocks_per_shard = Counter(
        block.shard for block in blocks if block.doc_ids[0] % 4 == 0
    )
    assert len(set(source_a_blocks_per_shard.values())) > 3
    tokens_per_source = dict(
        mix.documents(docs).groupBy("source").agg(F.sum(F.size(tokens))).collect()
    )
    assert tokens_per_source == pytest.approx(
        dict(mix.sources.filter("target > 0").select("source", "target").collect()),
        rel=0.25,
    )


def test_document_order_matches_block_order(spark):
    docs = table(spark, [row(i, f"a {i} z", "abcc"[i % 4]) for i in range(300)])
    weights = spark.createDataFrame(
        [("a", 3.0), ("b", 1.0), ("c", 1.0)], "source string, weight double"
    )
    mix = mix_sources(
        docs, F.split("text", " "), weights, block_tokens=8, shard_blocks=4
    )
    blocks = sorted(mix.blocks(docs, F.split("text", " ")).collect())
    doc_ids = [r.doc_id for r in mix.documents(docs).collect()]
    assert doc_ids == [
        int(token) for block in blocks for token in block.tokens if token.isdigit()
    ]
    assert (
        len(doc_ids) - len(set(doc_ids)) > 50
        and sum(map(int.__eq__, doc_ids, doc_ids[1:])) < 5
    )


@pytest.mark.parametrize("size", [1, 2, 5, 16, 17, 1000])
def test_indices_are_permuted(size):
    indices = np.arange(size + 1)
    sizes = np.full(size + 1, size)
    first, second = (
        permute_indices(indices, sizes, np.full(size + 1, key, np.uint64)).tolist()
        for key in (100, 200)
    )
    assert sorted(first) == indices.tolist() and first[-1] == size
    assert size < 16 or first != second
