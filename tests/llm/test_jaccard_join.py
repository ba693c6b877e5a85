import random
import re
from itertools import combinations

import pyarrow as pa
import pytest

from pitboard.llm import jaccard_join, overlaps
from pitboard.llm.jaccard_join import (
    choose_size_boundary,
    drop_near_duplicates,
    build_similarity_graph,
    find_near_duplicates,
    near_duplicate_report,
)
from pitboard.llm.runtime import settle
from pitboard.llm.shingles import SimilarityConfig
from tests.llm.support import to_multiset, generate_text, row, table, words


def shingles(text, width):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_jaccard_join(rows, width, threshold_percent):
    shingle_sets, labels = [shingles(r[1], width) for r in rows], list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    ids = {
        label: {r[0] for r, row_label in zip(rows, labels) if row_label == label}
        - {None}
        for label in labels
    }
    return [
        (r[0], len(shingle_set), min(ids[label], default=None))
        for r, shingle_set, label in zip(rows, shingle_sets, labels)
    ]


def make_near_duplicate_rows():
    """Generate clusters of texts by making small edits to earlier versions, so many pairs are near the threshold."""
    rng, texts = random.Random(9), []
    for cluster_id, length in enumerate([3, 6, 10, 15, 25, 40, 70, 200]):
        versions = [words(generate_text(cluster_id, length))]
        for _ in range(300 if length == 25 else 25):
            edited = list(rng.choice(versions))
            for _ in range(rng.randint(1, 1 + length // 12)):
                pos = rng.randrange(len(edited) + 1)
                edited[pos : pos + rng.randint(0, 1)] = rng.choice(
                    [[], ["The"], ["the"], ["É"], [generate_text(pos, 1)]]
                )
            versions.append(edited)
        texts += map(" ".join, versions)
    rng.shuffle(texts)
    return [row(*doc) for doc in enumerate(texts)]


def test_groups_match_brute_force(spark, corpus):
    actual = to_multiset(near_duplicate_report(spark, corpus.folder))
    assert (
        actual
        == to_multiset(brute_force_jaccard_join(corpus.rows, 3, 90))
        == corpus.by_sql(near_duplicate_report)
    )


@pytest.mark.parametrize("boundary", [0, 24, 10_000])
def test_groups_are_independent_of_size_boundary(strained_spark, boundary):
    result_df = find_near_duplicates(
        table(strained_spark, make_near_duplicate_rows()),
        SimilarityConfig(2, 80),
        boundary,
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_jaccard_join(make_near_duplicate_rows(), 2, 80)
    )


def test_graph_has_all_edges_between_distinct_sets_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_BLOCK_SHINGLES", 1 << 13)
    monkeypatch.setattr(jaccard_join, "_SLICE_BLOCKS", 1)
    rows = make_near_duplicate_rows()
    representatives = {}
    members = [
        (r[0], representatives.setdefault(frozenset(shingles(r[1], 2)), r[0]))
        for r in rows
    ]
    pairs = [
        (
            representatives[left],
            representatives[right],
            len(left & right) / len(left | right),
        )
        for left, right in combinations(representatives, 2)
        if 100 * len(left & right) >= 80 * len(left | right)
    ]
    graph = build_similarity_graph(
        table(spark, rows), SimilarityConfig(2, 80), boundary=30
    )
    assert (to_multiset(graph.pairs), to_multiset(graph.members)) == (
        to_multiset(pairs),
        to_multiset(members),
    )


def test_templated_texts_do_not_materialise_candidate_pairs(spark, monkeypatch):
    rng, row_counts = random.Random(4), []
    texts = [
        " ".join(f"w{n}-{rng.randrange(8 if n % 10 == 5 else 1)}" for n in range(200))
        for _ in range(1000)
    ]
    monkeypatch.setattr(
        jaccard_join,
        "settle",
        lambda df: row_counts.append((materialised_df := settle(df)).count())
        or materialised_df,
    )
    result_df = find_near_duplicates(
        table(spark, [row(*doc) for doc in enumerate(texts)]), SimilarityConfig(3, 90)
    )
    assert to_multiset(result_df) == to_multiset(
        [(id_, 198, id_) for id_ in range(1000)]
    )
    assert max(row_counts) <= 25 * len(texts)


def test_batched_intersection_sizes_count_rare_and_frequent_values(monkeypatch):
    monkeypatch.setattr(overlaps, "_CELLS_AT_ONCE", 300)
    rng = random.Random(5)
    left, right = (
        [{int(rng.paretovariate(0.4)) % 9999 for _ in range(60)} for _ in range(n)]
        for n in (50, 31)
    )
    sizes = overlaps.compute_intersection_sizes(
        pa.array(map(list, left)), pa.array(map(list, right))
    )
    assert sizes.tolist() == [
        [len(left_set & right_set) for right_set in right] for left_set in left
    ]


def test_spanning_forest_maps_each_node_to_component_minimum():
    edges = pa.table({"node": [9, 8, 7, 6, 20, 9], "neighbour": [1, 9, 8, 7, 30, 7]})
    assert dict(zip(*overlaps.build_spanning_forest(edges).to_pydict().values())) == {
        6: 1,
        7: 1,
        8: 1,
        9: 1,
        30: 20,
    }


def test_keeps_one_row_per_group(spark):
    text = generate_text(1, 200)
    rows = [
        row(5, text + " more"),
        row(3, text.upper().replace("É", "é").replace("SS", "ß")),
        row(None, text),
    ]
    rows += [
        row(7, None),
        row(7, None),
        row(8, ""),
        row(None, generate_text(2, 50)),
        row(None, generate_text(3, 50)),
    ]
    deduped_df = drop_near_duplicates(table(spark, rows))
    assert to_multiset(deduped_df) == to_multiset([rows[1], rows[3], *rows[5:]])


def test_size_boundary_is_chosen_by_estimated_cost(spark):
    def get_boundary(list_length, n_related):
        rows = [
            (size, n_related, [(list_length, 0)] * (size // 10 + 2))
            for size in (9, 30, 100, 1000, 10_000)
        ]
        schema = "size long, kin long, prefix array<struct<sets:long,shingle:long>>"
        return choose_size_boundary(spark.createDataFrame(rows, schema))

    # Subset enumeration is cheaper when a second shingle prunes long posting lists, which it does not for near-duplicates.
    assert [
        get_boundary(*case)
        for case in [(2, 2), (500, 4000), (50_000, 400_000), (50_000, 50_000)]
    ] == [10, 31, 101, 10]
