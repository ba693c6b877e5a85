"""Test the generic operators against brute-force implementations, using random rows with one hot key."""

from collections import defaultdict
from datetime import timedelta
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitboard.operators import graphs
from pitboard.operators.asof import as_of_join, max_over_spans
from pitboard.operators.combine import get_earliest_version, latest_version
from pitboard.operators.least_squares import fit_two_way_effects
from pitboard.operators.pairs import generate_group_pairs
from pitboard.operators.ranking import number_rows, top_k, with_rank_counts
from pitboard.operators.runs import merge_sessions
from pitboard.operators.scans import (
    count_before,
    min_before,
    scan_groups,
    scan_large_groups,
    sum_before,
)
from pitboard.operators.similarity import find_similar_pairs
from pitboard.operators.skew import split_by_size
from tests.support.brute_force import edit_distance
from tests.support.compare import assert_same_rows
from tests.support.tables import frame

SCHEMA = "key bigint, id bigint, score bigint"
_random = Random(1)
ROWS = [
    (0 if id_ % 3 == 0 else _random.randint(1, 40), id_, _random.randint(-3, 6))
    for id_ in range(150)
]


def _get_rows_for_key(key):
    return [row for row in ROWS if row[0] == key]


def _collect_tuples(df):
    return list(map(tuple, df.collect()))


def test_version_selection_keeps_whole_rows_including_nulls(spark):
    df = frame(
        spark, [(1, 1, None), (1, 2, 5), (1, 3, None), (1, 3, None), (2, 9, 7)], SCHEMA
    )
    assert_same_rows(
        _collect_tuples(latest_version(df, ["key"], "id")), [(1, 3, None), (2, 9, 7)]
    )
    assert_same_rows(
        _collect_tuples(get_earliest_version(df, ["key"], "id")),
        [(1, 1, None), (2, 9, 7)],
    )


def test_split_by_size_preserves_all_rows(spark):
    regular_df, skewed_df = split_by_size(frame(spark, ROWS, SCHEMA), ["key"], 49)
    assert_same_rows(
        _collect_tuples(skewed_df), [(*row, 50) for row in _get_rows_for_key(0)]
    )
    assert_same_rows(_collect_tuples(regular_df), [row for row in ROWS if row[0] != 0])
    assert split_by_size(frame(spark, ROWS, SCHEMA), ["key"], 50).crowded is None


@pytest.mark.parametrize("scan", [scan_groups, scan_large_groups])
def test_scans_aggregate_preceding_rows_per_group(any_spark, scan):
    positive_score = F.expr("if(score > 0, score, NULL)")
    aggregates = {
        "rows": count_before(),
        "total": sum_before("score"),
        "least": min_before(positive_score),
    }
    result_df = scan(
        frame(any_spark, ROWS, SCHEMA), ["key"], [F.desc("id")], **aggregates
    )

    def build_expected_row(row):
        preceding = [
            score for _, id_, score in _get_rows_for_key(row[0]) if id_ > row[1]
        ]
        return (
            *row,
            len(preceding),
            sum(preceding),
            min((score for score in preceding if score > 0), default=None),
        )

    assert_same_rows(_collect_tuples(result_df), map(build_expected_row, ROWS))


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_rankings_number_rows_without_gaps(any_spark, keys):
    df = frame(any_spark, ROWS, SCHEMA)
    order_by = [F.desc("score"), "id"]
    expected = [
        (
            *row,
            sum(
                (-other[2], other[1]) <= (-row[2], row[1])
                for other in (_get_rows_for_key(row[0]) if keys else ROWS)
            ),
        )
        for row in ROWS
    ]
    assert_same_rows(_collect_tuples(number_rows(df, keys, order_by)), expected)
    assert_same_rows(
        _collect_tuples(top_k(df, keys, order_by, 3)),
        [row for row in expected if row[-1] <= 3],
    )


def test_with_rank_counts_reports_higher_and_tied_rows(any_spark):
    ranked_df = with_rank_counts(
        frame(any_spark, ROWS, SCHEMA), ["key"], standing=["score"]
    )

    def build_expected_row(row):
        scores = [score for _, _, score in _get_rows_for_key(row[0])]
        return (
            row[1],
            len(scores),
            sum(score > row[2] for score in scores),
            scores.count(row[2]),
        )

    assert_same_rows(
        _collect_tuples(ranked_df.select("id", "group_size", "standing.*")),
        map(build_expected_row, ROWS),
    )


def test_generate_group_pairs_emits_each_pair_once(any_spark):
    pairs_df = generate_group_pairs(
        frame(any_spark, ROWS, SCHEMA), ["key"], "id"
    ).select("key", "a.*", "b.*")
    assert_same_rows(
        _collect_tuples(pairs_df),
        [(*a, *b[1:]) for a, b in combinations(ROWS, 2) if a[0] == b[0]],
    )


def test_as_of_join_forward_fills_whole_snapshots_within_group(spark):
    schema = "year int, team int, step int, place int"
    snapshots_df = frame(spark, [(1, 7, 1, 3), (1, 7, 4, None), (1, 8, 3, 1)], schema)
    steps_df = frame(
        spark, [(1, 1), (1, 2), (1, 4), (1, 6), (2, 9)], "year int, step int"
    )
    joined_df = as_of_join(snapshots_df, steps_df, ["year"], "team", "step").select(
        "team", "step", "source_step", "place"
    )
    expected = [
        (7, 1, 1, 3),
        (7, 2, 1, 3),
        (7, 4, 4, None),
        (7, 6, 4, None),
        (8, 4, 3, 1),
        (8, 6, 3, 1),
    ]
    assert_same_rows(_collect_tuples(joined_df), expected)


def test_max_over_spans_uses_half_open_intervals(spark):
    bounds = [(start, stop) for start in range(20) for stop in range(start, 20)]
    spans = [(key, start, stop, 1) for key, (start, stop) in enumerate(bounds)]
    spans += [
        (-1, start, stop, (start * 7 + stop * 3) % 11)
        for start, stop in bounds
        if stop - start < 5
    ]
    steps = [(key, step, 19) for key in range(-1, len(bounds)) for step in range(19)]
    result_df = max_over_spans(
        frame(spark, spans, "key int, start int, stop int, value int"),
        frame(spark, steps, "key int, step int, steps int"),
        ["key"],
        ["value"],
    )

    def get_expected_max(key, step):
        values = (
            value
            for span_key, start, stop, value in spans
            if span_key == key and start <= step < stop
        )
        return max(values, default=None)

    assert_same_rows(
        _collect_tuples(result_df),
        [(key, step, size, get_expected_max(key, step)) for key, step, size in steps],
    )


def test_sessions_split_only_when_gap_is_exceeded(spark):
    spans = [
        (-25, -25),
        (-15, -15),
        (-4, -4),
        (0, 100),
        (30, 30),
        (109, 109),
        (120, 120),
        (120, 120),
    ]
    df = frame(spark, spans, "start int, stop int").selectExpr(
        "1 AS key",
        "timestamp_seconds(start) AS first_at",
        "timestamp_seconds(stop) AS last_at",
        "1 AS events",
    )
    sessions_df = merge_sessions(df, ["key"], timedelta(seconds=10), ["events"])
    epoch_seconds_df = sessions_df.selectExpr(
        "unix_seconds(first_at)", "unix_seconds(last_at)", "events"
    )
    assert_same_rows(
        _collect_tuples(epoch_seconds_df), [(-25, -15, 2), (-4, 109, 4), (120, 120, 2)]
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_find_similar_pairs_matches_brute_force(spark, max_edits):
    rng, alphabet = Random(max_edits), "abé😀 "

    def add_typos(text):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    originals = [
        "".join(rng.choices(alphabet, k=length)) for length in [*range(14), 23, 60]
    ]
    # Two hot keys and three small groups.
    keys = [0, 1] * 200 + [2, 3, 4] * 40
    rows = [
        (key, index, add_typos(rng.choice(originals))) for index, key in enumerate(keys)
    ]
    expected = [
        (a[0], a[1], b[1], distance)
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and abs(len(a[2]) - len(b[2])) <= max_edits
        if (distance := edit_distance(a[2], b[2])) <= max_edits
    ]
    names_df = frame(spark, rows, "key int, id int, name string")
    assert_same_rows(
        _collect_tuples(find_similar_pairs(names_df, ["key"], "id", "name", max_edits)),
        expected,
    )


def test_group_graph_matches_explicit_adjacency_list(any_spark, monkeypatch):
    monkeypatch.setattr(graphs, "_MAX_LAYERS", 3)
    rng = Random(3)
    groups = [rng.sample(range(90), rng.choice([1, 1, 2, 2, 3, 6])) for _ in range(40)]
    groups += [[node, node + 1] for node in range(100, 108)] + [
        [200, 201, 202, 203],
        [201, 202, 203, 204],
        [200, 201],
    ]
    neighbours = defaultdict(set)
    for group in groups:
        for node in group:
            neighbours[node] |= set(group) - {node}

    def compute_bfs_distances(start):
        distances, queue = {start: 0}, [start]
        for node in queue:
            for neighbour in neighbours[node] - distances.keys():
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
        return distances

    members = [(index, node) for index, group in enumerate(groups) for node in group]
    graph = graphs.GroupGraph(
        frame(any_spark, members, "team int, id int"), ["team"], "id"
    )
    distances_by_node = {node: compute_bfs_distances(node) for node in list(neighbours)}
    sources = [groups[0][0], groups[5][0], groups[9][0], 100]
    expected_nearest = [
        (
            node,
            *min(
                (
                    (distances[source], source)
                    for source in sources
                    if source in distances
                ),
                default=(None, None),
            ),
        )
        for node, distances in distances_by_node.items()
    ]
    assert_same_rows(
        _collect_tuples(graph.degrees()),
        [(node, len(adjacent)) for node, adjacent in neighbours.items()],
    )
    assert_same_rows(
        _collect_tuples(graph.components()),
        [
            (node, min(distances), len(distances))
            for node, distances in distances_by_node.items()
        ],
    )
    assert_same_rows(
        _collect_tuples(graph.nearest(frame(any_spark, zip(sources), "id int"))),
        expected_nearest,
    )


def test_long_chain_has_one_component_and_one_root(spark):
    chain_df = spark.range(1, 3000).selectExpr("id AS node", "id - 1 AS parent")
    members_df = chain_df.selectExpr(
        "node AS link", "explode(array(node, parent)) AS id"
    )
    components_df = graphs.GroupGraph(members_df, ["link"], "id").components()
    assert _collect_tuples(components_df.groupBy("component", "size").count()) == [
        (0, 3000, 3000)
    ]
    assert (
        graphs.find_chain_roots(chain_df).filter("start = 0 AND depth = node").count()
        == 2999
    )


def test_two_way_effects_meet_tolerance_with_skewed_cell_counts(spark):
    rng = Random(5)
    counts = {
        (rng.randrange(30), rng.randrange(12)): rng.randint(1, 200) for _ in range(70)
    } | {(0, 0): 10**7}
    cells = [
        (*cell, count, count * rng.uniform(-0.5, 0.5)) for cell, count in counts.items()
    ]
    matrix, target = 20 * np.eye(42), np.zeros(42)
    for row, column, count, total in cells:
        matrix[np.ix_([row, 30 + column], [row, 30 + column])] += count
        target[[row, 30 + column]] += total
    expected = np.linalg.solve(matrix, target)

    fitted = fit_two_way_effects(
        frame(spark, cells, "row int, column int, count bigint, total double"), 20, 1e-4
    )
    for effects_df, offset in zip(fitted, (0, 30), strict=True):
        assert (
            max(
                abs(row["effect"] - expected[offset + row["id"]])
                for row in effects_df.collect()
            )
            <= 1e-4
        )
