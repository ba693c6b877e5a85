"""Iterative graph algorithms built on joins and aggregations, with each iteration materialized to shared storage."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitboard.config import PAIR_LIMIT
from pitboard.operators.combine import union_all
from pitboard.operators.pairs import generate_small_group_pairs, generate_group_pairs
from pitboard.operators.skew import (
    broadcast_if_small,
    join_aggregated,
    split_by_size,
    with_group_aggregates,
)
from pitboard.sources.workspace import (
    materialize_with_metrics,
    pin,
    stage,
    make_iteration_stager,
)

# Above this many BFS layers, compact the completed ones into one table to keep the query plan small.
_MAX_LAYERS = 32


class GroupGraph:
    """An undirected graph in which two members are adjacent if they share a group.

    Only small groups are expanded into edges. A large group would need an edge for every pair of
    members, so it is stored as a membership list and every algorithm processes it as a unit.
    """

    def __init__(
        self, memberships: DataFrame, keys: Sequence[str], member: str
    ) -> None:
        """Build the graph from ``memberships``, which has one row per group and member and is read more than once."""
        memberships = memberships.selectExpr(*keys, f"{member} AS node")
        small_groups, large_groups = split_by_size(
            memberships, keys, PAIR_LIMIT.get(memberships.sparkSession)
        )
        pairs = generate_small_group_pairs(small_groups, keys, "node").selectExpr(
            "a.node AS node", "b.node AS neighbour"
        )
        self._nodes = memberships.select("node").distinct()
        self._links = stage(_symmetrize_edges(pairs.distinct()))
        self._crowds = (
            None
            if large_groups is None
            else stage(large_groups.select(F.struct(*keys).alias("crowd"), "node"))
        )

    def degrees(self) -> DataFrame:
        """Return each ``node`` with its ``degree``: the number of distinct other nodes it shares a group with."""
        edges = self._links
        partial_degrees = [self._nodes.selectExpr("node", "0L AS degree")]
        if self._crowds is not None:
            node_groups = pin(
                self._crowds.groupBy("node").agg(
                    F.expr("sort_array(collect_list(crowd)) AS crowds")
                )
            )
            neighbour_groups = node_groups.toDF("neighbour", "their_crowds")
            edges = edges.join(node_groups, "node", "left").join(
                neighbour_groups, "neighbour", "left"
            )
            edges = edges.filter("arrays_overlap(crowds, their_crowds) IS NOT TRUE")
            partial_degrees.append(_count_large_group_neighbours(node_groups))
        partial_degrees.append(edges.selectExpr("node", "1L AS degree"))
        return (
            union_all(partial_degrees)
            .groupBy("node")
            .agg(F.expr("sum(degree) AS degree"))
        )

    def components(self) -> DataFrame:
        """Return each ``node`` with the smallest node (``component``) and ``size`` of its connected component."""
        edges = self._links
        if self._crowds is not None:
            hub_edges = with_group_aggregates(
                self._crowds, ["crowd"], F.expr("min(node) AS neighbour")
            )
            edges = stage(edges.unionByName(_symmetrize_edges(hub_edges)))
        return connected_components(self._nodes, edges)

    def nearest(self, sources: DataFrame) -> DataFrame:
        """Return each ``node`` with its nearest ``source`` and the distance in ``hops``, using multi-source BFS.

        Ties go to the smallest ``source``. Both columns are null if no source is reachable.
        """
        seeds = (
            sources.toDF("node")
            .distinct()
            .selectExpr("node", "0 AS hops", "node AS source")
        )
        frontier, metrics = materialize_with_metrics(pin, seeds, nodes=F.count("*"))
        layers = [frontier]
        for hops in count(1):
            candidates = self._spread(
                broadcast_if_small(frontier, metrics["nodes"])
            ).withColumn("hops", F.lit(hops))
            # Any previously visited neighbour of the frontier must be in one of the last two layers.
            reached = union_all([*layers[-2:], candidates])
            closest = reached.groupBy("node").agg(
                F.expr("min(hops) AS hops"), F.expr("min(source) AS source")
            )
            frontier, metrics = materialize_with_metrics(
                pin, closest.filter(f"hops = {hops}"), nodes=F.count("*")
            )
            if not metrics["nodes"]:
                break
            if len(layers) > _MAX_LAYERS:
                layers = [pin(union_all(layers[:-1]).hint("rebalance")), layers[-1]]
            layers.append(frontier)
        return self._nodes.join(union_all(layers), "node", "left")

    def _spread(self, frontier: DataFrame) -> DataFrame:
        candidates = self._links.join(frontier, "node").selectExpr(
            "neighbour AS node", "source"
        )
        if self._crowds is None:
            return candidates
        reached_groups = (
            self._crowds.join(frontier, "node")
            .groupBy("crowd")
            .agg(F.expr("min(source) AS source"))
        )
        return candidates.unionByName(
            join_aggregated(self._crowds, reached_groups, ["crowd"]).drop("crowd")
        )


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


def _count_large_group_neighbours(node_groups: DataFrame) -> DataFrame:
    # Nodes in exactly the same large groups share their neighbours, so count per equivalence class, not per node.
    classes = pin(node_groups.groupBy("crowds").count())
    overlapping = generate_group_pairs(
        classes.withColumn("crowd", F.explode("crowds")), ["crowd"], "crowds"
    )
    overlap_counts = (
        overlapping.drop("crowd")
        .distinct()
        .selectExpr("stack(2, a.crowds, b.count, b.crowds, a.count)")
    )
    class_degrees = (
        classes.union(overlap_counts)
        .groupBy("crowds")
        .agg(F.expr("sum(count) - 1 AS degree"))
    )
    return join_aggregated(node_groups, class_degrees, ["crowds"]).select(
        "node", "degree"
    )


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each ``node`` with the smallest node (``component``) and ``size`` of its connected component.

    ``links`` must contain every (``node``, ``neighbour``) edge in both directions. Uses randomised
    contraction (Bögeholz, Brand and Todor, ICDE 2020): each node merges into the node with the smallest
    hash among itself and its neighbours. The graph shrinks by a constant factor per iteration, so even
    a long chain needs few iterations.
    """
    label_maps = []
    stage_next = make_iteration_stager(links.sparkSession)
    for iteration in count():
        neighbourhoods = links.selectExpr(
            "node", "explode(array(node, neighbour)) AS nearby"
        )
        label_map = neighbourhoods.groupBy("node").agg(
            F.expr(f"min_by(nearby, xxhash64(nearby, {iteration})) AS label")
        )
        label_map, node_metrics = materialize_with_metrics(
            pin, label_map, nodes=F.count("*")
        )
        label_maps.append(label_map)
        lookup = broadcast_if_small(label_map, node_metrics["nodes"])
        contracted = (
            links.join(lookup, "node")
            .join(lookup.toDF("neighbour", "neighbour_label"), "neighbour")
            .filter("label != neighbour_label")
            .selectExpr("label AS node", "neighbour_label AS neighbour")
        )
        links, edge_metrics = materialize_with_metrics(
            stage_next, contracted.distinct(), links=F.count("*")
        )
        if not edge_metrics["links"]:
            break

    labels = label_maps.pop()
    for label_map in [*reversed(label_maps), nodes.selectExpr("node", "node AS label")]:
        labels = label_map.join(labels.toDF("label", "root"), "label", "left")
        labels = labels.selectExpr("node", "coalesce(root, label) AS label")
    component_aggs = F.expr("min(node) AS component"), F.expr("count(*) AS size")
    return with_group_aggregates(pin(labels), ["label"], *component_aggs).drop("label")


def find_chain_roots(parents: DataFrame) -> DataFrame:
    """Return the root (``start``) and ``depth`` of each ``node`` that has a ``parent``.

    Parent links must be acyclic. Uses pointer jumping, which doubles the distance covered in each iteration.
    """
    ancestors = parents.selectExpr("node", "parent AS start", "1 AS depth")
    stage_next = make_iteration_stager(parents.sparkSession)
    while True:
        next_ancestors = ancestors.join(
            ancestors.toDF("start", "earlier", "extra"), "start", "left"
        ).selectExpr(
            "node",
            "coalesce(earlier, start) AS start",
            "depth + zeroifnull(extra) AS depth",
            "earlier",
        )
        next_ancestors, metrics = materialize_with_metrics(
            stage_next, next_ancestors, moved=F.count("earlier")
        )
        ancestors = next_ancestors.drop("earlier")
        if not metrics["moved"]:
            return ancestors


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Add a PageRank ``score`` to each ``node``, running a fixed number of iterations from uniform scores.

    ``edges`` has ``source``, ``target`` and ``weight``. Scores sum to 1, so any mass not propagated
    along an edge is redistributed uniformly, as one scalar per iteration. Reads both inputs more
    than once.
    """
    edges = with_group_aggregates(edges, ["source"], F.expr("sum(weight) AS outgoing"))
    transitions = stage(
        edges.selectExpr("source AS node", "target", "weight / outgoing AS share")
    )
    node_count = max(nodes.count(), 1)
    received = nodes.selectExpr("node", "0D AS received").limit(0)
    base_score = 1 / node_count
    for _ in range(iterations):
        contribution = (
            F.col("share") * damping * (F.zeroifnull("received") + base_score)
        )
        inflows = (
            transitions.join(broadcast_if_small(received, node_count), "node", "left")
            .groupBy("target")
            .agg(F.sum(contribution))
        )
        received, metrics = materialize_with_metrics(
            pin,
            inflows.toDF("node", "received"),
            passed=F.expr("zeroifnull(sum(received))"),
        )
        base_score = (1 - metrics["passed"]) / node_count
    return (
        nodes.join(received, "node", "left")
        .withColumn("score", F.zeroifnull("received") + base_score)
        .drop("received")
    )
