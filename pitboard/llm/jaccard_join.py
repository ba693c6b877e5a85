"""Near-duplicate detection using a size-aware Jaccard similarity join, after Deng, Tao and Li (SIGMOD 2018).

The join uses prefix filtering: with shingles sorted by ascending frequency, two similar sets share two
shingles in their short prefixes. Small sets enumerate the two-shingle subsets of their prefixes and are
matched on those. Large sets, for which that is too expensive, scan the posting lists of their prefix shingles.
The size boundary between the two minimises the estimated cost. In both cases the join key is a ``signature``.

Exact duplicates are collapsed into one set and never expanded into pairs. When only connected components
are needed, the sets of a signature are first compared with one pivot, and after that only sets that are
not yet connected are compared. No edge between two components is missed.

Candidate pairs are never materialized. Sets are partitioned into blocks, and a posting list scan only identifies
the pairs of blocks to compare. The task for each such pair, or *tile*, counts the overlaps of all its sets at once.
"""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboard.llm.corpus import (
    document_key,
    find_dropped_or_duplicate_keys,
    filter_and_deduplicate,
    read_documents,
)
from pitboard.llm.overlaps import build_spanning_forest, find_tile_edges
from pitboard.llm.runtime import repartition_by_keys, settle
from pitboard.llm.shingles import (
    SimilarityConfig,
    count_unshared_shingles,
    load_shingle_sets,
    profile_documents,
)
from pitboard.operators.graphs import connected_components
from pitboard.operators.skew import (
    broadcast_if_small,
    join_aggregated,
    with_group_aggregates,
)
from pitboard.sources.workspace import (
    materialize_and_clean_up,
    materialize_with_metrics,
)

# Cost of scanning one posting list entry, relative to a cost of 1 for shuffling and storing a signature.
_SCAN_COST = 1 / 256
# Target number of shingles per block, with each set counting as at least _MIN_SHINGLES.
_BLOCK_SHINGLES = 1 << 18
_MIN_SHINGLES = 256
# Number of blocks per slice when scanning a long posting list.
_SLICE_BLOCKS = 256
_MEMBER_EXPR = "struct(node, size, partner_size, scans, block)"
_CANDIDATE_PAIR_CONDITION = (
    "a.size <= b.partner_size AND b.size <= a.partner_size AND (a.scans OR b.scans)"
)
_TILE_EXPR = (
    "struct(least(a.block, b.block) AS low, greatest(a.block, b.block) AS high) AS tile"
)


class SimilarityGraph(NamedTuple):
    """All similarity edges of a corpus. Rows with identical shingle sets are represented by their minimum ``doc_id``.

    ``pairs`` holds two representatives, ``doc_id`` and ``other_id``, with their ``jaccard`` index. ``members`` holds
    the ``doc_id`` and ``representative_id`` of every row with at least one word.
    """

    pairs: DataFrame
    members: DataFrame


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    boundary: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    A text without words has no shingles and no edges, even to its exact duplicates. Rows with a null id are
    matched like any other, and get a null component if it contains no id. Duplicate rows are each reported.
    Shingles are compared by 64-bit hashes. ``boundary`` overrides the minimum size of a large set, which
    only affects performance.
    """
    clusters = _cluster_documents(docs, similarity, boundary)
    return clusters.selectExpr(
        "doc.id AS doc_id", "size AS n_shingles", "leader.id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each ``find_near_duplicates`` component, preserving all columns."""

    def find_affected_keys() -> DataFrame:
        return find_dropped_or_duplicate_keys(
            _cluster_documents(docs, similarity, None).selectExpr(
                "doc AS key", "doc = leader AS kept"
            )
        )

    return filter_and_deduplicate(
        docs,
        document_key(),
        materialize_and_clean_up(docs.sparkSession, find_affected_keys, settle),
    )


def build_similarity_graph(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    boundary: int | None = None,
) -> SimilarityGraph:
    """Build the full graph underlying ``find_near_duplicates``. A cluster's edge count can be quadratic in its size."""
    profiles, distinct_sets, sets = _deduplicate_shingle_sets(docs, similarity)
    members = _pair_with_pivots(
        settle(_compute_prefixes(sets, similarity.percent)),
        similarity.percent,
        boundary,
    )
    tile_assignments = _assign_cross_component_tiles(
        members.drop("a").withColumn("component", F.col("node"))
    )
    pairs = _verify_candidates(
        tile_assignments, sets, similarity.percent, spanning=False
    )
    for endpoint in ("node", "neighbour"):
        pairs = pairs.join(
            distinct_sets.selectExpr(
                f"node AS {endpoint}", f"first AS {endpoint}_first"
            ),
            endpoint,
        )
    endpoint_cols = "node_first, neighbour_first"
    pairs = pairs.selectExpr(
        f"least({endpoint_cols}).doc.id AS doc_id",
        f"greatest({endpoint_cols}).doc.id AS other_id",
        "jaccard",
    )
    memberships = profiles.join(distinct_sets.drop("doc"), "digest")
    return SimilarityGraph(
        pairs,
        memberships.selectExpr("doc.id AS doc_id", "first.doc.id AS representative_id"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a 90% Jaccard similarity threshold over three-word shingles."""
    return find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(words=3, percent=90)
    )


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, boundary: int | None
) -> DataFrame:
    profiles, distinct_sets, sets = _deduplicate_shingle_sets(docs, similarity)
    labelled = distinct_sets.join(
        _find_components(sets, similarity.percent, boundary), "node", "left"
    )
    labelled = settle(
        labelled.selectExpr("digest", "first", "coalesce(component, node) AS component")
    )
    representatives = with_group_aggregates(
        labelled, ["component"], F.expr("min(first).doc AS leader")
    )
    return profiles.join(representatives, "digest", "left").selectExpr(
        "doc", "size", "coalesce(leader, doc) AS leader"
    )


def _deduplicate_shingle_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the row profiles, one ``node`` per distinct set, and the shingles of nodes that may have an edge."""
    profiles = profile_documents(docs, similarity).withColumn(
        "node", F.monotonically_increasing_id()
    )
    profiles, probe_metrics = materialize_with_metrics(
        settle, profiles, size=F.sum(F.octet_length("probe"))
    )
    representative = F.expr(
        "min(struct(doc.id IS NULL AS nameless, doc, node)) AS first"
    )
    distinct_sets = (
        profiles.filter("size > 0").groupBy("digest", "size").agg(representative)
    )
    distinct_sets = settle(distinct_sets).select("*", "first.doc", "first.node")
    unshared_counts = count_unshared_shingles(
        profiles.join(distinct_sets, "node", "left_semi"),
        (probe_metrics["size"] or 0) // 8,
    )
    candidates = distinct_sets.join(unshared_counts, "node", "left")
    candidates = candidates.filter(
        f"100 * (size - zeroifnull(private)) >= {similarity.percent} * size"
    )
    candidates, metrics = materialize_with_metrics(
        settle, candidates.select("node", "doc"), sets=F.count("*")
    )
    return (
        profiles,
        distinct_sets,
        settle(
            load_shingle_sets(
                docs, broadcast_if_small(candidates, metrics["sets"]), similarity
            )
        ),
    )


def _find_components(sets: DataFrame, percent: int, boundary: int | None) -> DataFrame:
    """Return the connected ``component`` of every ``node`` that may have an edge."""
    prefixes = settle(_compute_prefixes(sets, percent))
    members = _pair_with_pivots(prefixes, percent, boundary)
    pivot_pairs = members.filter(f"a.node != b.node AND {_CANDIDATE_PAIR_CONDITION}")
    pivot_tiles = pivot_pairs.selectExpr(
        _TILE_EXPR, "stack(2, a.node, a.block, b.node, b.block) AS (node, block)"
    )
    pivot_edges, _ = _symmetrise_edges(
        _verify_candidates(pivot_tiles, sets, percent, spanning=True)
    )
    components = settle(
        connected_components(prefixes.select("node"), pivot_edges).drop("size")
    )
    cross_component_tiles = _assign_cross_component_tiles(
        members.drop("a").join(components, "node")
    )
    return _merge_components(
        components,
        _verify_candidates(cross_component_tiles, sets, percent, spanning=True),
    )


def _pair_with_pivots(
    prefixes: DataFrame, percent: int, boundary: int | None
) -> DataFrame:
    """Pair each member ``b`` of a shared ``signature`` with its pivot ``a``, the signature's most central member."""
    members = _generate_signatures(
        prefixes,
        percent,
        choose_size_boundary(prefixes) if boundary is None else boundary,
    )
    signature_stats = members.groupBy("signature").agg(
        F.expr(
            f"max(if(scans, struct(partner_size / size, {_MEMBER_EXPR} AS member), NULL)).member AS a"
        ),
        F.expr("min(size) AS least_size"),
        F.expr("count(*) AS sets"),
    )
    members = join_aggregated(
        members, signature_stats.filter("sets > 1 AND a IS NOT NULL"), ["signature"]
    )
    members = members.filter("partner_size >= least_size")
    return settle(members.selectExpr("signature", "node", "a", f"{_MEMBER_EXPR} AS b"))


def _compute_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Compute each set's count of ``shared`` shingles, the ``prefix`` of the rarest, and its verification ``block``.

    ``kin`` is the number of sets that contain its median-frequency shared shingle.
    """
    postings = sets.selectExpr("node", "size", "explode(shingles) AS shingle")
    frequencies = (
        postings.groupBy("shingle").agg(F.expr("count(*) AS sets")).filter("sets > 1")
    )
    ranked = join_aggregated(postings, frequencies, ["shingle"]).groupBy("node", "size")
    ranked = ranked.agg(
        F.expr("sort_array(collect_list(struct(sets, shingle))) AS ranked")
    )
    min_overlap = f"(({percent} * size + 99) div 100)"
    # Near-duplicates usually share their minimum shingle hash, so they are assigned to the same few blocks.
    ranked = ranked.withColumn(
        "home", F.expr("array_min(transform(ranked, r -> struct(r.shingle, r.sets)))")
    )
    num_salts = f"1 + home.sets * greatest(size, {_MIN_SHINGLES}) div {_BLOCK_SHINGLES}"
    total_shingles = (
        sets.agg(F.sum(F.greatest("size", F.lit(_MIN_SHINGLES)))).first()[0] or 0
    )
    return ranked.filter(f"size(ranked) >= {min_overlap}").selectExpr(
        "node",
        "size",
        "bigint(size(ranked)) AS shared",
        "ranked[size(ranked) div 2].sets AS kin",
        f"slice(ranked, 1, int(size(ranked) - {min_overlap} + 2)) AS prefix",
        f"pmod(xxhash64(home.shingle, pmod(xxhash64(node), {num_salts})), {1 + total_shingles // _BLOCK_SHINGLES}) AS block",
    )


def choose_size_boundary(prefixes: DataFrame) -> int:
    """Return the cheapest size at which to treat sets as large. Costs are aggregated in logarithmic size buckets."""

    def signature_cost(num_sets: str) -> str:
        return f"(1 + {_SCAN_COST} * {num_sets})"

    def sum_prefix_costs(cost_expr: str) -> Column:
        return F.expr(
            f"sum(aggregate(transform(prefix, (list, place) -> {cost_expr}), 0D, (sum, cost) -> sum + cost))"
        )

    # Assume shingles are independent among the ``kin`` sets. Near-duplicates share them all, so subsets add no selectivity.
    subset_frequency = "list.sets * least(element_at(prefix, -1).sets / kin, 1)"
    costs = prefixes.groupBy(F.expr("floor(4 * log2(size)) AS step")).agg(
        F.expr("max(size) AS largest"),
        sum_prefix_costs(
            f"(size(prefix) - 1 - place) * {signature_cost(subset_frequency)}"
        ).alias("as_light"),
        sum_prefix_costs(signature_cost("list.sets")).alias("as_heavy"),
    )
    candidates = [(0.0, 0)]
    for bucket in sorted(costs.collect()):
        candidates.append(
            (candidates[-1][0] + bucket.as_light - bucket.as_heavy, bucket.largest + 1)
        )
    return min(candidates)[1]


def _generate_signatures(prefixes: DataFrame, percent: int, boundary: int) -> DataFrame:
    """Generate each set's signatures, with the maximum ``partner_size`` for a pair that first matches on each."""
    subsets = prefixes.filter(f"size < {boundary}").selectExpr(
        "*", "posexplode(prefix.shingle) AS (place, second)"
    )
    subsets = subsets.selectExpr(
        "*", "explode(slice(prefix.shingle, 1, place)) AS first"
    ).selectExpr(
        "node",
        "size",
        "block",
        "xxhash64(first, second) AS signature",
        "shared - place + 1 AS overlap",
    )
    # Add a small set to the posting lists only if its size allows a match with a large set.
    postings = prefixes.filter(f"100 * size >= {percent * boundary}")
    postings = postings.selectExpr(
        "node",
        "size",
        "block",
        "shared",
        "posexplode(prefix.shingle) AS (place, signature)",
    )
    postings = postings.withColumns(
        {"overlap": F.expr("shared - place"), "scans": F.col("size") >= boundary}
    )
    members = subsets.withColumn("scans", F.lit(True)).unionByName(
        postings.drop("shared", "place")
    )
    return members.withColumn(
        "partner_size", F.expr(f"overlap * {100 + percent} div {percent} - size")
    )


def _assign_cross_component_tiles(members: DataFrame) -> DataFrame:
    """Assign each ``node`` to every ``tile`` where it may match another component on one of its signatures.

    Members of a posting list that share a block are scanned as one cell. Members of the list's largest
    component form separate cells, which are marked ``settled`` and never initiate a scan.
    """
    component_counts = (
        members.groupBy("signature", "component").count().groupBy("signature")
    )
    signature_stats = component_counts.agg(
        F.expr("max(struct(count, component)).component AS largest"),
        F.expr(
            f"ceil(sum(count) / {_SLICE_BLOCKS * _BLOCK_SHINGLES // _MIN_SHINGLES}) AS slices"
        ),
        F.expr("count(*) AS components"),
    )
    members = join_aggregated(
        members, signature_stats.filter("components > 1"), ["signature"]
    )
    members = settle(
        members.selectExpr(
            "signature", "b.*", "component", "slices", "component = largest AS settled"
        )
    )
    cell_keys = ["signature", "block", "settled"]
    bounds_expr = """struct(block, settled, min(size) AS size, max(partner_size) AS partner_size, any(scans) AS scans,
        min(component) AS first, max(component) AS last) AS b"""
    cells = members.groupBy(*cell_keys, "slices").agg(F.expr(bounds_expr))

    probe_side = cells.filter("NOT settled").selectExpr(
        "signature", "b AS a", "explode(sequence(0, slices - 1)) AS slice"
    )
    build_side = cells.selectExpr("signature", "b", "pmod(block, slices) AS slice")
    cell_pairs = repartition_by_keys(probe_side, "signature", "slice").join(
        build_side.hint("shuffle_hash"), ["signature", "slice"]
    )
    cell_pairs = cell_pairs.filter(
        f"(b.settled OR a.block <= b.block) AND {_CANDIDATE_PAIR_CONDITION}"
    )
    cell_pairs = cell_pairs.filter("least(a.first, b.first) < greatest(a.last, b.last)")
    cell_tiles = cell_pairs.selectExpr(
        "signature",
        _TILE_EXPR,
        "stack(2, a.block, false, b.block, b.settled) AS (block, settled)",
    )
    return members.join(cell_tiles, cell_keys).select("tile", "node", "block")


def _verify_candidates(
    tile_assignments: DataFrame, sets: DataFrame, percent: int, spanning: bool
) -> DataFrame:
    """Return the edges between the assigned sets of each tile's two blocks, or their spanning forest if ``spanning``."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        edges = find_tile_edges(tile, percent)
        return build_spanning_forest(edges) if spanning else edges

    tile_assignments, metrics = materialize_with_metrics(
        settle, tile_assignments.distinct(), rows=F.count("*")
    )
    tiles = repartition_by_keys(
        sets.join(broadcast_if_small(tile_assignments, metrics["rows"]), "node"), "tile"
    ).groupBy("tile")
    return tiles.applyInArrow(
        verify_tile,
        "node long, neighbour long" + ("" if spanning else ", jaccard double"),
    )


def _symmetrise_edges(links: DataFrame) -> tuple[DataFrame, int]:
    symmetric_edges = links.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
    symmetric_edges, metrics = materialize_with_metrics(
        settle, symmetric_edges, links=F.count("*")
    )
    return symmetric_edges, metrics["links"]


def _merge_components(components: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the components connected by ``links`` and return each ``node`` with its updated ``component``."""
    neighbour_components = components.selectExpr(
        "node AS neighbour", "component AS other"
    )
    cross_edges = (
        links.join(components, "node")
        .join(neighbour_components, "neighbour")
        .filter("component != other")
    )
    component_edges, edge_count = _symmetrise_edges(
        cross_edges.selectExpr("component AS node", "other AS neighbour")
    )
    if not edge_count:
        return components
    component_mapping = connected_components(
        component_edges.select("node").distinct(), component_edges
    )
    merged = components.join(
        component_mapping.selectExpr("node AS component", "component AS merged"),
        "component",
        "left",
    )
    return merged.selectExpr("node", "coalesce(merged, component) AS component")
