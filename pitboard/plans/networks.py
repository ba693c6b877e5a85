"""Teammate and transfer graphs. Two drivers are teammates if they entered the same race for the same team."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitboard.operators.combine import union_all
from pitboard.operators.graphs import GroupGraph, pagerank
from pitboard.operators.pairs import generate_group_pairs
from pitboard.operators.ranking import first_per_group
from pitboard.plans.championship import SEASON_KEYS, Championship
from pitboard.plans.seasons import get_season_leaders
from pitboard.sources.workspace import pin, stage

_LINEUP_KEYS = ["race_id", "constructor_id"]


def teammate_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare finishing positions and points for each pair of teammates, per year and team."""
    entries = Championship.read(spark, data_dir).entries()
    entries = stage(
        entries.select(*_LINEUP_KEYS, "year", "driver_id", "position", "points")
    )
    pairs = generate_group_pairs(entries, [*_LINEUP_KEYS, "year"], "driver_id")
    pair_keys = [
        F.expr("a.driver_id AS driver_id_a"),
        F.expr("b.driver_id AS driver_id_b"),
    ]
    return pairs.groupBy("year", "constructor_id", *pair_keys).agg(
        F.expr("count(*) AS races"),
        F.expr(
            "count_if(coalesce(a.position < b.position, a.position IS NOT NULL)) AS a_ahead"
        ),
        F.expr(
            "count_if(coalesce(b.position < a.position, b.position IS NOT NULL)) AS b_ahead"
        ),
        F.expr("sum(a.points) AS a_points"),
        F.expr("sum(b.points) AS b_points"),
    )


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the teammate graph, each labeled with its smallest driver id."""
    entries = stage(
        Championship.read(spark, data_dir).entries().select(*_LINEUP_KEYS, "driver_id")
    )
    graph = GroupGraph(entries, _LINEUP_KEYS, "driver_id")
    return (
        graph.components()
        .join(graph.degrees(), "node")
        .selectExpr(
            "node AS driver_id",
            "component AS component_id",
            "size AS component_size",
            "degree AS teammates",
        )
    )


def champion_teammate_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each driver's nearest champion in the teammate graph and the shortest-path distance in hops."""
    entries = stage(
        Championship.read(spark, data_dir)
        .entries()
        .select(*_LINEUP_KEYS, *SEASON_KEYS, "driver_id", "points")
    )
    totals = entries.groupBy(*SEASON_KEYS, "driver_id").agg(
        F.expr("sum(points) AS points")
    )
    nearest = GroupGraph(entries, _LINEUP_KEYS, "driver_id").nearest(
        get_season_leaders(totals, 1).select("driver_id")
    )
    return nearest.selectExpr("node AS driver_id", "hops", "source AS champion_id")


def constructor_transfer_pagerank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute team PageRank on the transfer graph, whose edges are changes in a driver's main team between years."""
    entry_counts = pin(
        Championship.read(spark, data_dir)
        .entries()
        .groupBy("driver_id", "year", "constructor_id")
        .count()
    )
    main_teams = first_per_group(
        entry_counts, ["driver_id", "year"], [F.desc("count"), "constructor_id"]
    )
    previous_team = F.lag("constructor_id").over(
        Window.partitionBy("driver_id").orderBy("year")
    )
    transitions = main_teams.select(
        previous_team.alias("source"), F.col("constructor_id").alias("target")
    )
    edges = pin(
        transitions.filter("source != target")
        .groupBy("source", "target")
        .agg(F.expr("count(*) AS weight"))
    )

    degree_contributions = union_all(
        [
            entry_counts.selectExpr(
                "constructor_id AS node", "0L AS moves_in", "0L AS moves_out"
            ),
            edges.selectExpr(
                "stack(2, target, weight, 0L, source, 0L, weight) AS (node, moves_in, moves_out)"
            ),
        ]
    )
    nodes = degree_contributions.groupBy("node").agg(
        F.expr("sum(moves_in) AS moves_in"), F.expr("sum(moves_out) AS moves_out")
    )
    return pagerank(pin(nodes), edges, iterations, damping).withColumnRenamed(
        "node", "constructor_id"
    )
