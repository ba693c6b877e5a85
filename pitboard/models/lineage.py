"""Lineage inference for renamed teams, which appear in the source data under a new id."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitboard.functions.rules import is_win
from pitboard.operators.graphs import find_chain_roots
from pitboard.operators.ranking import first_per_group
from pitboard.plans.championship import SEASON_KEYS, Championship
from pitboard.sources.workspace import pin, stage


def constructor_lineage_inference(
    spark: SparkSession, data_dir: str, min_continuity: float = 0.35
) -> DataFrame:
    """Link each team to its likely predecessor and sum the wins of each resulting lineage.

    A team succeeds another if it debuts in a series in the season after the other's final season in
    any series, and retains its drivers. ``continuity`` scores the match as the geometric mean of the
    ``retained_drivers``' share of entries in the predecessor's last season and in the successor's
    first. It is 1 for an unchanged line-up, and about 0.5 if one of two drivers stays. Only mutual
    best matches are linked, so a lineage never forks.

    Returns one row per team with an entry. ``lineage_id`` and ``lineage`` are the id and name of
    the root team of its chain, and ``generation`` is its 1-based position in that chain.
    """
    championship = Championship.read(spark, data_dir)
    driver_stats = (
        championship.entries()
        .groupBy(*SEASON_KEYS, "constructor_id", "driver_id")
        .agg(F.expr("count(*) AS entries"), F.count_if(is_win()).alias("wins"))
    )
    driver_stats = pin(driver_stats)
    teams = driver_stats.groupBy("constructor_id").agg(
        F.expr("min(year) AS first_year"),
        F.expr("max(year) AS last_year"),
        F.expr("sum(wins) AS wins"),
    )
    teams = stage(teams)
    candidates = pin(
        _find_succession_candidates(driver_stats, teams).filter(
            F.col("continuity") >= min_continuity
        )
    )
    edges = stage(_filter_mutual_best_matches(candidates))

    chains = find_chain_roots(
        edges.selectExpr("constructor_id AS node", "predecessor_id AS parent")
    )
    members = teams.join(
        chains.withColumnRenamed("node", "constructor_id"), "constructor_id", "left"
    ).withColumns(
        {
            "lineage_id": F.coalesce("start", "constructor_id"),
            "generation": F.expr("zeroifnull(depth) + 1"),
        }
    )
    lineages = members.groupBy("lineage_id").agg(F.expr("sum(wins) AS lineage_wins"))
    lineage_names = championship.teams.selectExpr(
        "constructor_id AS lineage_id", "constructor AS lineage"
    )
    members = championship.with_teams(members.join(edges, "constructor_id", "left"))
    return (
        members.join(lineages, "lineage_id")
        .join(lineage_names, "lineage_id", "left")
        .select(
            "constructor_id",
            "constructor",
            "first_year",
            "last_year",
            "predecessor_id",
            "retained_drivers",
            "continuity",
            "lineage_id",
            "lineage",
            "generation",
            "wins",
            "lineage_wins",
        )
    )


def _find_succession_candidates(driver_stats: DataFrame, teams: DataFrame) -> DataFrame:
    """Find candidate predecessor-successor pairs by joining exiting and debuting teams on shared drivers."""
    team_season_keys = [*SEASON_KEYS, "constructor_id"]
    team_seasons = (
        driver_stats.groupBy(team_season_keys)
        .agg(F.expr("sum(entries) AS team_entries"))
        .join(teams, "constructor_id")
    )
    # Assign each driver to the team they drove for most, so each yields at most one pair per season.
    assignments = first_per_group(
        driver_stats, [*SEASON_KEYS, "driver_id"], [F.desc("entries"), "constructor_id"]
    )
    assignments = assignments.join(team_seasons, team_season_keys).withColumn(
        "share", F.expr("entries / team_entries")
    )
    # A series may skip a year, or a year's results may be missing.
    next_year = F.lead("year").over(Window.partitionBy("series_id").orderBy("year"))
    next_seasons = (
        driver_stats.select(SEASON_KEYS).distinct().withColumn("next_year", next_year)
    )

    predecessors = (
        assignments.filter("year = last_year")
        .join(next_seasons, SEASON_KEYS)
        .selectExpr(
            "series_id",
            "next_year AS year",
            "driver_id",
            "constructor_id AS predecessor_id",
            "share AS old_share",
        )
    )
    successors = assignments.filter("year = first_year").select(
        *SEASON_KEYS, "driver_id", "constructor_id", "share"
    )
    transfers = successors.join(predecessors, [*SEASON_KEYS, "driver_id"])
    return transfers.groupBy("series_id", "constructor_id", "predecessor_id").agg(
        F.expr("count(*) AS retained_drivers"),
        F.expr("round(sqrt(sum(share) * sum(old_share)), 6) AS continuity"),
    )


def _filter_mutual_best_matches(candidates: DataFrame) -> DataFrame:
    pair_keys = ["constructor_id", "predecessor_id"]
    order_by = [F.desc("continuity"), F.desc("retained_drivers"), *pair_keys]
    best_predecessors, best_successors = (
        first_per_group(candidates, [key], order_by) for key in pair_keys
    )
    return best_predecessors.join(best_successors, pair_keys, "left_semi").drop(
        "series_id"
    )
