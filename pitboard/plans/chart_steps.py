"""Intermediate tables between the prepared data and the charts, for tracing how a chart value was derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboard.config import DEFAULT_SCOPE, Scope
from pitboard.functions.nesting import (
    select_struct_fields,
    collect_sorted_map,
    collect_sorted_structs,
)
from pitboard.functions.rules import round_chart_points
from pitboard.functions.sums import finalize_exact_sum
from pitboard.plans import calendars, constructors, countries, drivers
from pitboard.plans.championship import Championship


def season_rounds(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the distinct year and round pairs for the chart axes."""
    return calendars.get_calendar_rounds(Championship.read(spark, data_dir, scope))


def recent_seasons(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the animated seasons, oldest first."""
    return (
        calendars.get_latest_seasons(Championship.read(spark, data_dir, scope))
        .select("year")
        .orderBy("year")
    )


def driver_total_points(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each driver's total end-of-season points, used to select the top drivers."""
    return drivers.compute_driver_totals(
        Championship.read(spark, data_dir, scope)
    ).select("driver_id", "points")


def top_drivers(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the drivers in the points chart, with their rank and total points."""
    leaders = drivers.get_top_drivers(Championship.read(spark, data_dir, scope))
    return leaders.select("rank", "driver_id", "driver", "points")


def top_driver_standings(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return all standings for the drivers in the points chart, before end-of-season standings are selected."""
    data = Championship.read(spark, data_dir, scope)
    # Safe to broadcast: at most top_n drivers.
    top_driver_ids = F.broadcast(drivers.get_top_drivers(data).select("driver_id"))
    standings = data.driver_standings.join(top_driver_ids, "driver_id", "left_semi")
    return standings.select(
        "driver_standing_id", "race_id", "year", "driver_id", "points", "wins"
    )


def race_top_drivers(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the leading drivers after every in-scope race, including races that are not animated."""
    leaders = drivers.get_leaders_per_race(
        Championship.read(spark, data_dir, scope).driver_standings, scope.top_n
    )
    return leaders.select("race_id", "rank", "driver_id", "driver", "points", "wins")


def constructor_season_wins(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return win counts by team name and year, omitting years without a win."""
    return constructors.count_season_wins(Championship.read(spark, data_dir, scope))


def constructor_total_wins(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return total in-scope wins by team name, used to select the top teams."""
    wins = constructors.count_season_wins(Championship.read(spark, data_dir, scope))
    return constructors.aggregate_win_totals(wins).select("constructor", "wins")


def top_constructors(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the teams in the wins chart, with their rank and total wins."""
    wins = constructors.count_season_wins(Championship.read(spark, data_dir, scope))
    return constructors.get_top_teams(wins, scope.top_n).select(
        "rank", "constructor", "wins"
    )


def constructor_win_objects(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Serialize each winning team's win counts to a JSON object keyed by year, for the wins chart."""
    wins = constructors.count_season_wins(Championship.read(spark, data_dir, scope))
    return wins.groupBy("constructor").agg(
        F.to_json(collect_sorted_map("year", "wins")).alias("wins_by_year")
    )


def _get_country_metric(data: Championship, metric: str) -> DataFrame:
    return countries.compute_season_metrics(
        countries.build_country_driver_stats(data)
    ).select("year", "iso3", metric)


def country_points(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the map's points layer, including countries without points."""
    return _get_country_metric(Championship.read(spark, data_dir, scope), "points")


def country_wins(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the map's wins layer, excluding countries without a win."""
    return _get_country_metric(
        Championship.read(spark, data_dir, scope), "wins"
    ).filter("wins > 0")


def country_drivers(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the map's driver count layer, including drivers who never finished."""
    return _get_country_metric(Championship.read(spark, data_dir, scope), "drivers")


def country_podiums(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the map's podiums layer, excluding countries without a podium."""
    return _get_country_metric(
        Championship.read(spark, data_dir, scope), "podiums"
    ).filter("podiums > 0")


def country_points_rounding(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each country's exact points per season and the rounded value shown on the map."""
    return (
        countries.build_country_driver_stats(Championship.read(spark, data_dir, scope))
        .groupBy("year", "iso3")
        .agg(
            finalize_exact_sum("points").alias("exact_points"),
            round_chart_points(finalize_exact_sum("points")).alias("points"),
        )
    )


def country_scorers_in_order(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return all named drivers by country, in top-scorer order: points descending, then name."""
    driver_points = countries.sum_points_by_name(
        countries.build_country_driver_stats(Championship.read(spark, data_dir, scope))
    )
    return driver_points.orderBy("iso3", F.desc_nulls_last("points"), "driver")


def country_season_top_driver(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the top scorer for each country and season."""
    return countries.top_scorers(
        countries.build_country_driver_stats(Championship.read(spark, data_dir, scope)),
        ["year"],
    )


def first_team_standings(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the bump chart's deduplicated standings, keeping the earliest record per team and round."""
    return constructors.deduplicate_round_standings(
        Championship.read(spark, data_dir, scope)
    )


def seasons_ranked_by_position(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return whether each season's top teams are ranked by final position or, if all positions are null, by points."""
    return constructors.get_ranking_criteria(
        _get_top_team_cohort(Championship.read(spark, data_dir, scope))
    )


def _get_top_team_cohort(data: Championship) -> DataFrame:
    return constructors.get_season_top_teams(
        constructors.get_team_season_finals(data), data.scope.top_n
    )


def season_cohort(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the teams in each season's bump chart, with the final standings used to select them."""
    cohort = _get_top_team_cohort(Championship.read(spark, data_dir, scope))
    return cohort.select("year", "rank", "constructor_id", "position", "points")


def season_cohort_labels(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the legend labels for each season's bump chart. A team with a null name leaves a gap in the ranks."""
    data = Championship.read(spark, data_dir, scope)
    return data.with_teams(_get_top_team_cohort(data)).select(
        "year", "constructor_id", "constructor"
    )


def season_cohort_standings(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each bump chart team's forward-filled standing at each round, with its source round."""
    snapshots = constructors.get_top_team_snapshots(
        Championship.read(spark, data_dir, scope)
    )
    return snapshots.select(
        "year", "round", "constructor_id", "source_round", "position", "points"
    )


def season_cohort_ranks(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the bump chart's consecutive ranks, before teams with null names are filtered out."""
    ranked = constructors.rank_snapshots(
        constructors.get_top_team_snapshots(Championship.read(spark, data_dir, scope))
    )
    return ranked.select("year", "round", "rank", "constructor_id")


def bump_chart_records(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the bump chart records in the output document's schema, with ``year`` cast to a string key."""
    history = constructors.build_rank_history(Championship.read(spark, data_dir, scope))
    return history.selectExpr(
        "string(year) AS year", "constructor", "round", "rank", "points"
    )


def bump_chart_lists(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Collect each season's bump chart records into an array sorted by round and rank; empty if it has no standings."""
    sorted_structs = collect_sorted_structs("round", "rank", "constructor", "points")
    records = select_struct_fields(
        sorted_structs, "constructor", "round", "rank", "points"
    )
    data = Championship.read(spark, data_dir, scope)
    records_by_year = (
        constructors.build_rank_history(data)
        .groupBy("year")
        .agg(records.alias("records"))
    )
    seasons = (
        data.calendar.select("year").distinct().join(records_by_year, "year", "left")
    )
    return seasons.withColumn("records", F.coalesce("records", F.array()))
