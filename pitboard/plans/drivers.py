"""Driver charts: end-of-season points, the all-time ranking, leaderboards and podiums."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitboard.config import DEFAULT_SCOPE, Scope
from pitboard.functions.nesting import select_struct_fields, collect_sorted_structs
from pitboard.functions.rules import is_podium, is_win
from pitboard.functions.sums import exact_sum_to_double, exact_sum
from pitboard.operators.asof import as_of_join
from pitboard.operators.combine import get_earliest_version
from pitboard.operators.ranking import first_per_group, number_rows, top_k
from pitboard.plans.calendars import get_animated_seasons, get_calendar_rounds
from pitboard.plans.championship import PER_SERIES, POOLED, SEASON_KEYS, Championship


def get_season_finals(standings: DataFrame, by: Sequence[str] = POOLED) -> DataFrame:
    """Return each driver's final standing per year: highest race id, with ties broken by lowest standing id.

    Race ids are not always in calendar order; ``final_standing_conflicts`` lists the affected standings.
    """
    return first_per_group(
        standings, ["driver_id", "year", *by], [F.desc("race_id"), "driver_standing_id"]
    )


def final_standings(data: Championship, by: Sequence[str] = POOLED) -> DataFrame:
    """Return the final standings used by the charts, selecting them before the drivers join to keep it small."""
    return data.of_age(get_season_finals(data.in_scope("driver_standings"), by))


def compute_driver_totals(data: Championship, by: Sequence[str] = POOLED) -> DataFrame:
    """Sum each driver's end-of-season ``points`` and collect the per-season breakdown in ``seasons``."""
    return _aggregate_season_finals(final_standings(data, by), by)


def _aggregate_season_finals(season_finals: DataFrame, by: Sequence[str]) -> DataFrame:
    return season_finals.groupBy(*by, "driver_id", "driver").agg(
        exact_sum_to_double(exact_sum("points")).alias("points"),
        F.expr("int(count(*)) AS season_count"),
        collect_sorted_structs("year", "points", "wins").alias("seasons"),
    )


def get_top_drivers(data: Championship, by: Sequence[str] = POOLED) -> DataFrame:
    """Return the totals and ``rank`` of the top N drivers across all seasons in scope."""
    return get_top_drivers_from_finals(final_standings(data, by), data.scope.top_n, by)


def get_top_drivers_from_finals(
    season_finals: DataFrame, top_n: int, by: Sequence[str] = POOLED
) -> DataFrame:
    """Like ``get_top_drivers``, but from precomputed final standings."""
    return top_k(
        _aggregate_season_finals(season_finals, by),
        by,
        [F.desc("points"), "driver_id"],
        top_n,
    )


def get_leaders_per_race(standings: DataFrame, top_n: int) -> DataFrame:
    """Return the top N standings by points after each race with their ``rank``, breaking ties by lowest standing id."""
    return top_k(
        standings, ["race_id"], [F.desc("points"), "driver_standing_id"], top_n
    )


def drivers_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all drivers with missing-value markers set to null, plus full name, birth year and country code."""
    return Championship.read(spark, data_dir).drivers


def final_driver_standings(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each driver's points and wins from their last standing of each season, even if they left mid-season."""
    season_finals = final_standings(Championship.read(spark, data_dir, scope))
    return season_finals.select(
        "year", "driver_id", "driver", "race_id", "points", "wins"
    )


def top_driver_season_points(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the overall top drivers' end-of-season points by year for the line chart."""
    top_drivers = get_top_drivers(Championship.read(spark, data_dir, scope))
    return top_drivers.select("rank", "driver_id", "driver", F.inline("seasons")).drop(
        "wins"
    )


def driver_points_ranking(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Rank all drivers by the sum of their end-of-season points."""
    totals = compute_driver_totals(Championship.read(spark, data_dir, scope))
    totals = totals.selectExpr(
        "driver_id", "driver", "season_count AS seasons", "points"
    )
    return number_rows(totals, POOLED, [F.desc("points"), "driver_id"]).select(
        "rank", *totals.columns
    )


def race_leaderboards(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the leading drivers after each race of the most recent seasons for the animation.

    Standings are not deduplicated or forward-filled, so each duplicate row takes its own rank.
    """
    data = Championship.read(spark, data_dir, scope)
    standings = data.of_age(
        data.in_seasons("driver_standings", get_animated_seasons(data))
    )
    # Race names are long, so join them after the top-N filter to avoid shuffling them with every standing.
    leaders = get_leaders_per_race(standings, scope.top_n).drop("race")
    leaderboards = leaders.join(data.calendar.select("race_id", "race"), "race_id")
    return leaderboards.select(
        "year",
        "round",
        "race_id",
        "race",
        "rank",
        "driver_id",
        "driver",
        "points",
        "wins",
    )


def race_podium_lists(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each race's podium results as a sorted array, including duplicates; empty if there are none."""
    data = Championship.read(spark, data_dir, scope)
    podium_entries = collect_sorted_structs(
        "position", "result_id", "driver_id", "driver"
    )
    podiums = (
        data.of_age(data.in_scope("race_results").filter(is_podium()))
        .groupBy("race_id")
        .agg(
            F.count_if(is_win()).alias("winners"),
            select_struct_fields(
                podium_entries, "position", "driver_id", "driver"
            ).alias("podium"),
        )
    )
    return data.calendar.join(podiums, "race_id", "left").selectExpr(
        "race_id",
        "year",
        "round",
        "int(zeroifnull(winners)) AS winners",
        "coalesce(podium, array()) AS podium",
    )


def series_driver_rank_history(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return bump chart data: rank and rank change by round for the final top N drivers of each series and season."""
    data = Championship.read(spark, data_dir, scope)
    driver_season_keys = ["driver_id", *SEASON_KEYS]
    standings = data.in_scope("driver_standings").select(
        *driver_season_keys, "round", "driver_standing_id", "points"
    )
    histories = (
        get_earliest_version(
            standings, [*driver_season_keys, "round"], "driver_standing_id"
        )
        .groupBy(driver_season_keys)
        .agg(
            F.expr("max_by(points, round) AS final_points"),
            F.expr("collect_list(struct(round, points)) AS history"),
        )
    )
    top_drivers = top_k(
        data.of_age(histories),
        SEASON_KEYS,
        [F.desc("final_points"), "driver_id"],
        scope.top_n,
    )
    snapshots = top_drivers.select(*driver_season_keys, F.inline("history"))
    forward_filled = as_of_join(
        snapshots,
        get_calendar_rounds(data, PER_SERIES),
        SEASON_KEYS,
        "driver_id",
        "round",
    )

    round_window = Window.partitionBy(*SEASON_KEYS, "round").orderBy(
        F.desc("points"), "driver_id"
    )
    places_gained = F.lag("rank").over(
        Window.partitionBy(driver_season_keys).orderBy("round")
    ) - F.col("rank")
    ranked = forward_filled.withColumn("rank", F.row_number().over(round_window))
    return ranked.select(
        *SEASON_KEYS,
        "round",
        "driver_id",
        "rank",
        "points",
        places_gained.alias("places_gained")
    )
