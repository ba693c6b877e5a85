"""Season-level reports derived from race entries: title fights, rescored standings and competitive balance."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitboard.functions.rules import is_win
from pitboard.operators.asof import max_over_spans
from pitboard.operators.ranking import first_per_group, top_k, with_rank_counts
from pitboard.operators.scans import count_before, scan_groups, sum_before
from pitboard.operators.skew import join_aggregated
from pitboard.plans.championship import ENTRY_KEYS, SEASON_KEYS, Championship
from pitboard.sources.workspace import pin, stage

# Points for first to tenth place, used to rescore seasons.
MODERN_POINTS = (25, 18, 15, 12, 10, 8, 6, 4, 2, 1)


class _SeasonProgress(NamedTuple):
    """Running points totals per season. ``step`` is the number of races remaining, so the final race has step 0.

    ``races`` has one row per race with entries. ``totals`` has one row per entry: the driver's cumulative
    ``points`` and the step range (``start`` inclusive, ``stop`` exclusive) over which that total is valid.
    Ranges avoid a cross join of drivers and races, which would grow quadratically with season size.
    """

    races: DataFrame
    totals: DataFrame

    def top_finishers(self, places: int) -> DataFrame:
        return get_season_leaders(self.totals.filter("start = 0"), places)


def _compute_season_progress(championship: Championship) -> _SeasonProgress:
    entries = stage(
        championship.current_results("race_results").select(*ENTRY_KEYS, "points")
    )
    completed_races = (
        entries.groupBy("race_id")
        .agg(F.expr("max(points) AS top_points"))
        .join(championship.races, "race_id")
    )
    completed_races = pin(
        completed_races.select(*SEASON_KEYS, "round", "race_id", "top_points")
    )
    latest_first = [F.desc("round"), F.desc("race_id")]
    races = scan_groups(
        completed_races,
        SEASON_KEYS,
        latest_first,
        step=count_before(),
        points_left=sum_before("top_points"),
    )
    races = stage(
        join_aggregated(
            races,
            completed_races.groupBy(SEASON_KEYS).agg(F.expr("count(*) AS steps")),
            SEASON_KEYS,
        )
    )

    driver_window = Window.partitionBy("driver_id", *SEASON_KEYS).orderBy(
        F.desc("step")
    )
    totals = entries.join(races, "race_id").select(
        *SEASON_KEYS,
        "driver_id",
        F.sum("points")
        .over(driver_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("points"),
        (F.lead("step", default=-1).over(driver_window) + 1).alias("start"),
        F.expr("step + 1 AS stop"),
        F.when(
            F.row_number().over(driver_window) == 1, F.expr("steps - step - 1")
        ).alias("races_before_debut"),
    )
    return _SeasonProgress(races, stage(totals))


def get_season_leaders(totals: DataFrame, places: int) -> DataFrame:
    """Return the top ``places`` drivers by ``points`` in each season, breaking ties by lowest driver id."""
    return top_k(totals, SEASON_KEYS, [F.desc("points"), "driver_id"], places)


def season_title_fights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's champion, runner-up, points margin and number of lead changes."""
    progress = _compute_season_progress(Championship.read(spark, data_dir))
    title_results = (
        progress.top_finishers(2)
        .groupBy(SEASON_KEYS)
        .agg(
            F.expr("min_by(driver_id, rank) AS champion_id"),
            F.expr("max(points) AS champion_points"),
            F.expr("max(if(rank = 2, driver_id, NULL)) AS runner_up_id"),
            F.expr("max(points) - max(if(rank = 2, points, NULL)) AS margin"),
        )
    )
    # Bitwise NOT reverses the id's sort order, so the max struct has the most points, then the lowest id.
    candidates = progress.totals.withColumn(
        "claim", F.expr("struct(points, ~driver_id AS inverted_id)")
    )
    leaders = max_over_spans(
        candidates,
        progress.races.select(*SEASON_KEYS, "step", "steps"),
        SEASON_KEYS,
        ["claim"],
    )
    # Pair the leaders of consecutive races by exploding and grouping, which avoids sorting the season.
    exploded_leaders = leaders.selectExpr(
        *SEASON_KEYS,
        "~claim.inverted_id AS leader_id",
        "step",
        "explode(array(0, 1)) AS earlier",
    )
    transitions = exploded_leaders.groupBy(*SEASON_KEYS, F.expr("step - earlier")).agg(
        F.expr("max(if(earlier = 0, leader_id, NULL)) AS leader_id"),
        F.expr("min(leader_id) < max(leader_id) AS changed"),
    )
    leader_stats = transitions.groupBy(*SEASON_KEYS, "leader_id").agg(
        F.expr("count(leader_id) AS races"), F.expr("count_if(changed) AS losses")
    )
    summary = (
        leader_stats.join(title_results, SEASON_KEYS)
        .groupBy(*title_results.columns)
        .agg(
            F.expr("sum(races) AS races"),
            F.expr("sum(losses) AS lead_changes"),
            F.expr("sum(if(leader_id = champion_id, races, 0)) AS races_led"),
        )
    )
    return summary.select(
        *SEASON_KEYS,
        "races",
        "champion_id",
        "champion_points",
        "runner_up_id",
        "margin",
        "lead_changes",
        "races_led",
    )


def title_clinch_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first race after which each champion's lead exceeded the sum of the remaining races' top scores.

    The race columns are null if the title was never clinched, e.g. when the season ends tied on points.
    """
    progress = _compute_season_progress(Championship.read(spark, data_dir))
    champions = progress.top_finishers(1).selectExpr(
        *SEASON_KEYS, "driver_id AS champion_id"
    )
    # A driver has 0 points from the start of the season until their first entry.
    spans = join_aggregated(progress.totals, champions, SEASON_KEYS).selectExpr(
        *SEASON_KEYS,
        "driver_id = champion_id AS is_champion",
        "stack(2, start, stop, points, stop, stop + races_before_debut, 0D) AS (start, stop, points)",
    )
    spans = spans.selectExpr(
        "*",
        "if(is_champion, points, NULL) AS own",
        "if(is_champion, NULL, points) AS rival",
    )
    lead_by_race = max_over_spans(
        spans, progress.races, SEASON_KEYS, ["own", "rival"]
    ).selectExpr(
        *SEASON_KEYS,
        "race_id",
        "round",
        "step AS races_left",
        "own - zeroifnull(rival) AS lead",
        "points_left",
    )
    clinching_races = first_per_group(
        lead_by_race.filter("lead > points_left"), SEASON_KEYS, [F.desc("races_left")]
    )
    return champions.join(clinching_races, SEASON_KEYS, "left")


def rescored_season_tables(
    spark: SparkSession, data_dir: str, scale: Sequence[int] = MODERN_POINTS
) -> DataFrame:
    """Return each season's standings under its original points and a common scale, to make eras comparable.

    Under the common scale, ties are broken by most first places, then most second places, and so on.
    """
    place_columns = [f"place_{place}" for place in range(1, len(scale) + 1)]
    finish_counts = (
        F.expr(f"count_if(position = {place}) AS {name}")
        for place, name in enumerate(place_columns, start=1)
    )
    entries = Championship.read(spark, data_dir).entries()
    standings = entries.groupBy(*SEASON_KEYS, "driver_id").agg(
        F.expr("sum(points) AS points"), *finish_counts
    )
    new_points_sql = " + ".join(
        f"{points:d} * {name}"
        for points, name in zip(scale, place_columns, strict=True)
    )
    standings = pin(standings.withColumn("new_points", F.expr(new_points_sql)))
    return with_rank_counts(
        standings, SEASON_KEYS, old=["points"], new=["new_points", *place_columns]
    ).selectExpr(
        *SEASON_KEYS,
        "driver_id",
        "points",
        "new_points",
        "int(old.ahead + 1) AS rank",
        "int(new.ahead + 1) AS new_rank",
    )


def season_competitive_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure points concentration per season: the top team's share and the Gini index of team points."""
    teams = (
        Championship.read(spark, data_dir)
        .entries()
        .groupBy(*SEASON_KEYS, "constructor_id")
        .agg(
            F.expr("greatest(sum(points), 0) AS total"),
            F.bool_or(is_win()).alias("won"),
        )
    )
    # In the sum of pairwise differences, a total is added once per team behind it and subtracted once per team ahead.
    gini_weight_sql = "group_size - standing.level - 2 * standing.ahead"
    return (
        with_rank_counts(pin(teams), SEASON_KEYS, standing=["total"])
        .groupBy(SEASON_KEYS)
        .agg(
            F.expr("count(*) AS teams"),
            F.expr("count_if(won) AS winning_teams"),
            F.expr("try_divide(max(total), sum(total)) AS top_share"),
            F.expr(
                f"try_divide(sum(total * ({gini_weight_sql})), count(*) * sum(total)) AS gini"
            ),
        )
    )
