"""Team charts: wins per season, end-of-season standings and round-by-round rank histories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitboard.config import DEFAULT_SCOPE, Scope
from pitboard.functions.nesting import collect_sorted_structs
from pitboard.functions.rules import is_retirement, is_win
from pitboard.operators.asof import as_of_join
from pitboard.operators.combine import get_earliest_version
from pitboard.operators.ranking import top_k
from pitboard.operators.skew import broadcast_if_small
from pitboard.plans.calendars import get_calendar_rounds
from pitboard.plans.championship import PER_SERIES, POOLED, Championship
from pitboard.sources.workspace import materialize_with_metrics, pin


def count_season_wins(data: Championship, by: Sequence[str] = POOLED) -> DataFrame:
    """Count wins by year and team name, merging same-named teams. Underage wins are dropped, not reassigned."""
    winners = data.results.filter(is_win()).filter("constructor IS NOT NULL")
    return winners.groupBy(*by, "constructor", "year").agg(F.expr("count(*) AS wins"))


def aggregate_win_totals(wins: DataFrame, by: Sequence[str] = POOLED) -> DataFrame:
    """Aggregate ``count_season_wins`` output into ``wins``, ``best_year`` and ``wins_by_year`` per team name."""
    return wins.groupBy(*by, "constructor").agg(
        F.expr("sum(wins) AS wins"),
        F.expr("min_by(year, struct(-wins, year)) AS best_year"),
        collect_sorted_structs("year", "wins").alias("wins_by_year"),
    )


def get_top_teams(wins: DataFrame, top_n: int, by: Sequence[str] = POOLED) -> DataFrame:
    """Return the win totals and ``rank`` of the ``top_n`` teams with the most wins."""
    return top_k(
        aggregate_win_totals(wins, by), by, [F.desc("wins"), "constructor"], top_n
    )


def deduplicate_round_standings(
    data: Championship, by: Sequence[str] = POOLED
) -> DataFrame:
    """Keep the earliest standing per team and round. Multiple races may share a round."""
    keys = [*by, "year", "constructor_id", "round"]
    standings = data.in_scope("constructor_standings").select(
        *keys, "constructor_standing_id", "position", "points"
    )
    return get_earliest_version(standings, keys, "constructor_standing_id")


def get_team_season_finals(
    data: Championship, by: Sequence[str] = POOLED, with_history: bool = False
) -> DataFrame:
    """Return each team's standing at its own last round of each season, optionally with a per-round ``history``."""
    aggs = [
        F.max_by(name, "round").alias(name)
        for name in ("round", "constructor_standing_id", "position", "points")
    ]
    if with_history:
        aggs.append(F.expr("collect_list(struct(round, position, points)) AS history"))
    return (
        deduplicate_round_standings(data, by)
        .groupBy("constructor_id", *by, "year")
        .agg(*aggs)
    )


def get_season_top_teams(
    final_standings: DataFrame, top_n: int, by: Sequence[str] = POOLED
) -> DataFrame:
    """Return each season's top teams from ``get_team_season_finals`` output, with their ``rank``.

    Teams are ranked by final position (``by_position`` is true), falling back to points if a season
    has no positions. Ties go to the lowest ``constructor_standing_id``.
    """
    season_keys = [*by, "year"]
    # Limit both rankings to top_n first, so the window that chooses between them sees only a few rows per season.
    candidates = final_standings.selectExpr(
        "*", "stack(2, true, position, false, -points) AS (by_position, merit)"
    )
    candidates = candidates.filter("by_position OR position IS NULL")
    rankings = top_k(
        candidates,
        [*season_keys, "by_position"],
        [F.asc_nulls_last("merit"), "constructor_standing_id"],
        top_n,
    )
    has_positions = F.count("position").over(Window.partitionBy(season_keys)) > 0
    return (
        rankings.withColumn("chosen", F.col("by_position") == has_positions)
        .filter("chosen")
        .drop("merit", "chosen")
    )


def get_ranking_criteria(cohort: DataFrame) -> DataFrame:
    """Return each year's ``by_position`` flag from the pooled top teams."""
    return cohort.filter("rank = 1").select("year", "by_position")


def get_top_team_snapshots(data: Championship, by: Sequence[str] = POOLED) -> DataFrame:
    """Return the latest standing of each season's top teams as of every round in that season."""
    season_keys = [*by, "year"]
    cohort = get_season_top_teams(
        get_team_season_finals(data, by, with_history=True), data.scope.top_n, by
    )
    snapshots = cohort.select(*season_keys, "constructor_id", F.inline("history"))
    return as_of_join(
        snapshots, get_calendar_rounds(data, by), season_keys, "constructor_id", "round"
    )


def rank_snapshots(snapshots: DataFrame, by: Sequence[str] = POOLED) -> DataFrame:
    """Rank the top teams within each round by position, then points, then the most recent source round."""
    sort_cols = [
        F.asc_nulls_last("position"),
        F.desc("points"),
        F.desc("source_round"),
        "constructor_id",
    ]
    return snapshots.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy(*by, "year", "round").orderBy(*sort_cols)
        ),
    )


def build_rank_history(data: Championship, by: Sequence[str] = POOLED) -> DataFrame:
    """Build the bump chart rows. Teams with null names are dropped after ranking, leaving gaps in the ranks."""
    ranked = data.with_teams(
        rank_snapshots(get_top_team_snapshots(data, by), by)
    ).filter("constructor IS NOT NULL")
    return ranked.select(
        *by, "year", "round", "rank", "constructor_id", "constructor", "points"
    )


def top_constructor_season_wins(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return bar chart data: wins per season for the teams with the most in-scope wins."""
    top_teams = get_top_teams(
        count_season_wins(Championship.read(spark, data_dir, scope)), scope.top_n
    )
    return top_teams.select("rank", "constructor", F.inline("wins_by_year"))


def constructor_win_totals(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each winning team's total wins, best year and wins by season."""
    return aggregate_win_totals(
        count_season_wins(Championship.read(spark, data_dir, scope))
    )


def final_constructor_standings(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each team's end-of-season standing, flagging the teams included in that season's bump chart."""
    final_standings = pin(
        get_team_season_finals(Championship.read(spark, data_dir, scope))
    )
    keys = ["year", "constructor_id"]
    # Safe to broadcast: at most top_n teams per in-scope year.
    cohort = F.broadcast(pin(get_season_top_teams(final_standings, scope.top_n)))
    return (
        final_standings.join(get_ranking_criteria(cohort), "year")
        .join(cohort.select(*keys, "rank"), keys, "left")
        .selectExpr(
            *keys,
            "round",
            "position",
            "points",
            "by_position",
            "rank IS NOT NULL AS in_top_ten"
        )
    )


def constructor_standings_as_of(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Forward-fill each team's standings across the rounds of its seasons."""
    data = Championship.read(spark, data_dir, scope)
    # Prefer a broadcast: the pooled calendar has a few hundred rounds, and a shuffle join would run one task per year.
    rounds, metrics = materialize_with_metrics(
        pin, get_calendar_rounds(data), rounds=F.count("*")
    )
    filled = as_of_join(
        deduplicate_round_standings(data),
        broadcast_if_small(rounds, metrics["rounds"]),
        ["year"],
        "constructor_id",
        "round",
    )
    return filled.select(
        "year", "round", "constructor_id", "source_round", "position", "points"
    )


def constructor_rank_history(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return bump chart data: per-round ranks of each year's final top teams, using forward-filled standings."""
    return build_rank_history(Championship.read(spark, data_dir, scope))


def series_constructor_rank_history(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return team bump chart data computed separately for each series."""
    return build_rank_history(Championship.read(spark, data_dir, scope), PER_SERIES)


def constructor_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retirement rate, total laps and most common retirement cause per team and year."""
    data = Championship.read(spark, data_dir)
    entries = data.entries(
        cause=F.when(is_retirement(), F.col("status_id")), laps=F.zeroifnull("laps")
    )
    group_keys = ["year", "constructor_id"]
    cause_counts = entries.groupBy(*group_keys, "cause").agg(
        F.expr("count(*) AS cars"), F.expr("sum(laps) AS laps")
    )
    team_stats = cause_counts.groupBy(group_keys).agg(
        F.expr("sum(cars) AS entries"),
        F.expr("sum(if(cause IS NULL, 0, cars)) AS retirements"),
        F.expr("sum(laps) AS laps"),
        F.expr("min_by(cause, struct(cause IS NULL, -cars, cause)) AS top_status_id"),
    )
    statuses = data.tables["finish_statuses"].selectExpr(
        "status_id AS top_status_id", "status AS top_status"
    )
    rate_expr = "retirements / entries AS retirement_rate"
    return team_stats.join(statuses, "top_status_id", "left").selectExpr(
        *group_keys,
        "entries",
        "retirements",
        rate_expr,
        "laps",
        "top_status_id",
        "top_status"
    )
