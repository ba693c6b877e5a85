"""Season and round calendars used for the chart axes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboard.config import DEFAULT_SCOPE, Scope
from pitboard.operators.ranking import top_k
from pitboard.plans.championship import POOLED, Championship


def get_calendar_rounds(data: Championship, by: Sequence[str] = POOLED) -> DataFrame:
    """Return the distinct rounds of each in-scope season, including rounds without results."""
    return data.calendar.select(*by, "year", "round").distinct()


def get_latest_seasons(data: Championship, by: Sequence[str] = POOLED) -> DataFrame:
    """Return the most recent in-scope seasons, which may not be consecutive; ``rank`` 1 is the latest."""
    return top_k(
        data.calendar.select(*by, "year").distinct(),
        by,
        [F.desc("year")],
        data.scope.recent_seasons,
    )


def get_animated_seasons(data: Championship, by: Sequence[str] = POOLED) -> DataFrame:
    """Return the keys of the seasons shown in the race-by-race leaderboards."""
    return get_latest_seasons(data, by).drop("rank")


def season_calendar(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each season's race count, rounds and ``is_recent`` flag for the chart axes."""
    seasons = (
        Championship.read(spark, data_dir, scope)
        .calendar.groupBy("year")
        .agg(
            F.expr("count(*) AS races"),
            F.expr("sort_array(collect_set(round)) AS rounds"),
        )
    )
    ranked_seasons = top_k(seasons, POOLED, [F.desc("year")], scope.span)
    return ranked_seasons.selectExpr(
        "year", "races", "rounds", f"rank <= {scope.recent_seasons} AS is_recent"
    )
