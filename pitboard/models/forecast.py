"""Mid-season forecast of final season points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboard.models.linear import LAST_TRAINING_YEAR, fit_ridge_regression
from pitboard.operators.scans import count_before, scan_groups
from pitboard.operators.skew import join_aggregated, with_group_aggregates
from pitboard.plans.championship import SEASON_KEYS, Championship
from pitboard.sources.workspace import pin

# Estimates of a driver's points per race from the first half of the season. ``par`` is the mean
# points per first-half entry, which captures the season's points scale; ``active`` flags whether
# the driver entered the last first-half race that has results.
_PACE_EXPRS = {
    "per_race": "early_points / early_races",
    "per_start": "active * early_points / starts",
    "per_finish": "active * early_points / greatest(finishes, 1)",
    "average": "par",
    "average_if_active": "active * par",
    "by_grid": "active * par * grid_merit",
    "by_position": "active * par * position_merit",
}


def season_points_forecast(
    spark: SparkSession, data_dir: str, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Forecast each driver's final race points from first-half results, for seasons after ``last_training_year``.

    Linear extrapolation of early points overweights luck. A regression on earlier seasons predicts the
    residual, accounting for regression to the mean and for grid position as a signal of true pace.
    """
    seasons = _build_half_season_stats(Championship.read(spark, data_dir))
    features = {
        name: F.expr(f"({pace}) * (races - early_races)")
        for name, pace in _PACE_EXPRS.items()
    }
    seasons = seasons.withColumns(features).withColumn(
        "carried", F.expr("early_points * races / early_races")
    )
    seasons = pin(seasons.withColumn("correction", F.expr("final_points - carried")))

    is_training = F.col("year") <= last_training_year
    forecast = F.col("carried") + fit_ridge_regression(
        seasons.filter(is_training), list(features), "correction"
    )
    return seasons.filter(~is_training).select(
        *SEASON_KEYS,
        "driver_id",
        "early_points",
        "final_points",
        forecast.alias("forecast"),
    )


def _build_half_season_stats(championship: Championship) -> DataFrame:
    """Aggregate first-half statistics and final points per season, for each driver with a first-half entry."""
    calendar = championship.races.select(*SEASON_KEYS, "round", "race_id")
    race_counts = calendar.groupBy(SEASON_KEYS).agg(
        F.expr("count(*) AS races"), F.expr("count(*) DIV 2 AS early_races")
    )
    calendar = scan_groups(
        calendar, SEASON_KEYS, ["round", "race_id"], earlier=count_before()
    )
    entries = championship.current_results("race_results").join(
        join_aggregated(calendar, race_counts, SEASON_KEYS), "race_id"
    )

    first_half_filter = "FILTER (WHERE earlier < early_races)"
    driver_stats = entries.groupBy(
        *SEASON_KEYS, "races", "early_races", "driver_id"
    ).agg(
        F.expr("sum(points) AS final_points"),
        F.expr(f"sum(points) {first_half_filter} AS early_points"),
        F.expr(f"count(*) {first_half_filter} AS starts"),
        F.expr(f"count(position) {first_half_filter} AS finishes"),
        F.expr(f"max(earlier) {first_half_filter} AS last_start"),
        F.expr(
            f"zeroifnull(avg(if(grid >= 1, 1 / sqrt(grid), NULL)) {first_half_filter}) AS grid_merit"
        ),
        F.expr(
            f"zeroifnull(avg(if(position >= 1, 1 / sqrt(position), NULL)) {first_half_filter}) AS position_merit"
        ),
    )
    season_aggs = F.expr("sum(early_points) / sum(starts) AS par"), F.expr(
        "max(last_start) AS last_race"
    )
    driver_stats = with_group_aggregates(
        pin(driver_stats.filter("starts > 0")), SEASON_KEYS, *season_aggs
    )
    return driver_stats.withColumn("active", F.expr("int(last_start = last_race)"))
