"""Choropleth data: results aggregated by driver country. Drivers without a country code are excluded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitboard.config import DEFAULT_SCOPE, Scope
from pitboard.functions.countries import country_code
from pitboard.functions.nesting import collect_sorted_map
from pitboard.functions.rules import round_chart_points, is_podium, is_win
from pitboard.functions.sums import exact_sum, finalize_exact_sum, merged_sum
from pitboard.operators.combine import union_all
from pitboard.operators.ranking import first_per_group, number_rows
from pitboard.plans.championship import POOLED, Championship
from pitboard.sources.workspace import pin, stage

METRICS = ("points", "wins", "drivers", "podiums")


def aggregate_driver_seasons(
    results: DataFrame, by: Sequence[str] = POOLED
) -> DataFrame:
    """Aggregate results by year and driver to reduce the input to the join with the drivers table.

    ``points`` is an exact sum, so downstream aggregations do not depend on row order.
    """
    return results.groupBy(*by, "year", "driver_id").agg(
        F.expr("count(*) AS result_rows"),
        exact_sum("points").alias("points"),
        F.count_if(is_win()).alias("wins"),
        F.count_if(is_podium()).alias("podiums"),
    )


def join_eligible_drivers(data: Championship, df: DataFrame) -> DataFrame:
    """Join driver attributes, keeping only drivers who meet the minimum age and have a country code."""
    return data.of_age(df).filter("iso3 IS NOT NULL")


def build_country_driver_stats(
    data: Championship, by: Sequence[str] = POOLED
) -> DataFrame:
    """Build the per-season driver stats that feed the choropleth."""
    return join_eligible_drivers(
        data, aggregate_driver_seasons(data.in_scope("race_results"), by)
    )


def _metric_aggs(driver_count: Column) -> list[Column]:
    return [
        round_chart_points(finalize_exact_sum("points")).alias("points"),
        F.expr("sum(wins) AS wins"),
        driver_count.alias("drivers"),
        F.expr("sum(podiums) AS podiums"),
    ]


def compute_season_metrics(
    driver_stats: DataFrame, by: Sequence[str] = POOLED, split_by_team: bool = False
) -> DataFrame:
    """Compute metrics per year and country. Expects one row per driver and year unless ``split_by_team`` is set."""
    driver_count = F.count_distinct("driver_id") if split_by_team else F.count("*")
    return driver_stats.groupBy(*by, "year", "iso3").agg(*_metric_aggs(driver_count))


def compute_total_metrics(
    driver_stats: DataFrame, by: Sequence[str] = POOLED
) -> DataFrame:
    """Compute metrics per country across all years."""
    return driver_stats.groupBy(*by, "iso3").agg(
        *_metric_aggs(F.count_distinct("driver_id"))
    )


def build_season_summaries(driver_stats: DataFrame) -> DataFrame:
    """Build partial aggregates that merge losslessly: exact sums and a ``driver_ids`` bitmap.

    Each row covers one year, country and ``id_range`` bucket of 32,768 ids, so a country can span multiple tasks.
    Counts are exact for any ids, but each bitmap takes 4 KB, so sequential ids keep the summaries small.
    """
    driver_bitmap = F.bitmap_construct_agg(F.bitmap_bit_position("driver_id"))
    return driver_stats.groupBy(
        "year", "iso3", F.bitmap_bucket_number("driver_id").alias("id_range")
    ).agg(*_summary_aggs(driver_bitmap))


def merge_summaries(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge summaries into one row per key and id bucket, counting each driver once."""
    return summaries.groupBy(*keys, "id_range").agg(
        *_summary_aggs(F.bitmap_or_agg("driver_ids"))
    )


def _summary_aggs(driver_bitmap: Column) -> list[Column]:
    counts = (F.sum(name).alias(name) for name in ("wins", "podiums"))
    return [
        merged_sum("points").alias("points"),
        *counts,
        driver_bitmap.alias("driver_ids"),
    ]


def compute_summary_metrics(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute metrics per key. ``summaries`` must have one row per key and id bucket."""
    return summaries.groupBy(*keys).agg(
        *_metric_aggs(F.sum(F.bitmap_count("driver_ids")))
    )


def rollup_metrics(summaries: DataFrame) -> DataFrame:
    """Roll up stored ``build_season_summaries`` output into season metrics and overall totals (null year)."""
    seasons = compute_summary_metrics(summaries, ["iso3", "year"]).withColumn(
        "grain", F.lit("season")
    )
    totals = compute_summary_metrics(
        merge_summaries(summaries, ["iso3"]), ["iso3"]
    ).withColumn("grain", F.lit("total"))
    return union_all([seasons, totals]).select("iso3", "grain", "year", *METRICS)


def sum_points_by_name(
    driver_stats: DataFrame, by: Sequence[str] = POOLED
) -> DataFrame:
    """Sum unrounded points by country and driver name, merging drivers who share a name and dropping null names."""
    named_drivers = driver_stats.filter("driver IS NOT NULL")
    return named_drivers.groupBy(*by, "iso3", "driver").agg(
        finalize_exact_sum("points").alias("points")
    )


def top_scorers(driver_stats: DataFrame, by: Sequence[str] = POOLED) -> DataFrame:
    """Return the driver name with the most points in each country, breaking ties by name ascending."""
    return first_per_group(
        sum_points_by_name(driver_stats, by),
        [*by, "iso3"],
        [F.desc("points"), "driver"],
    )


def country_season_stats(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return points, wins, driver counts and podiums per country and season."""
    return compute_season_metrics(
        build_country_driver_stats(Championship.read(spark, data_dir, scope))
    )


def country_total_stats(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return points, wins, driver counts and podiums per country across all seasons in scope."""
    return compute_total_metrics(
        build_country_driver_stats(Championship.read(spark, data_dir, scope))
    )


def country_top_driver(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each country's top scorer across all seasons in scope, even if they scored no points."""
    return top_scorers(
        build_country_driver_stats(Championship.read(spark, data_dir, scope))
    )


def country_rollup(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return per-season and overall country metrics in one table for the choropleth's season selector."""
    return rollup_metrics(
        stage(
            build_season_summaries(
                build_country_driver_stats(Championship.read(spark, data_dir, scope))
            )
        )
    )


def country_driver_points(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each named driver's points, rank and share within their country for the choropleth drill-down."""
    driver_points = pin(
        sum_points_by_name(
            build_country_driver_stats(Championship.read(spark, data_dir, scope))
        )
    )
    # Safe to broadcast: at most one row per country code.
    totals = F.broadcast(
        driver_points.groupBy("iso3").agg(F.expr("sum(points) AS total"))
    )
    ranked = number_rows(driver_points, ["iso3"], [F.desc("points"), "driver"]).join(
        totals, "iso3"
    )
    return ranked.selectExpr(
        "iso3", "driver", "points", "rank", "try_divide(points, total) AS share"
    )


def country_points_with_sprints(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return points per country and season including sprint races, which the standard choropleth excludes."""
    data = Championship.read(spark, data_dir, scope)
    results = union_all(
        data.typed(table).select(
            "race_id",
            "driver_id",
            "position",
            "points",
            F.lit(is_sprint).alias("sprint"),
        )
        for table, is_sprint in (("race_results", False), ("sprint_results", True))
    )
    driver_stats = (
        results.join(data.calendar, "race_id")
        .groupBy("year", "driver_id")
        .agg(
            exact_sum("if(sprint, 0, points)").alias("race_points"),
            exact_sum("if(sprint, points, 0)").alias("sprint_points"),
            exact_sum("points").alias("points"),
            F.count_if(F.col("sprint") & is_win()).alias("sprint_wins"),
        )
    )
    return (
        join_eligible_drivers(data, driver_stats)
        .groupBy("year", "iso3")
        .agg(
            finalize_exact_sum("race_points").alias("race_points"),
            finalize_exact_sum("sprint_points").alias("sprint_points"),
            round_chart_points(finalize_exact_sum("points")).alias("total_points"),
            F.expr("sum(sprint_wins) AS sprint_wins"),
            F.expr("count(*) AS drivers"),
        )
    )


def country_year_on_year(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return points, rank, year-on-year change and running total per country and season, zero-filling gaps."""
    data = Championship.read(spark, data_dir, scope)
    season_points = (
        build_country_driver_stats(data)
        .groupBy("iso3", "year")
        .agg(finalize_exact_sum("points").alias("points"))
    )
    years = data.calendar.agg(F.collect_set("year")).scalar()
    # From here on there is at most one row per country code and year in scope.
    gap_filled = (
        season_points.groupBy("iso3")
        .agg(collect_sorted_map("year", "points").alias("by_year"))
        .withColumn("years", years)
        .selectExpr("iso3", "by_year", "explode(years) AS year")
        .selectExpr("iso3", "year", "zeroifnull(by_year[year]) AS points")
    )
    country_window = Window.partitionBy("iso3").orderBy("year")
    trend = gap_filled.withColumns(
        {
            "points_change": F.col("points") - F.lag("points").over(country_window),
            "running_points": F.sum("points").over(country_window),
        }
    )
    rank = F.rank().over(Window.partitionBy("year").orderBy(F.desc("points")))
    return trend.select(
        "iso3", "year", "points", rank.alias("rank"), "points_change", "running_points"
    )


def driver_team_country_flows(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Aggregate results by driver country and team country for the flow chart."""
    data = Championship.read(spark, data_dir, scope)
    teams = data.teams.select(
        "constructor_id", country_code("constructor_nat").alias("team_iso3")
    ).dropna()
    driver_team_stats = build_country_driver_stats(data, ["constructor_id"]).join(
        teams, "constructor_id"
    )
    flows = driver_team_stats.groupBy(
        F.col("iso3").alias("driver_iso3"), "team_iso3"
    ).agg(
        F.expr("sum(result_rows) AS result_rows"),
        F.expr("count(DISTINCT driver_id) AS drivers"),
        F.expr("count(DISTINCT constructor_id) AS teams"),
        finalize_exact_sum("points").alias("points"),
    )
    return flows.withColumn(
        "share",
        F.expr("result_rows / sum(result_rows) OVER (PARTITION BY driver_iso3)"),
    )
