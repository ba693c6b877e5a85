"""Approximate aggregations using mergeable, bounded-size sketches, which keep shuffles small at any scale."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboard.config import DEFAULT_SCOPE, Scope
from pitboard.functions.cells import duration_ms
from pitboard.plans.championship import Championship
from pitboard.plans.countries import join_eligible_drivers
from pitboard.sources.tables import store_table
from pitboard.sources.workspace import new_scratch_path

# Sketches with 2^14 slots estimate distinct counts with a standard error of about 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_PERCENTILES = (10, 50, 90, 95)
# Counters per year in the frequent-items sketch; the count error is below 0.1% of the year's rows.
_NUM_COUNTERS = 4096


def _join_results_to_races(championship: Championship) -> DataFrame:
    return championship.tables["race_results"].join(championship.races, "race_id")


def sketch_country_drivers(championship: Championship) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of driver ids for each country and year."""
    driver_seasons = join_eligible_drivers(
        championship,
        championship.in_scope("race_results").select("year", "driver_id").distinct(),
    )
    return driver_seasons.groupBy("iso3", "year").agg(
        F.hll_sketch_agg("driver_id", _SKETCH_BITS).alias("sketch")
    )


def estimate_distinct_drivers(
    sketches: DataFrame, year_ranges: set[tuple[int, int]]
) -> DataFrame:
    """Estimate distinct drivers per country for each inclusive year range by merging the yearly sketches."""
    ranges_sql = ", ".join(
        f"struct({first_year:d}, {last_year:d})"
        for first_year, last_year in sorted(year_ranges)
    )
    exploded = sketches.selectExpr(
        "*", f"inline(array({ranges_sql})) AS (year_from, year_to)"
    )
    return (
        exploded.filter("year BETWEEN year_from AND year_to")
        .groupBy("iso3", "year_from", "year_to")
        .agg(F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_drivers"))
    )


def approx_country_drivers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
    block: int = 5,
) -> DataFrame:
    """Store a sketch per country and year; estimate distinct drivers per year, per ``block`` years and overall."""
    sketches = sketch_country_drivers(Championship.read(spark, data_dir, scope))
    stored_sketches = store_table(
        sketches, output_dir or new_scratch_path(spark), "country_driver_sketches"
    )
    year_ranges = {
        (start_year, min(start_year + num_years - 1, scope.last_year))
        for num_years in (1, block, scope.span)
        for start_year in range(scope.first_year, scope.last_year + 1, num_years)
    }
    return estimate_distinct_drivers(stored_sketches, year_ranges)


def approx_season_driver_overlap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a theta sketch of drivers per year; estimate the union and intersection sizes for each pair of years."""
    sketches = (
        _join_results_to_races(Championship.read(spark, data_dir))
        .groupBy("year")
        .agg(F.theta_sketch_agg("driver_id", _SKETCH_BITS).alias("sketch"))
    )
    stored_sketches = store_table(
        sketches, output_dir or new_scratch_path(spark), "season_driver_sketches"
    )
    year_pairs = stored_sketches.withColumn(
        "years", stored_sketches.agg(F.collect_list("year")).scalar()
    ).selectExpr(
        "year AS year_a",
        "sketch AS a",
        "explode(filter(years, other -> other > year)) AS year_b",
    )
    return year_pairs.join(stored_sketches.toDF("year_b", "b"), "year_b").selectExpr(
        "year_a",
        "year_b",
        f"theta_sketch_estimate(theta_union(a, b, {_SKETCH_BITS})) AS approx_either",
        "least(theta_sketch_estimate(theta_intersection(a, b)), approx_either) AS approx_both",
    )


def approx_lap_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th, 90th and 95th percentiles of drivers' fastest lap times at each circuit."""
    laps = _join_results_to_races(Championship.read(spark, data_dir)).withColumn(
        "lap_ms", duration_ms("fastest_lap_time")
    )
    quantiles = F.percentile_approx(
        "lap_ms", [percentile / 100 for percentile in _PERCENTILES], _QUANTILE_ACCURACY
    )
    circuit_stats = laps.groupBy("circuit_id").agg(
        F.expr("count(lap_ms) AS lap_count"), quantiles.alias("quantiles")
    )
    percentile_exprs = (
        f"quantiles[{index}] AS p{percentile}_ms"
        for index, percentile in enumerate(_PERCENTILES)
    )
    return circuit_stats.filter("lap_count > 0").selectExpr(
        "circuit_id", "lap_count", *percentile_exprs
    )


def approx_frequent_constructors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's most frequent teams: all with at least 1% of its results, and none below 0.5%."""
    # The threshold is the midpoint of the two shares, and at most 200 teams can have 0.5% each.
    yearly_counts = (
        _join_results_to_races(Championship.read(spark, data_dir))
        .groupBy("year")
        .agg(
            F.expr("count(*) AS year_rows"),
            F.expr(f"approx_top_k(constructor_id, 200, {_NUM_COUNTERS}) AS counted"),
        )
    )
    frequent_sql = "filter(counted, team -> team.count >= 0.0075 * year_rows)"
    teams_sql = f"transform({frequent_sql}, team -> struct(team.item AS constructor_id, team.count AS approx_rows))"
    return yearly_counts.selectExpr(
        "year", "year_rows", f"sort_array({teams_sql}) AS teams"
    )
