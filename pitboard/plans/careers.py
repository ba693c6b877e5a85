"""Driver career reports, built from race entries with no year or age filter.

Career windows are partitioned by driver and series. Duplicates and corrections are resolved
upstream, so each window partition has at most one row per race in the series.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from pitboard.functions.nesting import collect_sorted_map
from pitboard.functions.rules import is_podium, is_unclassified, is_win
from pitboard.operators.runs import run_number
from pitboard.operators.skew import with_group_aggregates
from pitboard.plans.championship import Championship
from pitboard.sources.workspace import pin

_CAREER_KEYS = ["driver_id", "series_id"]


def _career_window() -> WindowSpec:
    return Window.partitionBy(_CAREER_KEYS).orderBy("year", "round", "race_id")


def _number_entries(data: Championship) -> DataFrame:
    return data.entries().withColumn("entry", F.row_number().over(_career_window()))


def _first_and_last_race_aggs() -> list[Column]:
    return [
        F.expr("min_by(race_id, entry) AS first_race_id"),
        F.expr("max_by(race_id, entry) AS last_race_id"),
    ]


def finish_count_aggs() -> list[Column]:
    """Return aggregate expressions that count ``wins``, ``podiums`` and ``unclassified`` entries."""
    return [
        F.count_if(is_win()).alias("wins"),
        F.count_if(is_podium()).alias("podiums"),
        F.count_if(is_unclassified()).alias("unclassified"),
    ]


def driver_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each driver across all series: years active, teams, wins, podiums, poles, points and median position."""
    data = Championship.read(spark, data_dir)
    # Aggregation state stays small per driver: a set of years, and a count per position for the exact median.
    careers = (
        data.entries()
        .groupBy("driver_id")
        .agg(
            F.expr("min(year) AS first_year"),
            F.expr("max(year) AS last_year"),
            F.expr("bigint(size(collect_set(year))) AS seasons"),
            F.expr("count(DISTINCT constructor_id) AS teams"),
            F.expr("count(*) AS entries"),
            F.count_if(is_win()).alias("wins"),
            F.count_if(is_podium()).alias("podiums"),
            F.expr("count_if(grid = 1) AS poles"),
            F.count_if(is_unclassified()).alias("unclassified"),
            F.expr("sum(points) AS points"),
            F.expr("median(position) AS median_position"),
        )
    )
    return data.with_drivers(careers).select(
        "driver_id", "driver", *careers.columns[1:]
    )


def driver_team_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of a driver's consecutive entries for one team in a series, with the driver's next team."""
    entries = _number_entries(Championship.read(spark, data_dir))
    entries = entries.withColumn(
        "spell", run_number(F.col("constructor_id"), _career_window()).cast("int")
    )
    spells = entries.groupBy(*_CAREER_KEYS, "spell", "constructor_id").agg(
        *_first_and_last_race_aggs(),
        F.expr("count(*) AS entries"),
        F.expr("sum(points) AS points"),
    )
    next_constructor_id = F.lead("constructor_id").over(
        Window.partitionBy(_CAREER_KEYS).orderBy("spell")
    )
    return spells.withColumn("next_constructor_id", next_constructor_id)


def podium_streaks(
    spark: SparkSession, data_dir: str, min_length: int = 3
) -> DataFrame:
    """Return podium streaks of at least ``min_length`` entries per driver and series, flagging ongoing ones."""
    career_window = _career_window()
    entries = _number_entries(Championship.read(spark, data_dir)).withColumns(
        {
            "misses_so_far": F.count_if(~is_podium()).over(
                career_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "is_latest": F.lead("race_id").over(career_window).isNull(),
        }
    )
    streaks = (
        entries.filter(is_podium())
        .groupBy(*_CAREER_KEYS, "misses_so_far")
        .agg(
            *_first_and_last_race_aggs(),
            F.expr("count(*) AS podiums"),
            F.count_if(is_win()).alias("wins"),
            F.expr("bool_or(is_latest) AS ongoing"),
        )
    )
    return streaks.filter(F.col("podiums") >= min_length).drop("misses_so_far")


def driver_rolling_form(
    spark: SparkSession, data_dir: str, length: int = 5
) -> DataFrame:
    """Compute rolling averages over ``length`` entries, and entries since the last win, per driver and series."""
    rolling_window = _career_window().rowsBetween(1 - length, 0)
    cumulative_window = _career_window().rowsBetween(Window.unboundedPreceding, 0)
    last_win = F.max(F.when(is_win(), F.col("entry"))).over(cumulative_window)
    return _number_entries(Championship.read(spark, data_dir)).select(
        "driver_id",
        "race_id",
        "series_id",
        F.least("entry", F.lit(length)).alias("window_entries"),
        F.avg("points").over(rolling_window).alias("mean_points"),
        F.avg("position").over(rolling_window).alias("mean_position"),
        (F.col("entry") - last_win).cast("bigint").alias("entries_since_win"),
    )


def age_performance_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate results by driver age, including ages excluded from the charts."""
    data = Championship.read(spark, data_dir)
    # Age depends only on driver and year, so pre-aggregate equal scores before joining the drivers table.
    scores = (
        data.entries()
        .groupBy("driver_id", "year", "points")
        .agg(F.expr("count(*) AS starts"), *finish_count_aggs())
    )
    scores = data.with_drivers(scores).selectExpr(
        "struct(year - birth_year AS age) AS peers", *scores.columns
    )
    # Use two-pass variance: the sum-of-squares formula suffers catastrophic cancellation for large point values.
    mean_expr = "least(greatest(sum(points * starts) / sum(starts), min(points)), max(points)) AS mean"
    return (
        with_group_aggregates(pin(scores), ["peers"], F.expr(mean_expr))
        .groupBy("peers.age")
        .agg(
            F.expr("sum(starts) AS entries"),
            F.expr("count(DISTINCT driver_id) AS drivers"),
            F.expr("max(mean) AS mean_points"),
            F.expr(
                "sqrt(try_divide(sum(starts * pow(points - mean, 2)), sum(starts) - 1)) AS stddev_points"
            ),
            F.expr("sum(wins) / sum(starts) AS win_rate"),
            F.expr("sum(podiums) / sum(starts) AS podium_rate"),
            F.expr("sum(unclassified) / sum(starts) AS unclassified_rate"),
        )
    )


def debut_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly driver retention for each debut-year cohort, through the last year with results."""
    data = Championship.read(spark, data_dir)
    driver_years = (
        data.tables["race_results"]
        .join(data.races, "race_id")
        .select("driver_id", "year")
        .distinct()
    )
    debuts = driver_years.withColumn(
        "debut_year", F.min("year").over(Window.partitionBy("driver_id"))
    )
    cohorts = (
        debuts.groupBy("debut_year", "year")
        .count()
        .groupBy("debut_year")
        .agg(
            collect_sorted_map("year", "count").alias("active"),
            F.expr("max(year) AS last_active"),
        )
    )
    cohorts = pin(cohorts)
    cohort_years = cohorts.withColumn(
        "last_year", cohorts.agg(F.max("last_active")).scalar()
    ).selectExpr(
        "debut_year",
        "active",
        "posexplode(sequence(debut_year, last_year)) AS (years_since, year)",
    )
    return cohort_years.selectExpr(
        "debut_year",
        "years_since",
        "active[debut_year] AS cohort_size",
        "zeroifnull(active[year]) AS active_drivers",
        "active_drivers / cohort_size AS retention",
    )
