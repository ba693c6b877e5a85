"""Intermediate output of each data preparation step, for tracing where a row was modified or dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboard.config import DEFAULT_SCOPE, Scope
from pitboard.functions.cells import number, nullify_missing_markers
from pitboard.functions.rules import meets_min_age, is_podium, is_win
from pitboard.operators.combine import union_all
from pitboard.plans.championship import ENTRY_KEYS, Championship
from pitboard.plans.countries import join_eligible_drivers
from pitboard.sources.schemas import DASHBOARD_FACTS, NUMERIC_TEXT_COLUMNS, id_column
from pitboard.sources.tables import read_table

_RESULT_COLUMNS = ["result_id", *ENTRY_KEYS, "year", "position", "points"]


def _select_with_source_id(df: DataFrame, table: str, *columns: str) -> DataFrame:
    return df.selectExpr(
        f"'{table}' AS table_name", f"{id_column(table)} AS row_id", *columns
    )


def results_without_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw results with missing-value markers replaced by null."""
    return nullify_missing_markers(read_table(spark, data_dir, "race_results"))


def parsed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed value of every points, position and wins cell in the results and standings."""
    cells = union_all(
        _select_with_source_id(
            read_table(spark, data_dir, table), table, *NUMERIC_TEXT_COLUMNS[table]
        ).unpivot(["table_name", "row_id"], None, "column_name", "cell")
        for table in DASHBOARD_FACTS
    )
    return cells.withColumn("value", number("cell"))


def driver_standing_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver standing's parsed points and wins; unparseable values default to 0."""
    return (
        Championship.read(spark, data_dir)
        .typed("driver_standings")
        .select("driver_standing_id", "points", "wins")
    )


def driver_birth_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's birth year as used by the age filter; null if the date of birth is missing or invalid."""
    return Championship.read(spark, data_dir).drivers.select("driver_id", "birth_year")


def driver_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's display name; null if the first or last name is missing."""
    return Championship.read(spark, data_dir).drivers.select("driver_id", "driver")


def driver_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's nationality and country code; the code is null for unmapped nationalities."""
    return Championship.read(spark, data_dir).drivers.select(
        "driver_id", "nationality", "iso3"
    )


def team_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team names and nationalities that are joined to results."""
    return Championship.read(spark, data_dir).teams


def races_in_scope(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the races of the seasons in scope."""
    return Championship.read(spark, data_dir, scope).calendar


def rows_in_scope(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the results and standings that match a known race in an in-scope season."""
    data = Championship.read(spark, data_dir, scope)
    return union_all(
        _select_with_source_id(data.in_scope(table), table, "race_id")
        for table in DASHBOARD_FACTS
    )


def joined_results(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return in-scope results joined to their race, driver and team, before the age filter."""
    data = Championship.read(spark, data_dir, scope)
    return data.with_teams(data.with_drivers(data.in_scope("race_results"))).select(
        *_RESULT_COLUMNS,
        "round",
        "race",
        "driver",
        "nationality",
        "birth_year",
        "constructor",
        "constructor_nat",
    )


def joined_driver_standings(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return in-scope driver standings with their year and driver, before the age filter."""
    data = Championship.read(spark, data_dir, scope)
    standings = data.with_drivers(data.in_scope("driver_standings"))
    return standings.select(
        "driver_standing_id",
        *ENTRY_KEYS,
        "year",
        "driver",
        "birth_year",
        "points",
        "wins",
    )


def joined_constructor_standings(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return in-scope team standings with their series, year, round and team name."""
    return Championship.read(spark, data_dir, scope).constructor_standings.select(
        "constructor_standing_id",
        "series_id",
        "year",
        "round",
        "constructor_id",
        "constructor",
        "points",
        "position",
    )


def eligible_rows(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the results and driver standings that pass the age filter, with their season year and birth year."""
    data = Championship.read(spark, data_dir, scope)
    fact_rows = union_all(
        _select_with_source_id(data.in_scope(table), table, "driver_id", "year")
        for table in ("race_results", "driver_standings")
    )
    return data.of_age(fact_rows).select(*fact_rows.columns, "birth_year")


def eligibility_counts(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count in-scope results before and after the age filter."""
    data = Championship.read(spark, data_dir, scope)
    return data.with_drivers(data.in_scope("race_results")).agg(
        F.expr("count(*) AS rows_before"),
        F.count_if(meets_min_age(scope.min_age)).alias("rows_after"),
    )


def winning_results(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the results counted as wins in the charts."""
    return (
        Championship.read(spark, data_dir, scope)
        .results.filter(is_win())
        .select(*_RESULT_COLUMNS, "driver", "constructor")
    )


def podium_results(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the results counted as podiums in the charts."""
    results = Championship.read(spark, data_dir, scope).results
    return results.filter(is_podium()).select(*_RESULT_COLUMNS, "driver", "constructor")


def mapped_results(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the results included in the choropleth, with the driver's country code."""
    data = Championship.read(spark, data_dir, scope)
    return join_eligible_drivers(data, data.in_scope("race_results")).select(
        *_RESULT_COLUMNS, "iso3"
    )


def season_results(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    year: int | None = None,
) -> DataFrame:
    """Return the results used by one season's charts, defaulting to the latest season in scope."""
    data = Championship.read(spark, data_dir, scope)
    target_year = (
        data.calendar.agg(F.max("year")).scalar() if year is None else F.lit(year)
    )
    return data.results.filter(F.col("year") == target_year).select(
        *_RESULT_COLUMNS, "driver", "constructor"
    )
