"""Jobs that write the denormalised chart tables, partitioned by year to allow partition pruning."""

from pyspark.sql import DataFrame, SparkSession

from pitboard.config import DEFAULT_SCOPE, Scope
from pitboard.plans.championship import Championship
from pitboard.sources.tables import store_table
from pitboard.sources.workspace import new_scratch_path


def _store_partitioned_by_year(
    df: DataFrame, output_dir: str | None, table: str
) -> DataFrame:
    # Rebalance to avoid small files while still splitting a skewed year across many tasks.
    df = df.hint("rebalance", "year")
    return store_table(
        df,
        output_dir or new_scratch_path(df.sparkSession),
        table,
        partition_by=["year"],
    )


def results_enriched(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Write the cleaned, age-filtered results in scope, enriched with race, driver and team attributes."""
    results_df = Championship.read(spark, data_dir, scope).results.select(
        "result_id",
        "race_id",
        "year",
        "round",
        "race",
        "driver_id",
        "driver",
        "nationality",
        "birth_year",
        "constructor_id",
        "constructor",
        "constructor_nat",
        "position",
        "points",
    )
    return _store_partitioned_by_year(results_df, output_dir, "results_enriched")


def driver_standings_enriched(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Write the cleaned, age-filtered driver standings in scope, enriched with year and driver attributes."""
    standings_df = Championship.read(spark, data_dir, scope).driver_standings.select(
        "driver_standing_id",
        "race_id",
        "year",
        "driver_id",
        "driver",
        "birth_year",
        "points",
        "wins",
    )
    return _store_partitioned_by_year(
        standings_df, output_dir, "driver_standings_enriched"
    )


def constructor_standings_enriched(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Write the cleaned team standings in scope, enriched with year, round and team name."""
    standings_df = Championship.read(
        spark, data_dir, scope
    ).constructor_standings.select(
        "constructor_standing_id",
        "race_id",
        "year",
        "round",
        "constructor_id",
        "constructor",
        "points",
        "position",
    )
    return _store_partitioned_by_year(
        standings_df, output_dir, "constructor_standings_enriched"
    )
