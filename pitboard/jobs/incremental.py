"""Tables that are updated incrementally as new results arrive."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboard.config import DEFAULT_SCOPE, Scope
from pitboard.plans.championship import ENTRY_KEYS, Championship
from pitboard.plans.countries import build_country_driver_stats, compute_season_metrics
from pitboard.sources.versioned import VersionedTable, partition_by_id_range
from pitboard.sources.workspace import new_scratch_path

DEFAULT_CUTOFF = datetime(2023, 7, 1, tzinfo=timezone.utc)


class CurrentResults:
    """The latest result (highest ``result_id``) per race and driver. Merges are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        schema = """race_id bigint, driver_id bigint, result_id bigint, constructor_id bigint,
            position double, points double, published_at timestamp"""
        self.table = VersionedTable(
            spark,
            f"{output_dir}/current_results",
            schema,
            partition_by_id_range("race_id"),
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch of raw results, rewriting only the affected ``race_id`` range partitions."""
        updates_df = (
            Championship({"race_results": batch_df})
            .typed("race_results")
            .select(*self.table.columns)
        )
        self.table.keep_latest(updates_df, ENTRY_KEYS, "result_id")


class CountryStatistics:
    """Statistics per season and country for the map chart, partitioned by year."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        schema = "year int, iso3 string, points double, wins bigint, drivers bigint, podiums bigint, refreshed boolean"
        self.table = VersionedTable(
            spark, f"{output_dir}/country_statistics", schema, "year"
        )

    def build(self, championship: Championship) -> None:
        """Run a full rebuild of every season, overwriting any existing data."""
        years_in_scope = range(
            championship.scope.first_year, championship.scope.last_year + 1
        )
        self._rewrite(
            championship, {*years_in_scope, *self.table.partitions()}, refreshed=False
        )

    def refresh(self, championship: Championship, new_results_df: DataFrame) -> None:
        """Recompute the seasons affected by new raw results, which ``championship`` must already include.

        Distinct driver counts and rounded points are not additive, so each affected season is
        recomputed from all of its results. This also makes the refresh idempotent.
        """
        years = self.table.partitions_of(
            build_country_driver_stats(
                championship.with_tables(race_results=new_results_df)
            )
        )
        affected_seasons = championship.with_tables(
            races=championship.tables["races"].filter(F.col("year").isin(years))
        )
        self._rewrite(affected_seasons, set(years), refreshed=True)

    def _rewrite(
        self, championship: Championship, years: set[int], refreshed: bool
    ) -> None:
        stats_df = compute_season_metrics(
            build_country_driver_stats(championship)
        ).withColumn("refreshed", F.lit(refreshed))
        self.table.merge(years, lambda _: stats_df)


def results_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert into the current results table in three batches by ``published_at``: race day, other days, then null."""
    results_df = Championship.read(spark, data_dir).tables["race_results"]
    current_results = CurrentResults(spark, output_dir or new_scratch_path(spark))
    # The Unix epoch began on a Thursday, so day offset 3 is Sunday (race day).
    is_race_day = F.expr("pmod(unix_seconds(published_at), 7 * 86400) DIV 86400 = 3")
    for batch_filter in (is_race_day, ~is_race_day, F.isnull("published_at")):
        current_results.merge(results_df.filter(batch_filter))
    return current_results.table.read()


def country_stats_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Build the country statistics as of ``cutoff``, then refresh only the seasons affected by later results."""
    championship = Championship.read(spark, data_dir, scope)
    results_df = championship.tables["race_results"]
    published_at = F.col("published_at")
    country_stats = CountryStatistics(spark, output_dir or new_scratch_path(spark))
    country_stats.build(
        championship.with_tables(
            race_results=results_df.filter(
                published_at.isNull() | (published_at < cutoff)
            )
        )
    )
    country_stats.refresh(championship, results_df.filter(published_at >= cutoff))
    return country_stats.table.read()
