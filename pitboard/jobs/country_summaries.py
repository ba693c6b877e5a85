"""Compute map chart metrics for any range of seasons from small pre-aggregated summaries instead of raw results.

Distinct driver counts are not additive, but the underlying sets can be merged. Summaries store these sets
as exact bitmaps, so they can be updated incrementally without rescanning earlier results.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitboard.config import DEFAULT_SCOPE, Scope
from pitboard.functions.sums import EXACT_SUM_TYPE
from pitboard.jobs.incremental import DEFAULT_CUTOFF
from pitboard.plans.championship import Championship
from pitboard.plans.countries import (
    rollup_metrics,
    build_country_driver_stats,
    merge_summaries,
    build_season_summaries,
    compute_summary_metrics,
)
from pitboard.sources.versioned import VersionedTable
from pitboard.sources.workspace import new_scratch_path, stage


class CountrySummaries:
    """Stores the output of ``build_season_summaries`` for all results to date, partitioned by year."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        schema = f"""year int, iso3 string, id_range bigint,
            points {EXACT_SUM_TYPE}, wins bigint, podiums bigint, driver_ids binary"""
        self.table = VersionedTable(
            spark, f"{output_dir}/country_summaries", schema, "year"
        )

    def build(self, championship: Championship) -> None:
        """Rebuild the summaries from all results, overwriting any stored data."""
        years = {
            *range(championship.scope.first_year, championship.scope.last_year + 1),
            *self.table.partitions(),
        }
        self.table.merge(
            years,
            lambda _: build_season_summaries(build_country_driver_stats(championship)),
        )

    def add(
        self,
        championship: Championship,
        new_results: DataFrame,
        batch_id: int | None = None,
    ) -> None:
        """Merge new raw results into their season partitions. An already processed ``batch_id`` is skipped."""
        updates_df = stage(
            build_season_summaries(
                build_country_driver_stats(
                    championship.with_tables(race_results=new_results)
                )
            )
        )
        years = self.table.partitions_of(updates_df)
        self.table.merge(
            years,
            lambda existing_df: merge_summaries(
                existing_df.unionByName(updates_df), ["year", "iso3"]
            ),
            batch_id,
        )

    def period(self, first_year: int, last_year: int) -> DataFrame:
        """Return the four metrics per country for a range of seasons, reading only those seasons' summaries."""
        summaries_df = self.table.read(range(first_year, last_year + 1))
        return compute_summary_metrics(
            merge_summaries(summaries_df, ["iso3"]), ["iso3"]
        )

    def rollup(self) -> DataFrame:
        """Return the four metrics per country, both by season and overall."""
        return rollup_metrics(self.table.read())

    def turnover(self) -> DataFrame:
        """Count drivers per country and season: new, retained from the previous year, or returning after a gap."""
        year_window = Window.partitionBy("iso3", "id_range").orderBy("year")

        def count_distinct_drivers(frame_start: int, frame_end: int) -> Column:
            return F.bitmap_count(
                F.bitmap_or_agg("driver_ids").over(
                    year_window.rangeBetween(frame_start, frame_end)
                )
            )

        driver_count = F.bitmap_count("driver_ids")
        unbounded = Window.unboundedPreceding
        range_counts_df = self.table.read().select(
            "iso3",
            "year",
            driver_count.alias("drivers"),
            (
                count_distinct_drivers(unbounded, 0)
                - count_distinct_drivers(unbounded, -1)
            ).alias("newcomers"),
            (
                driver_count
                + count_distinct_drivers(-1, -1)
                - count_distinct_drivers(-1, 0)
            ).alias("retained"),
        )
        counts_df = range_counts_df.groupBy("iso3", "year").agg(
            *(F.sum(name).alias(name) for name in range_counts_df.columns[2:])
        )
        return counts_df.selectExpr(
            "*",
            "drivers - newcomers - retained AS returned",
            "sum(newcomers) OVER (PARTITION BY iso3 ORDER BY year) AS drivers_so_far",
        )


def country_rollup_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Build country summaries as of a cutoff, merge only later results, and return exact season and overall metrics."""
    championship = Championship.read(spark, data_dir, scope)
    summaries = CountrySummaries(spark, output_dir or new_scratch_path(spark))
    summaries.build(championship.published_before(cutoff))
    summaries.add(
        championship,
        championship.tables["race_results"].filter(F.col("published_at") >= cutoff),
    )
    return summaries.rollup()


def country_driver_turnover(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Count new, retained and returning drivers per country and season.

    The breakdown explains why a country's per-season driver counts do not sum to its overall distinct count.
    """
    summaries = CountrySummaries(spark, output_dir or new_scratch_path(spark))
    summaries.build(Championship.read(spark, data_dir, scope))
    return summaries.turnover()
