"""Streaming jobs that maintain the per-country aggregates shown on the map."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboard.config import DEFAULT_SCOPE, Scope
from pitboard.functions.rules import round_chart_points, is_win
from pitboard.functions.sums import EXACT_SUM_TYPE, exact_sum_to_double, merged_sum
from pitboard.plans.championship import Championship
from pitboard.plans.countries import join_eligible_drivers, aggregate_driver_seasons
from pitboard.sources.versioned import (
    UNPARTITIONED,
    WHOLE_TABLE,
    VersionedTable,
    partition_by_id_range,
)
from pitboard.sources.workspace import pin
from pitboard.streaming.live import Batch, LiveJob, OncePerResultJob


class CountrySeasonStats(LiveJob):
    """Adds each batch to exact running totals, counting a driver only in the first batch they appear in for a year."""

    feeds = ("race_results",)
    partitioning = partition_by_id_range("driver_id")

    @cached_property
    def totals(self) -> VersionedTable:
        schema = f"year int, iso3 string, points {EXACT_SUM_TYPE}, wins bigint, drivers bigint, podiums bigint"
        return self.table("country_season_stats", schema, UNPARTITIONED)

    @cached_property
    def counted(self) -> VersionedTable:
        return self.table("counted_drivers", "driver_id bigint, year int")

    def changes(self, streaming_data: Championship) -> DataFrame:
        return streaming_data.in_scope("race_results").select(
            "year", "driver_id", "points", "position"
        )

    def merge(self, batch: Batch) -> None:
        counted_drivers = self.counted.read(batch.partitions).withColumn(
            "drivers", F.lit(0)
        )
        increments = join_eligible_drivers(
            self.data, aggregate_driver_seasons(batch.rows)
        ).join(counted_drivers, self.counted.columns, "left")
        increments = pin(
            increments.select("driver_id", *self.totals.columns).fillna({"drivers": 1})
        )
        # Update totals first, so a retry after a failure between the two writes sees the same uncounted drivers.
        self.totals.add(
            WHOLE_TABLE,
            increments.drop("driver_id"),
            ["year", "iso3"],
            batch.number,
            points=merged_sum,
        )
        self.counted.append(
            batch.partitions,
            increments.filter("drivers = 1").select(self.counted.columns),
            batch.number,
        )

    def current(self) -> DataFrame:
        return self.totals.read().withColumn(
            "points", round_chart_points(exact_sum_to_double(F.col("points")))
        )


class CountryFormWindows(OncePerResultJob):
    """Adds each new result to the stored totals of the four sliding windows that contain it."""

    @cached_property
    def windows(self) -> VersionedTable:
        schema = "window_start date, iso3 string, result_rows bigint, points double, wins bigint"
        return self.table("country_form", schema, UNPARTITIONED)

    def changes(self, streaming_data: Championship) -> DataFrame:
        timestamped = streaming_data.typed("race_results").filter(
            "published_at IS NOT NULL"
        )
        return timestamped.select(
            "result_id", "driver_id", "published_at", "points", is_win().alias("won")
        )

    def take_in(self, results: DataFrame, batch_id: int) -> None:
        # Windows align to the Unix epoch, a Thursday, so offset them by four days to start on Mondays.
        sliding_window = F.window(
            "published_at", "28 days", "7 days", startTime="4 days"
        )
        increments = (
            self.data.with_drivers(results)
            .filter("iso3 IS NOT NULL")
            .groupBy(sliding_window, "iso3")
            .agg(
                F.expr("count(*) AS result_rows"),
                F.expr("sum(points) AS points"),
                F.expr("count_if(won) AS wins"),
            )
        )
        utc_date = F.expr(
            "date_from_unix_date(int(unix_seconds(window.start) DIV 86400))"
        )
        increments = increments.withColumn("window_start", utc_date).drop("window")
        self.windows.add(WHOLE_TABLE, increments, ["window_start", "iso3"], batch_id)

    def current(self) -> DataFrame:
        return self.windows.read()


def stream_country_season_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Incrementally aggregate points, wins, drivers and podiums per country and season as results arrive."""
    return CountrySeasonStats.replay(spark, data_dir, output_dir, scope)


def stream_country_form_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate each country's results, points and wins over four-week sliding windows starting every Monday (UTC)."""
    return CountryFormWindows.replay(spark, data_dir, output_dir)
