"""Streaming job that republishes a championship's dashboard document when its results or standings arrive."""

from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitboard.config import DEFAULT_SCOPE, Scope
from pitboard.functions.sums import EXACT_SUM_TYPE
from pitboard.jobs.dashboards import (
    publish_series_dashboards,
    summarise_series_dashboards,
)
from pitboard.operators.combine import union_all
from pitboard.plans.calendars import get_animated_seasons
from pitboard.plans.championship import PER_SERIES, SEASON_KEYS, Championship
from pitboard.plans.document import SeasonFacts, season_facts
from pitboard.sources.schemas import DASHBOARD_FACTS, DASHBOARD_INPUTS, SCHEMAS
from pitboard.sources.versioned import VersionedTable, partition_by_year_and_id_range
from pitboard.sources.workspace import stage
from pitboard.streaming.live import Batch, LiveJob

# A season has only a few hundred rows, so group this many series per yearly partition to avoid small files.
_SERIES_PER_RANGE = 1024
# Fallback range width for an output directory whose marker file does not record one.
_DEFAULT_SERIES_PER_RANGE = 32


class _PrescopedSeasons(Championship):
    """Championship data that treats tables with a ``year`` column as already in scope, skipping the calendar join."""

    def in_scope(self, table: str) -> DataFrame:
        return (
            self.typed(table)
            if "year" in self.tables[table].columns
            else super().in_scope(table)
        )


class DashboardRefresh(LiveJob):
    """Re-aggregates only the seasons a batch affects, then rebuilds their series' documents from stored season facts.

    Ingested rows and season facts are both partitioned by year and series. The first run publishes
    every series from the calendar alone, so a series with no rows still gets a document.
    """

    feeds = DASHBOARD_FACTS

    @property
    def _opened(self) -> str:
        """Path of the marker file written on the first run, which records the number of series per partition."""
        return f"{self.output_dir}/series_dashboards/_OPENED"

    @cached_property
    def partitioning(self) -> str:
        range_width = (
            self._files.first_line(self._opened)
            if self._files.exists(self._opened)
            else _SERIES_PER_RANGE
        )
        return partition_by_year_and_id_range(
            "series_id", width=int(range_width or _DEFAULT_SERIES_PER_RANGE)
        )

    @cached_property
    def delivered(self) -> VersionedTable:
        columns = {"feed": "string", "series_id": "bigint", "year": "int"}
        columns |= {
            name: SCHEMAS[feed][name]
            for feed in self.feeds
            for name in DASHBOARD_INPUTS[feed]
        }
        schema = ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
        return self.table("delivered_rows", schema)

    @cached_property
    def seasons(self) -> VersionedTable:
        """Table with one struct column per ``SeasonFacts`` field. Each row populates exactly one of them."""
        schema = f"""series_id bigint, year int,
            tallies struct<driver_id bigint, driver string, iso3 string, constructor_id bigint,
                points {EXACT_SUM_TYPE}, wins bigint, podiums bigint>,
            finals struct<driver_id bigint, driver string, points double, wins double>,
            bumps struct<round int, rank int, constructor string, points double>,
            boards struct<race_id bigint, standings array<struct<driver string, points double, wins double>>>"""
        return self.table("season_facts", schema)

    def start(self, **trigger: Any) -> StreamingQuery:
        if not self._files.exists(self._opened):
            self._publish(self.data, self.seasons.read())
            self._files.create(self._opened, str(_SERIES_PER_RANGE))
        return super().start(**trigger)

    def changes(self, streaming_data: Championship) -> DataFrame:
        rows = union_all(
            streaming_data.tables[feed].select(
                F.lit(feed).alias("feed"), *DASHBOARD_INPUTS[feed]
            )
            for feed in self.feeds
        )
        return rows.join(
            streaming_data.calendar.select("race_id", *SEASON_KEYS), "race_id"
        )

    def merge(self, batch: Batch) -> None:
        if not batch.partitions:
            return
        self.delivered.append(batch.partitions, batch.rows, batch.number)
        affected_seasons = stage(batch.rows.select(*SEASON_KEYS).distinct())
        series = self.data.with_tables(
            races=stage(
                self.data.tables["races"].join(
                    affected_seasons, "series_id", "left_semi"
                )
            )
        )
        updated_facts = self._reduce(
            series.as_loaded(), affected_seasons, self.delivered.read(batch.partitions)
        )
        self.seasons.merge(
            batch.partitions,
            lambda stored: stored.join(
                affected_seasons, SEASON_KEYS, "left_anti"
            ).unionByName(updated_facts),
        )
        stored_facts = self.seasons.read(self.seasons.partitions_of(series.calendar))
        self._publish(
            series, stage(stored_facts.join(affected_seasons, "series_id", "left_semi"))
        )

    def _reduce(
        self, series: Championship, affected_seasons: DataFrame, rows: DataFrame
    ) -> DataFrame:
        def get_feed_rows(feed: str) -> DataFrame:
            feed_rows = rows.filter(F.col("feed") == feed).select(
                *SEASON_KEYS, *DASHBOARD_INPUTS[feed]
            )
            # Only constructor standings still need the calendar join, to look up each race's round.
            return (
                feed_rows.drop(*SEASON_KEYS)
                if feed == "constructor_standings"
                else feed_rows.join(affected_seasons, SEASON_KEYS, "left_semi")
            )

        races = stage(
            series.tables["races"].join(affected_seasons, SEASON_KEYS, "left_semi")
        )
        tables = series.with_tables(
            races=races, **{feed: get_feed_rows(feed) for feed in self.feeds}
        ).tables
        seasons = _PrescopedSeasons(tables, series.scope)
        animated_seasons = get_animated_seasons(series, PER_SERIES).join(
            affected_seasons, SEASON_KEYS, "left_semi"
        )
        facts = season_facts(seasons, PER_SERIES, animated_seasons)
        return union_all(
            fact_df.select(
                *SEASON_KEYS, F.struct(*fact_df.drop(*SEASON_KEYS).columns).alias(name)
            )
            for name, fact_df in facts._asdict().items()
        )

    def _publish(self, series: Championship, stored_facts: DataFrame) -> None:
        fact_dfs = (
            stored_facts.filter(f"{name} IS NOT NULL").select(*SEASON_KEYS, f"{name}.*")
            for name in SeasonFacts._fields
        )
        publish_series_dashboards(series, self.output_dir, SeasonFacts(*fact_dfs))

    def current(self) -> DataFrame:
        return summarise_series_dashboards(self.spark, self.output_dir).select(
            "series_id",
            "top_drivers",
            "top_constructors",
            "country_points",
            "bump_points",
            "animation_points",
        )


def stream_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Refresh every championship's dashboard document from three feeds and return a summary of the documents."""
    return DashboardRefresh.replay(spark, data_dir, output_dir, scope)
