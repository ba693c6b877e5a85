"""Streaming jobs for driver standings."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pitboard.config import DEFAULT_SCOPE, Scope
from pitboard.operators.combine import latest_version
from pitboard.operators.skew import join_aggregated
from pitboard.plans.championship import ENTRY_KEYS, Championship
from pitboard.plans.drivers import get_leaders_per_race, get_season_finals
from pitboard.sources.versioned import VersionedTable, partition_by_year_and_id_range
from pitboard.sources.workspace import pin
from pitboard.streaming.live import Batch, LiveJob


class FinalDriverStandings(LiveJob):
    """Recomputes final standings from the stored ones plus each batch, so output is independent of arrival order."""

    feeds = ("driver_standings",)
    partitioning = partition_by_year_and_id_range("driver_id", width=1 << 16)

    @cached_property
    def finals(self) -> VersionedTable:
        schema = "year int, driver_id bigint, race_id bigint, driver_standing_id bigint, points double, wins double"
        return self.table("final_standings", schema)

    def changes(self, streaming_data: Championship) -> DataFrame:
        return streaming_data.driver_standings.select(*self.finals.columns)

    def merge(self, batch: Batch) -> None:
        self.finals.merge(
            batch.partitions,
            lambda stored: get_season_finals(stored.unionByName(batch.rows)),
        )

    def current(self) -> DataFrame:
        return self.finals.read()


class RaceLeaderboards(LiveJob):
    """Re-ranks the races in each batch. Retains all standings, as a correction can move any driver into the top N."""

    feeds = ("driver_standings",)
    partitioning = partition_by_year_and_id_range("race_id", width=1 << 16)

    @cached_property
    def filed(self) -> VersionedTable:
        schema = "year int, race_id bigint, driver_id bigint, driver_standing_id bigint, points double, wins double"
        return self.table("filed_standings", schema)

    @cached_property
    def boards(self) -> VersionedTable:
        schema = "year int, race_id bigint, rank int, driver_id bigint, points double, wins double"
        return self.table("leaderboards", schema)

    def changes(self, streaming_data: Championship) -> DataFrame:
        return streaming_data.driver_standings.select(*self.filed.columns)

    def merge(self, batch: Batch) -> None:
        self.filed.append(batch.partitions, batch.rows, batch.number)
        affected_races = batch.rows.select("race_id").distinct()
        # Truncate the lineage, or ranking would reuse the join's partitioning and process a large race in one task.
        standings = pin(
            join_aggregated(
                self.filed.read(batch.partitions), affected_races, ["race_id"]
            )
        )
        latest_standings = latest_version(standings, ENTRY_KEYS, "driver_standing_id")
        leaderboards = get_leaders_per_race(latest_standings, self.data.scope.top_n)
        self.boards.upsert(
            batch.partitions,
            pin(leaderboards.select(*self.boards.columns)),
            ["race_id"],
        )

    def current(self) -> DataFrame:
        return self.boards.read().drop("year")


def stream_final_driver_standings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Maintain each driver's final standing per season from standings that may arrive out of order."""
    return FinalDriverStandings.replay(spark, data_dir, output_dir, scope)


def stream_race_leaderboards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Maintain a top-N leaderboard for each race, using the latest version of each standing."""
    return RaceLeaderboards.replay(spark, data_dir, output_dir, scope)
