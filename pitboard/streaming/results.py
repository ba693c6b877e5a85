"""Streaming jobs that ingest race results and monitor their publication."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboard.config import DEFAULT_SCOPE, Scope
from pitboard.operators.combine import union_all
from pitboard.operators.runs import merge_sessions, time_bucket
from pitboard.plans.championship import ENTRY_KEYS, Championship
from pitboard.sources.versioned import (
    VersionedTable,
    partition_by_id_range,
    partition_by_utc_year,
)
from pitboard.streaming.live import Batch, LiveJob, OncePerResultJob


class ResultsIngest(LiveJob):
    """Appends new results, scanning only the batch's id-range partitions for duplicates."""

    feeds = ("race_results",)
    partitioning = partition_by_id_range("result_id", width=1 << 16)

    @cached_property
    def results(self) -> VersionedTable:
        schema = """result_id bigint, race_id bigint, year int, driver_id bigint, driver string,
            constructor_id bigint, constructor string, position double, points double, published_at timestamp"""
        return self.table("results", schema)

    def changes(self, streaming_data: Championship) -> DataFrame:
        return streaming_data.results.select(*self.results.columns)

    def merge(self, batch: Batch) -> None:
        new_results = batch.rows.distinct().join(
            self.results.read(batch.partitions), "result_id", "left_anti"
        )
        self.results.append(batch.partitions, new_results, batch.number)

    def current(self) -> DataFrame:
        return self.results.read()


class PublicationSessions(OncePerResultJob):
    """Merges new results into the stored sessions. A late row may combine two existing sessions.

    Sessions are partitioned by publication year. A session that crosses a year boundary is stored as
    two rows and merged on read.
    """

    gap = timedelta(minutes=30)

    @cached_property
    def sessions(self) -> VersionedTable:
        schema = "period int, race_id bigint, first_at timestamp, last_at timestamp, result_rows bigint, points double"
        return self.table("sessions", schema, "period")

    def changes(self, streaming_data: Championship) -> DataFrame:
        return (
            streaming_data.typed("race_results")
            .select("result_id", "race_id", "published_at", "points")
            .dropna()
        )

    def take_in(self, results: DataFrame, batch_id: int) -> None:
        intervals = results.selectExpr(
            "race_id",
            "published_at AS first_at",
            "published_at AS last_at",
            "1L AS result_rows",
            "points",
        ).withColumn("period", F.expr(partition_by_utc_year("first_at")))

        def update_sessions(stored: DataFrame) -> DataFrame:
            return self._joined(stored.unionByName(intervals), ["period", "race_id"])

        self.sessions.merge(
            self.sessions.partitions_of(intervals), update_sessions, batch_id
        )

    def _joined(self, intervals: DataFrame, keys: list[str]) -> DataFrame:
        return merge_sessions(intervals, keys, self.gap, ["result_rows", "points"])

    def current(self) -> DataFrame:
        return self._joined(self.sessions.read().drop("period"), ["race_id"])


class MissingStandingsAlerts(LiveJob):
    """Opens an alert for each result and closes it when a standing published within the deadline arrives.

    A stream-stream outer join would require a watermark, which would drop late standings and never emit
    the last unmatched results. Instead, standings are stored on arrival and aggregated to their min and max
    timestamps per race, driver and ``slot``, a time bucket as long as the deadline. A result is joined only to
    the slots for its race, driver and year: at most one per two days, regardless of the number of standings.

    Both tables are partitioned by ``period``, the result's publication year, so a standing published just
    after a year boundary is also written to the previous year's partition.
    """

    feeds = ("race_results", "driver_standings")
    partitioning = "period"
    deadline = timedelta(hours=48)

    @cached_property
    def alerts(self) -> VersionedTable:
        schema = "period int, result_id bigint, race_id bigint, driver_id bigint, published_at timestamp"
        return self.table("alerts", schema)

    @cached_property
    def slots(self) -> VersionedTable:
        schema = "period int, race_id bigint, driver_id bigint, slot bigint, first_at timestamp, last_at timestamp"
        return self.table("standing_slots", schema)

    def changes(self, streaming_data: Championship) -> DataFrame:
        earliest_result_at = f"timestamp_seconds(unix_seconds(published_at) - {self.deadline // timedelta(seconds=1)})"
        result_period = partition_by_utc_year("published_at")
        standing_periods = f"array({partition_by_utc_year(earliest_result_at)}, {partition_by_utc_year('published_at')})"
        results = streaming_data.tables["race_results"].selectExpr(
            "result_id", *ENTRY_KEYS, "published_at", f"{result_period} AS period"
        )
        standings = streaming_data.tables["driver_standings"]
        standings = standings.selectExpr(
            *ENTRY_KEYS,
            "published_at",
            f"explode(array_distinct({standing_periods})) AS period",
        )
        return union_all([results, standings]).filter("published_at IS NOT NULL")

    def merge(self, batch: Batch) -> None:
        standings = batch.rows.filter("result_id IS NULL").withColumn(
            "slot", time_bucket("published_at", self.deadline)
        )
        intervals = standings.withColumns(
            dict.fromkeys(("first_at", "last_at"), F.col("published_at"))
        )
        self.slots.append(
            batch.partitions,
            intervals.select(*self.slots.columns),
            batch.number,
            gather=False,
        )

        results = batch.rows.filter("result_id IS NOT NULL")
        slots = self.slots.read(batch.partitions)
        self.alerts.merge(
            batch.partitions,
            lambda alerts: self._unmatched(alerts.unionByName(results), slots),
        )

    def _unmatched(self, results: DataFrame, slots: DataFrame) -> DataFrame:
        # Repartition by the join keys so the aggregation, deduplication and join share one shuffle per side.
        join_keys = [*ENTRY_KEYS, "period"]
        covered_ranges = (
            slots.repartition(*join_keys)
            .groupBy(*join_keys, "slot")
            .agg(
                (
                    F.unix_micros(F.min("first_at"))
                    - self.deadline // timedelta(microseconds=1)
                ).alias("since"),
                F.expr("unix_micros(max(last_at)) AS until"),
            )
        )
        # A slot matches results published between its first standing minus the deadline and its last standing.
        range_condition = F.expr(
            "unix_micros(published_at) >= since AND unix_micros(published_at) <= until"
        )
        key_conditions = [
            F.col(f"result.{key}") == F.col(f"cover.{key}") for key in join_keys
        ]
        distinct_results = results.repartition(*join_keys).distinct()
        return distinct_results.alias("result").join(
            covered_ranges.alias("cover"),
            [*key_conditions, range_condition],
            "left_anti",
        )

    def current(self) -> DataFrame:
        return self.alerts.read().drop("period")


def stream_results_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Clean and enrich incoming results and store them, deduplicated by result id."""
    return ResultsIngest.replay(spark, data_dir, output_dir, scope)


def stream_publication_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group each race's incoming results into publication sessions, separated by gaps of over 30 minutes."""
    return PublicationSessions.replay(spark, data_dir, output_dir)


def stream_missing_standings_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag results with no standing published for the same race and driver within the next 48 hours."""
    return MissingStandingsAlerts.replay(spark, data_dir, output_dir)
