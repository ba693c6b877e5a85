"""Cleaned, filtered and joined views of the raw tables, shared by all reports.

There are two views of the results. The charts use all rows from in-scope seasons whose driver
meets the minimum age, without deduplication. The sporting analyses use *entries*: the latest
version of each driver's result in each known race, with no year or age filter.
"""

from collections import ChainMap
from collections.abc import Mapping
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboard.config import DEFAULT_SCOPE, Scope
from pitboard.functions.cells import (
    number,
    number_or_zero,
    unmarked,
    nullify_missing_tokens,
)
from pitboard.functions.countries import country_code
from pitboard.functions.dates import parse_date_with_formats
from pitboard.functions.names import full_name
from pitboard.functions.rules import meets_min_age
from pitboard.operators.combine import latest_version
from pitboard.operators.date_formats import infer_date_format
from pitboard.operators.key_filters import build_bloom_predicate
from pitboard.operators.skew import will_be_broadcast
from pitboard.sources.bucketed import BUCKET_KEYS, read_bucketed
from pitboard.sources.schemas import DASHBOARD_FACTS, NUMERIC_TEXT_COLUMNS
from pitboard.sources.tables import ParquetTables

# Grouping columns for the charts: none to pool all championships, or series_id to chart each separately.
POOLED: tuple[str, ...] = ()
PER_SERIES = ("series_id",)

SEASON_KEYS = ["series_id", "year"]
ENTRY_KEYS = ["race_id", "driver_id"]


class Championship:
    """Raw batch or streaming tables, keyed by name, together with their reporting scope.

    ``bucketed`` holds the bucketed calendar and fact tables from ``read_bucketed``, if available.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        scope: Scope = DEFAULT_SCOPE,
        bucketed: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.tables = tables
        self.scope = scope
        self._bucketed = dict(bucketed or {})

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
    ) -> "Championship":
        """Read plain or bucketed tables from a Parquet directory."""
        return cls(
            ParquetTables(spark, data_dir), scope, read_bucketed(spark, data_dir)
        )

    def with_tables(self, **tables: DataFrame) -> "Championship":
        """Return a copy with the given tables replaced."""
        unchanged_bucketed = {
            table: df for table, df in self._bucketed.items() if table not in tables
        }
        return Championship(
            ChainMap(tables, self.tables), self.scope, unchanged_bucketed
        )

    def as_loaded(self) -> "Championship":
        """Return a copy with tokens such as ``NA`` or the empty string set to null, matching a CSV load.

        Results and standings are skipped because none of these tokens parses as a number.
        """
        dimension_names = ("races", "drivers", "constructors")
        tables = {
            table: nullify_missing_tokens(self.tables[table])
            for table in dimension_names
        }
        bucketed = {
            table: nullify_missing_tokens(df)
            for table, df in self._bucketed.items()
            if table in dimension_names
        }
        return Championship(
            ChainMap(tables, self.tables), self.scope, self._bucketed | bucketed
        )

    def published_before(self, cutoff: datetime) -> "Championship":
        """Return a point-in-time copy, keeping results and standings with ``published_at`` null or before ``cutoff``."""
        cutoff_filter = F.col("published_at").isNull() | (
            F.col("published_at") < cutoff
        )
        return self.with_tables(
            **{
                table: self.tables[table].filter(cutoff_filter)
                for table in DASHBOARD_FACTS
            }
        )

    @cached_property
    def races(self) -> DataFrame:
        """All races, with ``name`` renamed to ``race``."""
        return self.tables["races"].withColumnRenamed("name", "race")

    @cached_property
    def calendar(self) -> DataFrame:
        """Races from in-scope seasons."""
        return self.races.filter(self._year_in_scope())

    @cached_property
    def birth_date_formats(self) -> tuple[str, ...]:
        """Formats for parsing birth dates: all configured formats, or the one inferred from the drivers table."""
        formats = self.scope.birth_date_formats
        if not self.scope.infer_birth_date_format:
            return formats
        return (
            infer_date_format(self.tables["drivers"], "dob", formats)
            .first()
            .source_format
            or formats[0],
        )

    @cached_property
    def drivers(self) -> DataFrame:
        """Drivers with missing-value markers removed, plus full name, birth date, birth year and country code."""
        cleaned_cols = {
            name: unmarked(name) for name in ("forename", "surname", "nationality")
        }
        birth_date = parse_date_with_formats("dob", self.birth_date_formats)
        return (
            self.tables["drivers"]
            .withColumns(cleaned_cols)
            .select(
                "driver_id",
                "forename",
                "surname",
                full_name("forename", "surname").alias("driver"),
                birth_date.alias("birth_date"),
                F.year(birth_date).alias("birth_year"),
                "nationality",
                country_code("nationality").alias("iso3"),
            )
        )

    @cached_property
    def teams(self) -> DataFrame:
        """Teams, with columns renamed to avoid collisions with driver and race columns."""
        return self.tables["constructors"].selectExpr(
            "constructor_id", "name AS constructor", "nationality AS constructor_nat"
        )

    def typed(self, table: str) -> DataFrame:
        """Parse a fact table's numeric columns. Unparseable points and wins become 0; positions become null."""
        return _parse_numeric_columns(self.tables[table], table)

    def in_scope(self, table: str) -> DataFrame:
        """Return the table's typed rows, inner-joined to the races of in-scope seasons."""
        if self._is_bucketed(table):
            return self._join_buckets(self._bucketed[table], table)
        return self._join_races(table, self.calendar)

    def in_seasons(self, table: str, seasons: DataFrame) -> DataFrame:
        """Return the ``in_scope`` rows for ``seasons``, keyed by ``year`` or by ``series_id`` and ``year``."""
        if not self._is_bucketed(table):
            return self._join_races(
                table, self.calendar.join(seasons, seasons.columns, "left_semi")
            )
        # Safe to broadcast: at most one row per in-scope year. Dynamic partition pruning skips the other years.
        years = F.broadcast(
            seasons.filter(self._year_in_scope()).select("year").distinct()
        )
        df = self._join_buckets(
            self._bucketed[table].join(years, "year", "left_semi"), table
        )
        return (
            df
            if seasons.columns == ["year"]
            else df.join(seasons, seasons.columns, "left_semi")
        )

    def _year_in_scope(self) -> Column:
        return F.col("year").between(self.scope.first_year, self.scope.last_year)

    def _is_bucketed(self, table: str) -> bool:
        return {table, "races"} <= self._bucketed.keys()

    def _join_buckets(self, facts: DataFrame, table: str) -> DataFrame:
        races = self._bucketed["races"].withColumnRenamed("name", "race")
        facts, races = (df.filter(self._year_in_scope()) for df in (facts, races))
        return (
            _parse_numeric_columns(facts.drop("year"), table)
            .join(races, BUCKET_KEYS)
            .drop("slice")
        )

    @cached_property
    def _may_be_in_scope(self) -> Column:
        return build_bloom_predicate(self.calendar, "race_id")

    def _join_races(self, table: str, races: DataFrame) -> DataFrame:
        df = self.tables[table]
        # A calendar too large to broadcast forces a shuffle join, so prune other races with a Bloom filter first.
        if not df.isStreaming and not will_be_broadcast(self.calendar):
            df = df.filter(
                self._may_be_in_scope
                if races is self.calendar
                else build_bloom_predicate(races, "race_id")
            )
        return _parse_numeric_columns(df, table).join(races, "race_id")

    def with_drivers(self, df: DataFrame) -> DataFrame:
        """Left-join the driver columns, which are null for unknown drivers."""
        return df.join(self.drivers, "driver_id", "left")

    def with_teams(self, df: DataFrame) -> DataFrame:
        """Left-join the team columns, which are null for unknown teams."""
        return df.join(self.teams, "constructor_id", "left")

    def of_age(self, df: DataFrame) -> DataFrame:
        """Join the driver columns and drop rows where the driver was below the minimum age that year.

        The filter depends only on year and driver, so the input may be pre-aggregated to that grain.
        """
        return self.with_drivers(df).filter(meets_min_age(self.scope.min_age))

    @cached_property
    def results(self) -> DataFrame:
        """Results used by the charts, with race, driver and team columns."""
        return self.with_teams(self.of_age(self.in_scope("race_results")))

    @cached_property
    def driver_standings(self) -> DataFrame:
        """Driver standings used by the charts, with race and driver columns."""
        return self.of_age(self.in_scope("driver_standings"))

    @cached_property
    def constructor_standings(self) -> DataFrame:
        """Team standings used by the charts, with race and team columns. No age filter applies."""
        return self.with_teams(self.in_scope("constructor_standings"))

    def current_results(self, table: str, **extra_cols: Column) -> DataFrame:
        """Return the latest result per race and driver, including unknown races, with ``extra_cols`` added."""
        df = self.typed(table).withColumns(extra_cols)
        df = df.select(
            *ENTRY_KEYS,
            "result_id",
            "constructor_id",
            "grid",
            "position",
            "points",
            *extra_cols,
        )
        return latest_version(df, ENTRY_KEYS, "result_id")

    def entries(self, **extra_cols: Column) -> DataFrame:
        """Return the latest result per race and driver, inner-joined to the races table."""
        return self.current_results("race_results", **extra_cols).join(
            self.races, "race_id"
        )

    def race_and_sprint_results(self, **extra_cols: Column) -> DataFrame:
        """Union the current race and sprint results, labeled by a ``source`` column."""
        races, sprints = (
            self.current_results(f"{source}_results", **extra_cols).withColumn(
                "source", F.lit(source)
            )
            for source in ("race", "sprint")
        )
        return races.unionByName(sprints)


def _parse_numeric_columns(df: DataFrame, table: str) -> DataFrame:
    return df.withColumns(
        {
            name: number(name) if name == "position" else number_or_zero(name)
            for name in NUMERIC_TEXT_COLUMNS[table]
        }
    )
