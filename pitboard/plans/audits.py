"""Data-quality reports covering the effects of cleaning, data missing from the charts, and reconciliation."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from pitboard.config import DEFAULT_SCOPE, Scope
from pitboard.functions.cells import (
    duration_ms,
    gap_ms,
    has_missing_marker,
    number,
    unmarked,
)
from pitboard.functions.dates import (
    COMMON_FORMATS,
    ISO_FORMAT,
    parse_date_with_formats,
    parse_date_strict,
)
from pitboard.functions.names import match_name
from pitboard.functions.rules import meets_min_age, is_win
from pitboard.functions.sums import finalize_exact_sum
from pitboard.operators.combine import union_all
from pitboard.operators.date_formats import with_inferred_dates
from pitboard.operators.similarity import find_similar_pairs
from pitboard.operators.skew import with_group_aggregates
from pitboard.plans.championship import ENTRY_KEYS, SEASON_KEYS, Championship
from pitboard.plans.countries import aggregate_driver_seasons
from pitboard.sources.schemas import (
    DASHBOARD_FACTS,
    NUMERIC_TEXT_COLUMNS,
    SCHEMAS,
    id_column,
)
from pitboard.sources.tables import ParquetTables
from pitboard.sources.workspace import pin, stage

_DIMENSIONS = ("races", "drivers", "constructors", "circuits", "finish_statuses")


def birth_date_recovery(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    birth_date_formats: Sequence[str] = (ISO_FORMAT, "yyyy/MM/dd", "dd/MM/yyyy"),
) -> DataFrame:
    """Parse birth dates with additional formats and count under-age rows, exposing those the age filter misses.

    ``slipped_through`` flags drivers who have under-age rows and whose date format is not configured in ``scope``.
    """
    data = Championship.read(
        spark, data_dir, replace(scope, birth_date_formats=tuple(birth_date_formats))
    )
    matching_formats = (
        F.when(parse_date_strict("dob", fmt).isNotNull(), fmt)
        for fmt in birth_date_formats
    )
    drivers = data.tables["drivers"].select(
        "driver_id",
        F.coalesce(*matching_formats).alias("dob_format"),
        parse_date_with_formats("dob", birth_date_formats).alias("birth_date"),
    )
    count_cols = {
        "race_results": "under_age_results",
        "driver_standings": "under_age_standings",
    }
    sum_aggs = [F.sum(name).alias(name) for name in count_cols.values()]
    entries = union_all(
        data.tables[table].selectExpr(*ENTRY_KEYS, f"1 AS {name}")
        for table, name in count_cols.items()
    )
    seasons = data.with_drivers(
        entries.join(data.calendar, "race_id")
        .groupBy("driver_id", "year")
        .agg(*sum_aggs)
    )
    under_age_counts = (
        seasons.filter(~meets_min_age(scope.min_age))
        .groupBy("driver_id")
        .agg(*sum_aggs)
    )
    bypassed_age_filter = (sum(map(F.col, count_cols.values())) > 0) & ~F.col(
        "dob_format"
    ).isin(*scope.birth_date_formats)
    return (
        drivers.join(under_age_counts, "driver_id", "left")
        .fillna(0)
        .withColumn("slipped_through", bypassed_age_filter)
    )


def infer_birth_dates(
    drivers: DataFrame,
    date_col: str = "dob",
    source_col: str = "nationality",
    formats: Sequence[str] = COMMON_FORMATS,
) -> DataFrame:
    """Parse each driver's birth date using the most common format for the record's source.

    Each national federation registers drivers in its own format, so the source defaults to nationality.
    """
    return with_inferred_dates(
        drivers.select("driver_id", source_col, date_col),
        date_col,
        "birth_date",
        [source_col],
        formats,
    )


def nationality_coverage(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Report map coverage: each nationality spelling with its ISO code, if any, and its result totals."""
    data = Championship.read(spark, data_dir, scope)
    coverage = (
        data.of_age(aggregate_driver_seasons(data.in_scope("race_results")))
        .groupBy("nationality", "iso3")
        .agg(
            F.expr("sum(result_rows) AS result_rows"),
            F.expr("count(DISTINCT driver_id) AS drivers"),
            finalize_exact_sum("points").alias("points"),
        )
    )
    coverage = pin(coverage)
    return coverage.withColumn(
        "row_share", F.col("result_rows") / coverage.agg(F.sum("result_rows")).scalar()
    )


def age_eligibility_audit(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Summarise the results removed by the minimum-age rule per season, plus a grand total with a null year."""
    data = Championship.read(spark, data_dir, scope)
    driver_seasons = data.with_drivers(
        aggregate_driver_seasons(data.in_scope("race_results"))
    )
    driver_seasons = driver_seasons.withColumn("kept", meets_min_age(scope.min_age))
    count_aggs = [
        F.expr("zeroifnull(sum(result_rows)) AS rows_before"),
        F.expr("zeroifnull(sum(if(kept, result_rows, 0))) AS rows_after"),
        F.expr(
            "zeroifnull(sum(if(birth_year IS NULL, result_rows, 0))) AS unknown_age_rows"
        ),
        F.expr("count(DISTINCT if(kept, NULL, driver_id)) AS drivers_removed"),
        F.expr("zeroifnull(sum(if(kept, 0, wins))) AS wins_removed"),
    ]
    # Unlike a rollup, a global aggregate returns the grand total row even for empty input.
    return union_all(
        [
            driver_seasons.groupBy("year").agg(*count_aggs),
            driver_seasons.agg(*count_aggs),
        ]
    )


def driver_standings_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate standings to the first record per race and driver, counting dropped rows and flagging conflicts."""
    standings = Championship.read(spark, data_dir).typed("driver_standings")
    return standings.groupBy(ENTRY_KEYS).agg(
        *(
            F.min_by(name, "driver_standing_id").alias(name)
            for name in ("driver_standing_id", "points", "wins")
        ),
        F.expr("count(*) - 1 AS dropped_rows"),
        F.expr("min(points) < max(points) OR min(wins) < max(wins) AS conflicting"),
    )


def final_standing_conflicts(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find driver seasons whose final standing by race id, which the charts show, is not the last by round."""
    data = Championship.read(spark, data_dir, scope)
    sort_fields = "race_id, ~driver_standing_id AS filed_earlier, points"
    final_standings = (
        data.in_scope("driver_standings")
        .groupBy("driver_id", "year")
        .agg(
            F.expr(f"max(struct({sort_fields})) AS by_id"),
            F.expr(f"max(struct(round, {sort_fields})) AS by_round"),
        )
    )
    return data.of_age(
        final_standings.filter("by_id.race_id != by_round.race_id")
    ).selectExpr(
        "year",
        "driver_id",
        "by_id.race_id AS id_race_id",
        "by_id.points AS id_points",
        "by_round.race_id AS round_race_id",
        "by_round.points AS round_points",
    )


def cell_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the charts' numeric text columns: nulls, missing-value markers, valid numbers and unparseable values."""
    tables = ParquetTables(spark, data_dir)
    cells = union_all(
        tables[table]
        .unpivot([], NUMERIC_TEXT_COLUMNS[table], "column_name", "cell")
        .withColumn("table_name", F.lit(table))
        for table in DASHBOARD_FACTS
    )
    # A few distinct values account for most cells, so aggregate first and parse each value once.
    value_counts = cells.groupBy("table_name", "column_name", "cell").count()
    value_counts = value_counts.withColumns(
        {"value": number("cell"), "marked": has_missing_marker("cell")}
    )
    columns_sql = ", ".join(
        f"('{table}', '{column}')"
        for table in DASHBOARD_FACTS
        for column in NUMERIC_TEXT_COLUMNS[table]
    )
    zero_counts = spark.sql(
        f"SELECT *, 0L AS count FROM VALUES {columns_sql} AS names (table_name, column_name)"
    )
    return (
        union_all([value_counts, zero_counts])
        .groupBy("table_name", "column_name")
        .agg(
            F.expr("sum(if(cell IS NULL, count, 0)) AS null_cells"),
            F.expr("sum(if(marked, count, 0)) AS marker_cells"),
            F.expr("sum(if(value IS NOT NULL, count, 0)) AS number_cells"),
            F.expr("sum(if(NOT marked AND value IS NULL, count, 0)) AS junk_cells"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr("sum(value * count) AS sum_value"),
        )
    )


def orphan_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys missing from their dimension table, with the count and lowest id of the referencing rows."""
    tables = ParquetTables(spark, data_dir)
    dimensions = {id_column(table): table for table in _DIMENSIONS}

    def unpivot_foreign_keys(table: str) -> DataFrame:
        primary_key = id_column(table)
        foreign_keys = [
            name
            for name in SCHEMAS[table]
            if name in dimensions and name != primary_key
        ]
        references = tables[table].unpivot(
            primary_key, foreign_keys, "column_name", "missing_id"
        )
        return references.withColumnRenamed(primary_key, "row_id").withColumn(
            "table_name", F.lit(table)
        )

    referenced_ids = (
        union_all(map(unpivot_foreign_keys, (*NUMERIC_TEXT_COLUMNS, "races")))
        .groupBy("table_name", "column_name", "missing_id")
        .agg(F.expr("count(*) AS row_count"), F.expr("min(row_id) AS first_row_id"))
    )
    dimension_ids = union_all(
        tables[table].selectExpr(
            f"'{column}' AS column_name", f"{column} AS missing_id"
        )
        for column, table in dimensions.items()
    )
    return referenced_ids.join(
        dimension_ids, ["column_name", "missing_id"], "left_anti"
    ).select(*referenced_ids.columns)


def _season_to_date_window(entity_col: str) -> WindowSpec:
    """Return a cumulative window over a driver's or team's season. Assumes one row per entity and race."""
    season_window = Window.partitionBy(entity_col, *SEASON_KEYS).orderBy(
        "round", "race_id"
    )
    return season_window.rowsBetween(Window.unboundedPreceding, 0)


def build_driver_reconciliation(data: Championship) -> DataFrame:
    """Return ``scored``, ``won`` and the published totals per known race and driver, using the latest records."""
    # Each source has its own id column. It is null in rows from the other two, so max_by ignores those rows.
    records = union_all(
        [
            data.typed("race_results").select(
                *ENTRY_KEYS, "result_id", "points", is_win().alias("won")
            ),
            data.typed("sprint_results").selectExpr(
                *ENTRY_KEYS, "result_id AS sprint_id", "points"
            ),
            data.typed("driver_standings").select(
                *ENTRY_KEYS, "driver_standing_id", "points", "wins"
            ),
        ]
    )
    race_totals = records.groupBy(ENTRY_KEYS).agg(
        F.expr(
            "zeroifnull(max_by(points, result_id)) + zeroifnull(max_by(points, sprint_id)) AS scored"
        ),
        F.expr("max_by(won, result_id) AS won"),
        F.expr("max_by(points, driver_standing_id) AS published_points"),
        F.expr("max_by(wins, driver_standing_id) AS published_wins"),
    )
    return race_totals.join(
        data.races.select("race_id", *SEASON_KEYS, "round"), "race_id"
    )


def standings_reconciliation(
    spark: SparkSession, data_dir: str, tolerance: float = 0.001
) -> DataFrame:
    """Find published driver standings that differ from the season-to-date totals of race and sprint results."""
    season_window = _season_to_date_window("driver_id")
    comparison = build_driver_reconciliation(Championship.read(spark, data_dir)).select(
        *ENTRY_KEYS,
        *SEASON_KEYS,
        "published_points",
        F.sum("scored").over(season_window).alias("computed_points"),
        "published_wins",
        F.count_if("won").over(season_window).alias("computed_wins"),
    )
    difference = F.expr(
        "greatest(abs(published_points - computed_points), abs(published_wins - computed_wins))"
    )
    return comparison.filter(difference > tolerance)


def constructor_standings_reconciliation(
    spark: SparkSession, data_dir: str, tolerance: float = 0.001
) -> DataFrame:
    """Find published team standings whose points differ from the season-to-date total of the team's results.

    Uses the latest version of each result and standing, and includes sprint points.
    """
    data = Championship.read(spark, data_dir)
    team_race_keys = ["race_id", "constructor_id"]
    records = union_all(
        [
            data.race_and_sprint_results().selectExpr(
                *team_race_keys, "points AS scored"
            ),
            data.typed("constructor_standings").select(
                *team_race_keys, "constructor_standing_id", "points"
            ),
        ]
    )
    race_totals = records.groupBy(team_race_keys).agg(
        F.expr("zeroifnull(sum(scored)) AS scored"),
        F.expr("max_by(points, constructor_standing_id) AS published_points"),
    )
    computed_points = (
        F.sum("scored")
        .over(_season_to_date_window("constructor_id"))
        .alias("computed_points")
    )
    comparison = race_totals.join(data.races, "race_id").select(
        *team_race_keys, *SEASON_KEYS, "published_points", computed_points
    )
    return comparison.filter(
        F.expr("abs(published_points - computed_points)") > tolerance
    )


def race_coverage_audit(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find in-scope races missing results or either kind of standings, which chart as empty frames or flat lines."""
    data = Championship.read(spark, data_dir, scope)
    facts = union_all(
        data.tables[table].select("race_id", F.lit(table).alias("feed"))
        for table in DASHBOARD_FACTS
    )
    count_aggs = (
        F.count_if(F.col("feed") == table).alias(table) for table in DASHBOARD_FACTS
    )
    races = data.calendar.join(
        facts.groupBy("race_id").agg(*count_aggs), "race_id", "left"
    ).fillna(0, DASHBOARD_FACTS)
    return races.filter(F.least(*DASHBOARD_FACTS) == 0).select(
        "race_id", *SEASON_KEYS, "round", *DASHBOARD_FACTS
    )


def race_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find results whose stated milliseconds differ from their parsed time, or from the winner's time plus their gap."""
    results = Championship.read(spark, data_dir).race_and_sprint_results(
        own_ms=duration_ms("time"),
        gap_ms=gap_ms("time"),
        stated_ms=number("milliseconds"),
    )
    id_cols = ["source", "result_id", *ENTRY_KEYS]
    timed_results = results.filter("coalesce(own_ms, gap_ms) IS NOT NULL")
    timed_results = stage(
        timed_results.select(*id_cols, "own_ms", "gap_ms", "stated_ms")
    )
    comparison = with_group_aggregates(
        timed_results, ["race_id", "source"], F.expr("min(own_ms) AS base_ms")
    ).selectExpr(
        *id_cols, "coalesce(own_ms, base_ms + gap_ms) AS implied_ms", "stated_ms"
    )
    return comparison.filter("implied_ms != stated_ms")


def namesake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find driver and team names shared by multiple ids, which the charts merge or overwrite."""
    data = Championship.read(spark, data_dir)
    drivers = data.drivers.selectExpr(
        "'driver' AS kind", "driver AS name", "driver_id AS id", "nationality"
    )
    teams = data.teams.select(
        F.lit("constructor"),
        "constructor",
        "constructor_id",
        unmarked("constructor_nat"),
    )
    by_nationality = (
        drivers.union(teams)
        .filter("name IS NOT NULL")
        .groupBy("kind", "name", "nationality")
        .agg(F.expr("collect_list(id) AS ids"))
    )
    names = by_nationality.groupBy("kind", "name").agg(
        F.expr("sum(size(ids)) AS id_count"),
        F.expr("sort_array(flatten(collect_list(ids))) AS ids"),
        F.expr("count(nationality) AS nationalities"),
    )
    return names.filter("id_count > 1")


def duplicate_driver_candidates(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Find possible duplicate drivers: pairs with the same birth date and names at most ``max_edits`` edits apart."""
    drivers = Championship.read(spark, data_dir).drivers.dropna(
        subset=["birth_date", "driver"]
    )
    names = pin(
        drivers.select("driver_id", "birth_date", match_name("driver").alias("name"))
    )
    pairs = find_similar_pairs(names, ["birth_date"], "driver_id", "name", max_edits)
    return pairs.selectExpr(
        "member_a AS driver_id_a", "member_b AS driver_id_b", "birth_date", "edits"
    )
