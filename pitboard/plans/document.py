"""The dashboard document: all chart data as one JSON object with twelve keys.

Eleven keys are bounded in size by the number of seasons, rounds, countries and top-N entries. The twelfth,
``animation_data``, lists every recent race and grows with the data. A document is therefore never held
in memory as a single value. It is a DataFrame of text lines that are built, written and read in parallel::

    {"years":[...], ... ,"animation_data":{           header, containing the bounded keys
    "2023":[{"round":1,"race":...,"standings":[...]}  first race of the first season
    ,{"round":2, ... }                                any other race
    ],"2024":[{"round":1, ... }                       first race of a later season
    ]}}                                               footer
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitboard.functions.nesting import select_struct_fields, collect_sorted_structs
from pitboard.functions.rules import is_win
from pitboard.operators.combine import union_all
from pitboard.operators.scans import count_before, prefix_scan_by_block
from pitboard.plans.calendars import get_animated_seasons
from pitboard.plans.championship import POOLED, Championship
from pitboard.plans.constructors import get_top_teams, build_rank_history
from pitboard.plans.countries import (
    METRICS,
    compute_season_metrics,
    aggregate_driver_seasons,
    top_scorers,
    compute_total_metrics,
)
from pitboard.plans.drivers import (
    get_leaders_per_race,
    get_season_finals,
    get_top_drivers_from_finals,
)
from pitboard.sources.json_files import flatten_json
from pitboard.sources.workspace import run_concurrently, run_in_background, pin

# Sort keys for a document's lines.
LINE_ORDER = ("part", "year", "round", "race_id")

_HEAD, _RACES, _TAIL = range(3)
_KEEP_NULLS = {"ignoreNullFields": "false"}
# Maximum JSON nesting depth within a single line.
_LINE_DEPTH = 4
# Suffix of the header line, which opens the animation_data object.
_OPEN_ANIMATION = ',"animation_data":{'


def _map_layers_sql(countries: str) -> str:
    """Build SQL for the four choropleth layers. The wins and podiums layers omit countries with a zero count."""
    points, wins, drivers, podiums = (
        f"map_from_arrays({countries}.iso3, {countries}.{name})" for name in METRICS
    )
    return f"""struct(
        {points} AS points, map_filter({wins}, (code, count) -> count > 0) AS wins,
        {drivers} AS drivers, map_filter({podiums}, (code, count) -> count > 0) AS podiums)"""


def _season_map_sql(section: str, value_sql: str) -> str:
    """Build SQL that maps every season, including empty ones, to ``value_sql`` evaluated over its ``records``."""
    by_season = f"transform(seasons, season -> filter({section}, record -> record.year = season.year))"
    return (
        f"map_from_arrays(seasons.year, transform({by_season}, records -> {value_sql}))"
    )


# SQL expression for each header key, evaluated over the sorted record arrays of the sections built below.
_BOUNDED_KEYS = {
    "years": "seasons.year",
    "top_drivers": "drivers.driver",
    "driver_points_season": (
        "map_from_arrays(drivers.driver, transform(drivers.finals, s -> map_from_arrays(s.year, s.points)))"
    ),
    "top_constructors": "teams.constructor",
    "constructor_wins": "map_from_arrays(teams.constructor, transform(teams.wins_by_year, s -> map_from_entries(s)))",
    "choropleth_data": _season_map_sql("country_seasons", _map_layers_sql("records")),
    "choropleth_total": _map_layers_sql("country_totals"),
    "choropleth_top_driver": "map_from_entries(top_scorers)",
    "bump_data": _season_map_sql("bumps", "transform(records, record -> record.shown)"),
    "bump_years": "seasons.year",
    "anim_years": "filter(seasons, season -> season.is_recent).year",
}


class SeasonFacts(NamedTuple):
    """Aggregated results and standings needed to build a document. Each season is independent of the others.

    ``tallies`` holds driver stats, with wins split by team; ``finals`` the final driver standings;
    ``bumps`` the bump chart rows; and ``boards`` the leaderboard (``standings``) after each animated race.
    """

    tallies: DataFrame
    finals: DataFrame
    bumps: DataFrame
    boards: DataFrame


def season_facts(
    data: Championship, by: Sequence[str], animated_seasons: DataFrame
) -> SeasonFacts:
    """Build the season aggregates, with leaderboards for ``animated_seasons``. Each fact table is scanned once."""
    final_standings, leaderboards = _build_finals_and_leaderboards(
        data, by, animated_seasons
    )
    return SeasonFacts(
        _build_driver_stats(data, by),
        final_standings,
        _build_bump_chart_rows(data, by),
        leaderboards,
    )


def _build_driver_stats(data: Championship, by: Sequence[str]) -> DataFrame:
    results = data.in_scope("race_results").withColumn(
        "constructor_id", F.when(is_win(), F.col("constructor_id"))
    )
    driver_stats = data.of_age(
        aggregate_driver_seasons(results, [*by, "constructor_id"])
    )
    return driver_stats.select(
        *by,
        "year",
        "driver_id",
        "driver",
        "iso3",
        "constructor_id",
        "points",
        "wins",
        "podiums",
    )


def _build_bump_chart_rows(data: Championship, by: Sequence[str]) -> DataFrame:
    return build_rank_history(data, by).drop("constructor_id")


def _build_finals_and_leaderboards(
    data: Championship, by: Sequence[str], animated_seasons: DataFrame
) -> tuple[DataFrame, DataFrame]:
    season_keys = [*by, "year"]
    top_n = data.scope.top_n
    animated_flags = _limit_if_pooled(
        animated_seasons.withColumn("is_animated", F.lit(True)), by
    )
    standings = data.in_scope("driver_standings").join(
        animated_flags, season_keys, "left"
    )
    standing_sql = "struct(race_id, ~driver_standing_id AS earliness, driver_standing_id, points, wins)"
    # Compute both outputs in one pass: keep all standings for animated seasons, otherwise only each driver's last.
    reduced = standings.groupBy(
        "driver_id",
        *season_keys,
        F.expr(f"if(is_animated, {standing_sql}, NULL) AS shown"),
    ).agg(
        F.expr(f"max({standing_sql}) AS standing"),
        F.expr(f"int(least(count_if(is_animated), {top_n})) AS places"),
    )
    reduced = pin(
        data.of_age(reduced).select(
            *season_keys, "driver_id", "driver", "standing.*", "places"
        )
    )
    leaders = get_leaders_per_race(
        reduced.withColumn("copy", F.expr("explode(array_repeat(0, places))")), top_n
    )
    leaderboard = select_struct_fields(
        collect_sorted_structs("rank", "driver", "points", "wins"),
        "driver",
        "points",
        "wins",
    )
    return (
        get_season_finals(reduced, by).select(
            *season_keys, "driver_id", "driver", "points", "wins"
        ),
        leaders.groupBy(*season_keys, "race_id").agg(leaderboard.alias("standings")),
    )


def build_document_lines(
    data: Championship, by: Sequence[str] = POOLED, facts: SeasonFacts | None = None
) -> DataFrame:
    """Build the text lines (``line``) of a single pooled document, or of one document per ``by`` group.

    If ``facts`` is provided, only the calendar and teams are read from ``data``.
    """
    spark = data.calendar.sparkSession
    await_seasons = run_in_background(
        spark, lambda: pin(_build_season_metadata(data, by))
    )

    def get_finals_and_leaderboards() -> tuple[DataFrame, DataFrame]:
        return (
            (facts.finals, facts.boards)
            if facts
            else _build_finals_and_leaderboards(
                data, by, get_animated_seasons(data, by)
            )
        )

    await_standings = run_in_background(spark, get_finals_and_leaderboards)
    section_builders = (
        lambda: _build_driver_section(await_standings()[0], data, by),
        lambda: _build_bump_section(
            facts.bumps if facts else _build_bump_chart_rows(data, by), by
        ),
        lambda: _build_result_sections(
            facts.tallies if facts else _build_driver_stats(data, by), data, by
        ),
    )

    def build_header_footer_lines() -> DataFrame:
        sections = run_concurrently(
            spark, lambda build: pin(build()), section_builders
        ).values()
        calendar = await_seasons().selectExpr(*by, "struct(year, is_recent) AS seasons")
        return _build_header_and_footer(union_all([*sections, calendar]), by)

    line_builders = build_header_footer_lines, lambda: _build_race_lines(
        await_standings()[1], await_seasons(), data, by
    )
    return union_all(
        run_concurrently(spark, lambda build: pin(build()), line_builders).values()
    )


def _limit_if_pooled(seasons: DataFrame, by: Sequence[str]) -> DataFrame:
    """Broadcast pooled seasons (at most one row per year). Per-series seasons are unbounded, so Spark decides by size."""
    return seasons if by else F.broadcast(seasons)


def _build_season_metadata(data: Championship, by: Sequence[str]) -> DataFrame:
    """Return each season's first race id, flagging the animated seasons and the earliest of them."""
    seasons = data.calendar.groupBy(*by, "year").agg(
        F.expr("min(struct(round, race_id)).race_id AS opener_id")
    )
    recency_window = Window.partitionBy(*by).orderBy(F.desc("year"))
    num_animated = data.scope.recent_seasons
    row_num = F.row_number().over(recency_window)
    is_first = (row_num == num_animated) | F.lead("year").over(recency_window).isNull()
    return seasons.withColumns(
        {
            "is_recent": row_num <= num_animated,
            "is_first": is_first & (row_num <= num_animated),
        }
    )


def _build_driver_section(
    final_standings: DataFrame, data: Championship, by: Sequence[str]
) -> DataFrame:
    # The chart is keyed by name: drivers who share one get their best rank and the lowest-ranked driver's points.
    by_name = (
        get_top_drivers_from_finals(final_standings, data.scope.top_n, by)
        .filter("driver IS NOT NULL")
        .groupBy(*by, "driver")
    )
    record = F.expr(
        "struct(min(rank) AS rank, driver, max_by(seasons, rank) AS finals) AS drivers"
    )
    return by_name.agg(record).drop("driver")


def _build_result_sections(
    driver_stats: DataFrame, data: Championship, by: Sequence[str]
) -> DataFrame:
    driver_stats = pin(driver_stats)
    winners = data.with_teams(driver_stats.filter("wins > 0")).filter(
        "constructor IS NOT NULL"
    )
    team_wins = winners.groupBy(*by, "constructor", "year").agg(
        F.expr("sum(wins) AS wins")
    )
    driver_stats = driver_stats.filter("iso3 IS NOT NULL")
    season_metrics = compute_season_metrics(driver_stats, by, split_by_team=True)
    return union_all(
        [
            get_top_teams(team_wins, data.scope.top_n, by).selectExpr(
                *by, "struct(rank, constructor, wins_by_year) AS teams"
            ),
            season_metrics.select(
                *by, F.struct("year", "iso3", *METRICS).alias("country_seasons")
            ),
            compute_total_metrics(driver_stats, by).select(
                *by, F.struct("iso3", *METRICS).alias("country_totals")
            ),
            top_scorers(driver_stats, by).selectExpr(
                *by, "struct(iso3, struct(driver, points)) AS top_scorers"
            ),
        ]
    )


def _build_bump_section(rank_history: DataFrame, by: Sequence[str]) -> DataFrame:
    record_sql = "struct(year, round, rank, struct(constructor, round, rank, points) AS shown) AS bumps"
    return rank_history.selectExpr(*by, record_sql)


def _build_header_and_footer(records: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build the header and footer lines. ``records`` has a struct column per section; each row populates one."""
    section_aggs = (
        F.expr(f"sort_array(collect_list({name})) AS {name}")
        for name in records.columns
        if name not in by
    )
    header_struct = F.struct(
        *(F.expr(value_sql).alias(key) for key, value_sql in _BOUNDED_KEYS.items())
    )
    header = F.regexp_replace(
        F.to_json(header_struct, _KEEP_NULLS), r"\}\z", _OPEN_ANIMATION
    )
    footer = F.expr("if(size(seasons) > 0, ']}}', '}}')")
    header_footer = (
        records.groupBy(*by)
        .agg(*section_aggs)
        .select(*by, header.alias("head"), footer.alias("tail"))
    )
    return header_footer.selectExpr(
        *by, f"stack(2, {_HEAD}, head, {_TAIL}, tail) AS (part, line)"
    )


def _build_race_lines(
    leaderboards: DataFrame, seasons: DataFrame, data: Championship, by: Sequence[str]
) -> DataFrame:
    seasons = _limit_if_pooled(seasons.filter("is_recent"), by)
    races = data.calendar.join(seasons, [*by, "year"]).join(
        leaderboards.select("race_id", "standings"), "race_id", "left"
    )

    prefix = F.expr(
        """if(race_id <=> opener_id, concat(if(is_first, '', '],'), '"', year, '":['), ',')"""
    )
    race_json = F.to_json(
        F.expr("struct(round, race, coalesce(standings, array()) AS standings)"),
        _KEEP_NULLS,
    )
    return races.withColumn("part", F.lit(_RACES)).select(
        *by, *LINE_ORDER, F.concat(prefix, race_json).alias("line")
    )


def _extract_line_json(lines: DataFrame) -> DataFrame:
    """Extract standalone JSON from each line into ``head`` (the bounded keys) or ``race`` (a single race)."""
    return lines.selectExpr(
        "*",
        f"if(startswith(value, '{{'), left(value, length(value) - {len(_OPEN_ANIMATION)}) || '}}', NULL) AS head",
        "if(instr(value, '{') > 1, substring(value, instr(value, '{')), NULL) AS race",
    )


def flatten_document(lines: DataFrame) -> DataFrame:
    """Flatten a single document, read with ``spark.read.text``, into one row per JSON leaf."""
    with_offsets = lines.selectExpr(
        "value",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
    )
    numbered = prefix_scan_by_block(
        with_offsets, [], "split", ["place"], number=count_before()
    )
    season_year = F.expr(
        """nullif(regexp_extract(value, '^(?:],)?"(-?[0-9]+)"'), '')"""
    )
    numbered = pin(numbered.select("value", "number", season_year.alias("year")))

    # A race's array index is its offset from its season's first line. Those lines are few enough to fit in one array.
    season_starts = (
        numbered.filter("year IS NOT NULL")
        .agg(F.collect_list(F.struct("number", "year")))
        .scalar()
    )
    fragments = _extract_line_json(
        numbered.withColumn("openings", season_starts)
    ).selectExpr(
        "array_max(filter(openings, line -> line.number <= number)) AS opening",
        "if(head IS NULL, concat_ws('/', '/animation_data', opening.year, number - opening.number), '') AS path",
        "coalesce(head, race, if(opening IS NULL, '{}', NULL)) AS json",
    )
    return flatten_json(fragments.filter("json IS NOT NULL"), _LINE_DEPTH)


def summarize_documents(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Summarize each document's lines for validation: its list fields, plus counts and point totals per section."""
    header_schema = """
        years array<int>, anim_years array<int>, top_drivers array<string>, top_constructors array<string>,
        choropleth_total struct<points: map<string, double>>, bump_data map<string, array<struct<points: double>>>"""
    parsed = _extract_line_json(lines).withColumns(
        {
            "head": F.from_json("head", header_schema, {"mode": "FAILFAST"}),
            "race": F.from_json(
                "race", "standings array<struct<points: double>>", {"mode": "FAILFAST"}
            ),
        }
    )
    with_points = parsed.selectExpr(
        "*",
        "map_values(head.choropleth_total.points) AS country_amounts",
        "flatten(map_values(head.bump_data)).points AS bump_amounts",
    )

    def sum_points(array_col: str) -> Column:
        return F.expr(
            f"zeroifnull(sum(aggregate({array_col}, 0D, (total, amount) -> total + amount)))"
        )

    list_keys = ("years", "anim_years", "top_drivers", "top_constructors")
    return with_points.groupBy(*by).agg(
        *(F.first(f"head.{key}", ignorenulls=True).alias(key) for key in list_keys),
        F.expr("max(array_size(country_amounts)) AS countries"),
        sum_points("country_amounts").alias("country_points"),
        F.expr("sum(array_size(bump_amounts)) AS bump_records"),
        sum_points("bump_amounts").alias("bump_points"),
        F.expr("count(race) AS animation_races"),
        sum_points("race.standings.points").alias("animation_points"),
    )
