"""Test the physical plans that determine chart query cost at scale, with automatic broadcast joins disabled."""

import re

import pytest

from pitboard.plans import audits, careers, constructors, countries, drivers, sketches
from pitboard.plans.championship import Championship


def _build_rollup_summaries(spark, folder):
    return countries.build_season_summaries(
        countries.build_country_driver_stats(Championship.read(spark, folder))
    )


SINGLE_PASS_REPORTS = [
    (
        drivers.top_driver_season_points,
        "driver_standings",
        "driver_standing_id race_id driver_id points wins",
    ),
    (
        drivers.race_leaderboards,
        "driver_standings",
        "driver_standing_id race_id driver_id points wins",
    ),
    (
        constructors.top_constructor_season_wins,
        "race_results",
        "race_id driver_id constructor_id position",
    ),
    (
        countries.country_season_stats,
        "race_results",
        "race_id driver_id position points",
    ),
    (_build_rollup_summaries, "race_results", "race_id driver_id position points"),
    (countries.country_top_driver, "race_results", "race_id driver_id points"),
    (careers.podium_streaks, "race_results", "result_id race_id driver_id position"),
    (
        audits.standings_reconciliation,
        "race_results",
        "result_id race_id driver_id position points",
    ),
    (sketches.approx_frequent_constructors, "race_results", "race_id constructor_id"),
]


@pytest.fixture
def plan_of(small_sample, capsys):
    session = small_sample.spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")

    def explain(report):
        report(session, small_sample.folder).explain()
        return capsys.readouterr().out

    return explain


def _find_file_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


@pytest.mark.parametrize(("report", "table", "columns"), SINGLE_PASS_REPORTS)
def test_fact_table_is_scanned_once_with_column_pruning(
    plan_of, report, table, columns
):
    plan = plan_of(report)
    (scan,) = _find_file_scans(plan, table)
    assert re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2]) == columns.split()
    assert not re.search("CartesianProduct|NestedLoop|Broadcast|EvalPython", plan)


def test_year_filter_is_pushed_down_to_races_scan(plan_of):
    scans = _find_file_scans(plan_of(countries.country_season_stats), "races")
    assert scans and all(
        "GreaterThanOrEqual(year,2000), LessThanOrEqual(year,2024)" in scan
        for scan in scans
    )


def test_standings_from_other_seasons_are_filtered_before_shuffle(plan_of):
    lines = plan_of(drivers.race_leaderboards).splitlines()
    (scan,) = _find_file_scans("\n".join(lines), "driver_standings")
    depth, ancestors = scan.index("+-"), []
    for line in reversed(lines[: lines.index(scan)]):
        if (node := re.search("[+:]- ", line)) and node.start() < depth:
            depth = node.start()
            ancestors = [*ancestors, line[node.end() :]]
    assert (
        ancestors[0].startswith("Filter")
        and "xxhash64(race_id" in ancestors[0]
        and "Subquery" in ancestors[0]
    )
    assert ancestors[2].startswith("Exchange hashpartitioning(race_id")
    assert "GreaterThanOrEqual(race_id" in scan


def test_rollup_merges_stored_bitmaps_without_expanding_rows(plan_of):
    plan = plan_of(countries.country_rollup)
    assert (
        "bitmap_or_agg" in plan
        and "Expand" not in plan
        and not _find_file_scans(plan, "race_results")
    )


@pytest.mark.parametrize(
    "report", [drivers.race_leaderboards, drivers.final_driver_standings]
)
def test_top_k_limit_is_applied_before_shuffle(plan_of, report):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*Partial", plan_of(report)
    )


def test_results_are_aggregated_before_joining_drivers(plan_of):
    plan = plan_of(countries.country_total_stats)
    assert re.search(
        r"Exchange hashpartitioning\(driver_id#\w+, \d+\).*\n.*HashAggregate\(keys=\[year",
        plan,
    )


@pytest.mark.parametrize(
    "report",
    [careers.driver_team_spells, careers.podium_streaks, careers.driver_rolling_form],
)
def test_career_windows_and_aggregates_share_one_shuffle(plan_of, report):
    assert (
        len(re.findall(r"Exchange hashpartitioning\(driver_id", plan_of(report))) == 1
    )


def test_constructor_standings_are_not_shuffled_by_year_alone(plan_of):
    plan = plan_of(constructors.constructor_standings_as_of)
    assert "BroadcastHashJoin [year" in plan and not re.search(
        r"hashpartitioning\(year#\w+, \d+\)", plan
    )
