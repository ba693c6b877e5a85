"""Check reports against hand-calculated results for small synthetic seasons, including ties and corrections."""

import json
from collections import Counter
from datetime import date, datetime, timezone
from itertools import product

import pytest

from pitboard import Scope
from pitboard.cli import main
from pitboard.jobs import repairs
from pitboard.jobs.ingest import export_csv
from pitboard.models.title_odds import season_title_odds
from pitboard.plans import audits, careers, chart_steps, seasons
from tests.support.tables import Dataset, write_tables


def _make_rows(columns, *values):
    """Build row dicts with sequential record IDs in input order."""
    id_columns = ("result_id", "driver_standing_id", "constructor_standing_id")
    return [
        dict.fromkeys(id_columns, id_) | dict(zip(columns.split(), row))
        for id_, row in enumerate(values, 1)
    ]


def _make_races(*values):
    return _make_rows("race_id series_id year round", *values)


def _run_report(dataset, report, **options):
    return Counter(tuple(row.values()) for row in dataset.run(report, **options))


def _to_multiset(*rows):
    return Counter(rows)


@pytest.fixture(scope="module")
def two_seasons(spark, tmp_path_factory):
    """Build a two-season dataset.

    The 2020 race order is 14, 11, 12, 13, and the cumulative race points of drivers 1 and 2 are
    10:6, 16:18, 26:19, 32:23. They are tied in 2021.
    """
    results = _make_rows(
        "race_id driver_id constructor_id position points",
        *[(14, 1, 7, "1", "10"), (14, 2, 7, "2", "6")],
        *[(11, 1, 7, "1", "10"), (11, 2, 7, "1", "12"), (11, 1, 7, "2", "6")],
        *[(12, 1, 7, "1", "10"), (12, 2, 7, "6", "1")],
        *[(13, 1, 7, "2", "6"), (13, 2, 7, "3", "4"), (13, 3, 8, "R", "junk")],
        *[(21, 2, 7, "3", "5"), (21, 1, 7, "\\N", "5")],
        (99, 3, 8, "1", "500"),
    )
    folder = write_tables(
        tmp_path_factory.mktemp("two_seasons"),
        races=_make_races(
            (14, 1, 2020, 1),
            (11, 1, 2020, 2),
            (12, 1, 2020, 2),
            (13, 1, 2020, 3),
            (21, 1, 2021, 1),
        ),
        race_results=results,
        sprint_results=_make_rows(
            "race_id driver_id constructor_id position points", (11, 2, 7, "1", "3")
        ),
        driver_standings=_make_rows(
            "race_id driver_id points wins",
            *[
                (14, 1, "99", "9"),
                (14, 1, "10.0005", "1"),
                (11, 2, "21", "2"),
                (12, 1, "20", "2"),
                (12, 4, "1", "x"),
            ],
        ),
        constructor_standings=_make_rows(
            "race_id constructor_id points",
            (14, 7, "16"),
            (11, 7, "34"),
            (13, 8, "\\N"),
        ),
        constructors=_make_rows("constructor_id name", (7, "Bolt")),
    )
    return Dataset(spark, folder)


def test_title_fights(two_seasons):
    assert _run_report(two_seasons, seasons.season_title_fights) == _to_multiset(
        (1, 2020, 4, 1, 32, 2, 9, 2, 3), (1, 2021, 1, 1, 5, 2, 0, 0, 1)
    )


def test_title_is_clinched_only_when_lead_exceeds_remaining_points(two_seasons):
    assert _run_report(two_seasons, seasons.title_clinch_round) == _to_multiset(
        (1, 2020, 1, 12, 2, 1, 7, 6), (1, 2021, 1, *[None] * 5)
    )


def test_podium_streak_ends_on_unclassified_finish_and_needs_more_than_two_podiums(
    two_seasons,
):
    assert _run_report(two_seasons, careers.podium_streaks) == _to_multiset(
        (1, 1, 14, 13, 4, 2, False)
    )


def test_reconciliations_count_sprint_points_but_not_sprint_wins(two_seasons):
    assert _run_report(two_seasons, audits.standings_reconciliation) == _to_multiset(
        (11, 2, 1, 2020, 21, 21, 2, 1),
        (12, 1, 1, 2020, 20, 26, 2, 2),
        (12, 4, 1, 2020, 1, 0, 0, 0),
    )
    assert _run_report(
        two_seasons, audits.constructor_standings_reconciliation
    ) == _to_multiset((11, 7, 1, 2020, 34, 37))


def test_missing_standings_are_backfilled_from_last_published_standing(
    two_seasons, tmp_path
):
    for _ in range(2):
        rows = _run_report(
            two_seasons, repairs.driver_standings_backfill, output_dir=str(tmp_path)
        )
    assert Counter(
        row[3:] for row in rows.elements() if row[1] == 2020 and row[4] != 1
    ) == _to_multiset(
        *[
            (14, 2, 6, 0, True, None),
            (11, 2, 21, 2, False, 11),
            (12, 2, 22, 2, True, 11),
            (13, 2, 26, 2, True, 11),
        ],
        *[(13, 3, 0, 0, True, None), (12, 4, 1, 0, False, 12), (13, 4, 1, 0, True, 12)],
    )


def test_bump_chart_is_empty_for_season_without_standings(two_seasons):
    rows = two_seasons.run(chart_steps.bump_chart_lists)
    assert {row["year"]: len(row["records"]) for row in rows} == {2020: 3, 2021: 0}


def test_rescored_ties_are_broken_by_best_finishes_or_share_rank(spark, tmp_path):
    results = _make_rows(
        "race_id driver_id position points",
        *[
            (1, 1, "3", "4"),
            (2, 1, "5", "2"),
            (1, 2, "1", "6"),
            (2, 3, "3", "9"),
            (1, 3, "5", "0"),
            (2, 4, "2.5", "1"),
        ],
    )
    races = _make_races((1, 1, 2020, 1), (2, 1, 2020, 2))
    dataset = Dataset(spark, write_tables(tmp_path, races=races, race_results=results))
    assert _run_report(dataset, seasons.rescored_season_tables) == _to_multiset(
        (1, 2020, 1, 6, 25, 2, 2),
        (1, 2020, 2, 6, 25, 2, 1),
        (1, 2020, 3, 9, 25, 1, 2),
        (1, 2020, 4, 1, 0, 4, 4),
    )


def test_gaps_are_relative_to_fastest_current_time_per_race_and_type(spark, tmp_path):
    columns = "race_id driver_id time milliseconds"
    results = _make_rows(
        columns,
        *[
            (1, 1, "50.000", "1"),
            (1, 1, "1:00.000", "60000"),
            (1, 2, "1:00:00.000", "7"),
            (1, 3, "+1.500", "61500"),
        ],
        *[
            (1, 4, "+1:00.001", "120000"),
            (1, 5, "+1 Lap", "9"),
            (1, 6, "+2.000", "\\N"),
            (2, 1, "+1.000", "5"),
        ],
    )
    sprints = _make_rows(columns, (1, 1, "9.000", "9000"), (1, 2, "+1.000", "61000"))
    dataset = Dataset(
        spark, write_tables(tmp_path, race_results=results, sprint_results=sprints)
    )
    assert _run_report(dataset, audits.race_time_audit) == _to_multiset(
        ("race", 3, 1, 2, 3_600_000, 7),
        ("race", 5, 1, 4, 120_001, 120_000),
        ("sprint", 2, 1, 2, 10_000, 61_000),
    )


def test_stddev_is_numerically_stable_for_large_points(spark, tmp_path):
    points = ["1000000001", "1000000002", "1000000003", "1e155", "1e155"]
    folder = write_tables(
        tmp_path,
        races=_make_races((1, 1, 2020, 1)),
        drivers=_make_rows("driver_id dob", *((id_, "2000-01-01") for id_ in range(3))),
        race_results=_make_rows(
            "race_id driver_id points", *((1, *entry) for entry in enumerate(points))
        ),
    )
    curve = Dataset(spark, folder).run(careers.age_performance_curve)
    assert {row["age"]: row["stddev_points"] for row in curve} == {20: 1, None: 0}


def test_chart_steps_return_rows_in_sorted_order(any_spark, tmp_path):
    drivers = [
        (1, "Cy", "Thai", "5"),
        (2, "Al", "Thai", "5"),
        (3, "Bo", "Thai", "9"),
        (4, "Di", "Danish", "1"),
    ]
    folder = write_tables(
        tmp_path,
        races=_make_races(
            *((year, 1, year, 1) for year in (2010, 2024, 2003, 2025, 2015, 2001, 2007))
        ),
        drivers=_make_rows(
            "driver_id forename nationality surname",
            *((*driver[:3], "X") for driver in drivers),
        ),
        race_results=_make_rows(
            "race_id driver_id points",
            *((2010, driver[0], driver[3]) for driver in drivers),
        ),
    )
    dataset = Dataset(any_spark, folder)
    assert [row["year"] for row in dataset.run(chart_steps.recent_seasons)] == [
        2003,
        2007,
        2010,
        2015,
        2024,
    ]
    scorers = dataset.run(chart_steps.country_scorers_in_order)
    assert [row["driver"] for row in scorers] == ["Di X", "Bo X", "Al X", "Cy X"]


def test_audit_and_dashboard_support_alternative_birth_date_formats(spark, tmp_path):
    dates = [
        "2005-03-01",
        "2005/03/01",
        "01/03/2005",
        "01/03/1990",
        "2005/02/30",
        " 2005/03/01",
    ]
    folder = write_tables(
        tmp_path / "tables",
        races=_make_races((1, 1, 2020, 1)),
        drivers=_make_rows(
            "driver_id dob forename surname",
            *((id_, dob, "No", str(id_)) for id_, dob in enumerate(dates)),
        ),
        driver_standings=_make_rows(
            "race_id driver_id", *((1, id_) for id_ in range(6))
        ),
    )
    birth_date = date(2005, 3, 1)
    assert _run_report(
        Dataset(spark, folder), audits.birth_date_recovery
    ) == _to_multiset(
        *[
            (0, "yyyy-MM-dd", birth_date, 0, 1, False),
            (1, "yyyy/MM/dd", birth_date, 0, 1, True),
        ],
        *[
            (2, "dd/MM/yyyy", birth_date, 0, 1, True),
            (3, "dd/MM/yyyy", date(1990, 3, 1), 0, 0, False),
        ],
        *[(4, None, None, 0, 0, False), (5, None, None, 0, 0, False)],
    )
    export_csv(spark, folder, str(tmp_path))
    main(
        [
            "dashboard",
            str(tmp_path),
            str(tmp_path / "out.json"),
            "--birth-date-formats",
            "yyyy-MM-dd,yyyy/MM/dd",
        ]
    )
    assert json.loads((tmp_path / "out.json").read_text())["top_drivers"] == [
        "No 2",
        "No 3",
        "No 4",
        "No 5",
    ]
    with pytest.raises(ValueError, match="unknown field 'yy'"):
        Scope(birth_date_formats=("d MMM yy",))


def test_transitive_fuzzy_name_matches_merge_into_one_driver(spark, tmp_path):
    names = [
        (5, "Karlsson", "?"),
        (6, "Karlssonxx", "Thai"),
        (7, "Karlssonxxyy", "Irish"),
        (8, "Karlsson", None),
    ]
    drivers = [(*row, "Bo", "1990-01-01") for row in names] + [
        (9, "Karlsson", None, "Bo", "1990-01-02")
    ]
    results = [(1, 5, "1"), (1, 7, "2"), (2, 6, "4"), (2, 6, "x"), (2, 99, "8")]
    folder = write_tables(
        tmp_path / "tables",
        drivers=_make_rows("driver_id surname nationality forename dob", *drivers),
        race_results=_make_rows("race_id driver_id points", *results),
        driver_standings=_make_rows("race_id driver_id", (1, 8)),
    )
    dataset = Dataset(spark, folder)
    merged_drivers = dataset.run(
        repairs.driver_identity_merge, output_dir=str(tmp_path)
    )
    assert sorted(tuple(row.values()) for row in merged_drivers) == [
        (5, [5, 6, 7, 8], "Bo Karlsson", "THA", 4, 0, 1, 7, 1),
        (9, [9], "Bo Karlsson", None, 0, 0, 0, 0, 0),
    ]
    merged_results = Dataset(spark, f"{tmp_path}/merged").raw("race_results")
    assert Counter(
        (row["original_driver_id"], row["driver_id"]) for row in merged_results
    ) == _to_multiset((5, 5), (7, 5), (6, 5), (6, 5), (99, 99))


def test_revision_history_versions_only_effective_rows_with_changed_values(
    any_spark, tmp_path
):
    may_1, may_2, may_3 = (
        datetime(2020, 5, day, tzinfo=timezone.utc) for day in (1, 2, 3)
    )
    revisions = [("3", None), ("9", may_3), ("3.0", may_1), ("4", may_2), ("5", may_2)]
    results = _make_rows(
        "race_id driver_id constructor_id points published_at",
        *((1, 1, 7, *row) for row in revisions),
    )
    dataset = Dataset(any_spark, write_tables(tmp_path, race_results=results * 2))
    assert _run_report(dataset, repairs.results_revision_history) == _to_multiset(
        (1, 1, 1, 1, 7, None, 3, None, may_2, None),
        (1, 1, 2, 5, 7, None, 5, may_2, None, 2),
    )


def test_title_odds_approximate_exhaustive_enumeration(any_spark, tmp_path):
    early_races = [{1: 10, 2: 6, 3: 0, 4: 10}, {2: 9, 3: 1}, {1: 6, 2: 2, 3: 12, 4: 6}]
    entries = [
        (race, *entry)
        for race, points in enumerate(early_races)
        for entry in points.items()
    ] + [(8, 3, 999)]
    folder = write_tables(
        tmp_path,
        races=_make_races(
            *((race, 1, 2020, race) for race in range(9)), (20, 2, 2020, 1)
        ),
        race_results=_make_rows(
            "race_id driver_id points",
            *((*entry[:2], str(entry[2])) for entry in entries),
            (20, 1, "1"),
        ),
    )
    title_counts = Counter(
        min(
            range(1, 5),
            key=lambda driver: (
                -sum(race.get(driver, 0) for race in [*early_races, *remaining]),
                driver,
            ),
        )
        for remaining in product(early_races, repeat=5)
    )
    odds = {
        row["driver_id"]: row
        for row in Dataset(any_spark, folder).run(season_title_odds)
    }
    assert {
        id_: (row["early_points"], row["races_left"]) for id_, row in odds.items()
    } == {1: (16, 5), 2: (17, 5), 3: (13, 5), 4: (16, 5)}
    probabilities = [odds[id_]["title_chance"] for id_ in range(1, 5)]
    assert probabilities == pytest.approx(
        [title_counts[id_] / 3**5 for id_ in range(1, 5)], abs=0.02
    )
    assert probabilities[3] == 0 and sum(probabilities) == pytest.approx(1)


def test_title_odds_and_identity_merge_return_no_rows_for_empty_input(empty):
    assert (
        empty.run(season_title_odds) == empty.run(repairs.driver_identity_merge) == []
    )
