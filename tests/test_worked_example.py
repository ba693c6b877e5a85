"""End-to-end tests from CSV to dashboard JSON on a small championship with hand-computed expected results."""

import json
import shutil

import pytest

from pitboard import Scope
from pitboard.cli import main
from pitboard.jobs.dashboards import build_dashboard
from pitboard.plans.constructors import constructor_rank_history
from pitboard.plans.preparation_steps import eligibility_counts, season_results
from pitboard.sources.csv_records import CsvInputError
from tests.support.tables import Dataset

# Fictional drivers and teams in the format of a plain database export: camel-case headers, one series,
# and no IDs on results or standings, so file order breaks ties. Constructor 9 has no constructors row.
FILES = {
    "races": """raceId,year,round,name
        1,1999,1,Old GP
        11,2000,1,Alpha GP
        13,2000,2,Beta GP
        12,2000,3,São Gamma GP
        15,2010,1,Ghost GP
        21,2024,1,Delta GP
        22,2024,2,Empty GP
        31,2025,1,Future GP""",
    "drivers": r"""driverId,forename,surname,dob,nationality
        1,Ana,Kos,1980-05-01,German
        2,Ben,Roy,1982-12-31,East German
        3,Cy,Teen,1983-01-01,British
        4,Dee,Núñez,\N,Spanish
        5,Eli,Wu,not-a-date,Hong Kong""",
    "constructors": """constructorId,name,nationality
        1,Apex,British
        2,Bolt,Italian
        3,Comet,French""",
    "results": r"""raceId,driverId,constructorId,position,points
        1,1,1,1,10
        11,3,3,1,10
        11,1,1,2,6
        11,4,2,\N,\N
        13,2,2,1,10
        13,1,1,3,4
        12,5,1,1,10
        12,4,2,4,0.25
        21,3,9,1,25
        31,1,1,1,25""",
    "driver_standings": r"""raceId,driverId,points,wins
        11,3,10,1
        11,1,6,0
        13,1,10,0
        13,2,10,1
        12,1,12,0
        12,5,10,1
        12,4,\N,\N
        21,3,25,1
        21,3,24,1""",
    "constructor_standings": r"""raceId,constructorId,points,position
        11,9,12,1
        11,1,6,2
        13,2,10,1
        13,9,12,3
        12,1,20,1
        12,3,30,\N
        21,1,5,\N
        21,2,8,\N""",
}


@pytest.fixture(scope="module")
def csv_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("csv")
    for name, text in FILES.items():
        (folder / f"{name}.csv").write_text(
            "\n".join(map(str.strip, text.splitlines())), "utf-8"
        )
    return str(folder)


@pytest.fixture(scope="module")
def document(spark, csv_dir, tmp_path_factory):
    path = tmp_path_factory.mktemp("out") / "charts.json"
    build_dashboard(spark, csv_dir, str(path))
    return json.loads(path.read_text("utf-8"))


@pytest.fixture(scope="module")
def loaded(spark, csv_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    main(["ingest", csv_dir, folder])
    return Dataset(spark, folder)


def _to_tuples(records):
    return [tuple(record.values()) for record in records]


def test_seasons_come_from_the_calendar_with_inclusive_bounds(document):
    assert len(document) == 12
    assert (
        document["years"]
        == document["bump_years"]
        == document["anim_years"]
        == [2000, 2010, 2024]
    )


def test_final_points_are_selected_by_race_id_then_file_order(document):
    assert document["top_drivers"] == [
        "Cy Teen",
        "Ana Kos",
        "Ben Roy",
        "Eli Wu",
        "Dee Núñez",
    ]
    assert document["driver_points_season"] == {
        "Cy Teen": {"2024": 25},
        "Ana Kos": {"2000": 10},
        "Ben Roy": {"2000": 10},
        "Eli Wu": {"2000": 10},
        "Dee Núñez": {"2000": 0},
    }


def test_wins_exclude_underage_drivers_and_unknown_constructors(document):
    assert document["top_constructors"] == ["Apex", "Bolt"]
    assert document["constructor_wins"] == {"Apex": {"2000": 1}, "Bolt": {"2000": 1}}


def test_choropleth_merges_demonyms_rounds_half_to_even_and_omits_zero_counts(document):
    assert document["choropleth_data"] == {
        "2000": {
            "points": {"DEU": 20, "ESP": 0.2},
            "wins": {"DEU": 1},
            "drivers": {"DEU": 2, "ESP": 1},
            "podiums": {"DEU": 3},
        },
        "2010": {"points": {}, "wins": {}, "drivers": {}, "podiums": {}},
        "2024": {
            "points": {"GBR": 25},
            "wins": {"GBR": 1},
            "drivers": {"GBR": 1},
            "podiums": {"GBR": 1},
        },
    }
    assert document["choropleth_total"]["points"] == {"DEU": 20, "ESP": 0.2, "GBR": 25}
    assert document["choropleth_top_driver"] == {
        "DEU": {"driver": "Ana Kos", "points": 10},
        "ESP": {"driver": "Dee Núñez", "points": 0.25},
        "GBR": {"driver": "Cy Teen", "points": 25},
    }


def test_ranks_are_forward_filled_and_unknown_constructor_leaves_gap(document):
    assert {
        year: _to_tuples(records) for year, records in document["bump_data"].items()
    } == {
        "2000": [
            ("Apex", 1, 2, 6),
            ("Bolt", 2, 1, 10),
            ("Apex", 2, 2, 6),
            ("Apex", 3, 1, 20),
            ("Bolt", 3, 2, 10),
            ("Comet", 3, 4, 30),
        ],
        "2010": [],
        "2024": [
            ("Bolt", 1, 1, 8),
            ("Apex", 1, 2, 5),
            ("Bolt", 2, 1, 8),
            ("Apex", 2, 2, 5),
        ],
    }


def test_leaderboards_keep_duplicates_and_do_not_forward_fill(document):
    races = [race for season in document["animation_data"].values() for race in season]
    assert [
        (race["round"], race["race"], _to_tuples(race["standings"])) for race in races
    ] == [
        (1, "Alpha GP", [("Ana Kos", 6, 0)]),
        (2, "Beta GP", [("Ana Kos", 10, 0), ("Ben Roy", 10, 1)]),
        (
            3,
            "São Gamma GP",
            [("Ana Kos", 12, 0), ("Eli Wu", 10, 1), ("Dee Núñez", 0, 0)],
        ),
        (1, "Ghost GP", []),
        (1, "Delta GP", [("Cy Teen", 25, 1), ("Cy Teen", 24, 1)]),
        (2, "Empty GP", []),
    ]


def test_age_is_a_difference_of_calendar_years(loaded):
    assert loaded.run(eligibility_counts) == [{"rows_before": 8, "rows_after": 7}]
    assert sorted(
        row["driver_id"] for row in loaded.run(season_results, year=2000)
    ) == [1, 1, 2, 4, 4, 5]


def test_final_position_tie_is_broken_by_file_order_not_points(loaded):
    rows = loaded.run(constructor_rank_history, scope=Scope(top_n=1))
    actual = sorted(
        (row["year"], row["round"], row["rank"], row["constructor"]) for row in rows
    )
    assert actual == [
        (2000, 2, 1, "Bolt"),
        (2000, 3, 1, "Bolt"),
        (2024, 1, 1, "Bolt"),
        (2024, 2, 1, "Bolt"),
    ]


def test_rejects_duplicate_race_id(spark, csv_dir, tmp_path):
    shutil.copytree(csv_dir, tmp_path / "csv")
    with open(tmp_path / "csv" / "races.csv", "a", encoding="utf-8") as races_file:
        races_file.write("\n11,2000,1,Alpha GP")
    with pytest.raises(CsvInputError, match="lists race_id 11 more than once"):
        build_dashboard(spark, str(tmp_path / "csv"), str(tmp_path / "charts.json"))


def test_cli_applies_year_range_and_min_age(spark, csv_dir, tmp_path):
    path = tmp_path / "charts.json"
    main(
        [
            "dashboard",
            csv_dir,
            str(path),
            "--first-year",
            "1999",
            "--last-year",
            "2000",
            "--min-age",
            "17",
        ]
    )
    document = json.loads(path.read_text("utf-8"))
    assert document["constructor_wins"] == {
        "Apex": {"1999": 1, "2000": 1},
        "Bolt": {"2000": 1},
        "Comet": {"2000": 1},
    }


def test_cli_writes_and_prints_report(loaded, tmp_path, capsys):
    main(
        [
            "run",
            "top_drivers",
            loaded.folder,
            "--output-dir",
            str(tmp_path),
            "--top-n",
            "2",
        ]
    )
    assert "Cy Teen" in capsys.readouterr().out
    assert loaded.spark.read.parquet(str(tmp_path / "top_drivers.parquet")).count() == 2


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["run", "no_such_report", "."], "there is no report"),
        (["run", "podium_streaks", ".", "--min-age", "21"], "takes no scope options"),
        (["run", "top_drivers", ".", "--first-year", "2030"], "lies after last_year"),
        (
            ["dashboard", "/no/such/folder", "out.json"],
            "no CSV input for table 'races'",
        ),
    ],
)
def test_cli_reports_invalid_arguments(spark, arguments, message, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
    assert message in capsys.readouterr().err
