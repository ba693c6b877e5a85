"""Generate a small championship dataset made up mostly of dirty data and edge cases.

All names and values are synthetic, and malformed values are intentional.
"""

from datetime import date, datetime, timedelta, timezone
from random import Random

from tests.support.tables import Row

_DIRTY_VALUES = [
    "\\N",
    "7\\N",
    None,
    "",
    "NaN",
    "n/a",
    "1d",
    "12,5",
    "R",
    "1e999",
    "\t3",
    "3\n",
    "Infinity",
]
_POINTS = [
    "0",
    "0",
    "1",
    "2",
    "5",
    "10",
    "10",
    "25",
    "-3",
    "-10",
    "0.25",
    ".5",
    "4.",
    " 6 ",
    "+8",
    "1e1",
    "-0",
]
_POSITIONS = [
    "1",
    "1",
    "1.0",
    "2",
    "2",
    "3",
    "03",
    "4",
    "5",
    "6",
    "9",
    "10",
    "11",
    "0",
    "-1",
    "2.5",
    "1000",
    "1e30",
]
_TIMES = [
    "1:30:00.000",
    "59:59.999",
    "99.000",
    "+1.500",
    "+1:01.000",
    "+1 lap",
    "1:60.000",
    "++1.500",
    "\\N",
    None,
]
_LAP_TIMES = [
    "1:20.000",
    "1:19.999",
    "1:19.000",
    "80.000",
    "59.123",
    "0.000",
    "1:00:00.000",
    "+1.000",
    "1.2.3",
    None,
]
_FORENAMES = [
    "Ana",
    "Ana",
    "ana",
    " Ana ",
    "José",
    "Jose\N{COMBINING ACUTE ACCENT}",
    "Σοφία",
    "Bo",
]
_FORENAMES += ["x\\Ny", None, "NA"]
_SURNAMES = [
    "Kos",
    "Kos",
    "Koss",
    "Kas",
    "Roy",
    "O'Neil, Jr.",
    'The "Ace"',
    "a/b~c",
    "Wu😀",
    "\\N",
    "",
]
_DOBS = ["1980-05-01"] * 6 + [
    "1982-12-31",
    "1983-01-01",
    "2004-02-29",
    "0001-01-01",
    "0000-01-01",
    "1999-02-30",
]
_DOBS += ["1980-5-1", "1980-05-01 ", "01/05/1980", "\\N", None]
_NATIONALITIES = ["British"] * 4 + [
    "German",
    "East German",
    "Thai",
    "british",
    "British ",
    "Atlantean",
    "\\N",
    None,
]
_LABELS = [
    "Apex",
    "Apex",
    "apex",
    "Apex ",
    "Bolt, Ltd.",
    'São "GP"',
    "a\r\nb",
    "{x}/~",
    "\\N",
    "null",
    "😀",
    "",
    None,
]
_YEARS = [1999, 2000, 2001, 2003, 2010, 2019, 2021, 2022, 2024, 2025]
_PUBLISH_DELAYS = [
    timedelta(minutes=minutes)
    for minutes in (0, 0, 29, 30, 60, 91, 48 * 60, 48 * 60 + 30, 10**6)
]
_PUBLISH_DELAYS += [
    timedelta(minutes=30, microseconds=1),
    timedelta(hours=48, microseconds=1),
]

_DRIVERS, _TEAMS = range(-2, 70), range(24)


def generate_messy_tables(seed: int) -> dict[str, list[Row]]:
    rng = Random(seed)
    races = _generate_races(rng)
    choice = rng.choice
    return {
        "races": races[2:],
        "drivers": [
            {
                "driver_id": driver_id,
                "forename": choice(_FORENAMES),
                "surname": choice(_SURNAMES),
                "dob": choice(_DOBS),
                "nationality": choice(_NATIONALITIES),
            }
            for driver_id in rng.sample(_DRIVERS, len(_DRIVERS) - 5)
        ],
        "constructors": [
            {
                "constructor_id": team_id,
                "name": choice([*_LABELS, f"Team {team_id}"]),
                "nationality": choice(_NATIONALITIES),
            }
            for team_id in rng.sample(_TEAMS, len(_TEAMS) - 2)
        ],
        "race_results": _assign_record_ids(
            rng, "result_id", _results(rng, races), copies=40
        ),
        "sprint_results": _assign_record_ids(
            rng, "result_id", _results(rng, races[::3]), copies=0
        ),
        "driver_standings": _assign_record_ids(
            rng, "driver_standing_id", _generate_standings(rng, races), copies=40
        ),
        "constructor_standings": _assign_record_ids(
            rng, "constructor_standing_id", _generate_standings(rng, races), copies=40
        ),
        "circuits": [
            {"circuit_id": index, "name": choice(_LABELS), "lat": lat, "lng": lng}
            for index, (lat, lng) in enumerate(
                [(10, 179.5), (10, -179.5), (90, 0), (-33, 18), (None, 5), (91, 5)]
            )
        ],
        "finish_statuses": [
            {"status_id": status_id, "status": choice(_LABELS)}
            for status_id in range(3)
        ],
    }


def _generate_races(rng: Random) -> list[Row]:
    seasons = [(1, year) for year in _YEARS] + [
        (2, 2000),
        (2, 2022),
        (3, 2024),
        (4, 2025),
        (5, 2010),
        (-6, 2019),
    ]
    races = [
        {
            "series_id": series_id,
            "year": year,
            "round": rng.randint(1, 7),
            "circuit_id": rng.randrange(7),
            "name": rng.choice(_LABELS),
            "race_date": rng.choice(
                [None, *(date(year, month, 1) for month in range(3, 9))]
            ),
        }
        for series_id, year in seasons
        for _ in range(rng.choice([1, 3, 5, 9, 12]))
    ]
    rng.shuffle(races)
    return [race | {"race_id": index * 1000 - 3000} for index, race in enumerate(races)]


def _held(rng: Random, races: list[Row]) -> list[tuple[Row, int]]:
    """Return one (race, driver_id) pair per row to generate. 2010 has no rows, and series 3 has its own drivers."""
    entries = []
    for race in races:
        offset = _YEARS.index(race["year"]) * 4
        driver_pool = (
            _DRIVERS[-12:] if race["series_id"] == 3 else _DRIVERS[offset : offset + 16]
        )
        num_entries = 0 if race["year"] == 2010 else rng.choice([0, 1, 2, 3, 8, 14, 25])
        entries += [(race, rng.choice(driver_pool)) for _ in range(num_entries)]
    return entries


def _generate_cell(rng: Random, typical_values: list[str]) -> str | None:
    return rng.choice(_DIRTY_VALUES if rng.random() < 0.15 else typical_values)


def _generate_published_at(rng: Random, race: Row) -> datetime | None:
    midnight = datetime(
        rng.choice([race["year"]] * 30 + [1969]), 7, race["round"], tzinfo=timezone.utc
    )
    return None if rng.random() < 0.05 else midnight + rng.choice(_PUBLISH_DELAYS)


def _results(rng: Random, races: list[Row]) -> list[Row]:
    return [
        {
            "race_id": race["race_id"],
            "driver_id": driver_id,
            "constructor_id": rng.choice(
                [0, driver_id // 2 % 24, driver_id // 2 % 24, rng.choice(_TEAMS)]
            ),
            "grid": rng.choice([None, -1, 0, 1, 1, 2, 3, 12]),
            "position": _generate_cell(rng, _POSITIONS),
            "position_text": rng.choice(["1", "7", "R", "R", "r", "D", None]),
            "points": _generate_cell(rng, _POINTS),
            "laps": rng.choice([None, 0, 50, 2**31 - 1]),
            "time": rng.choice(_TIMES),
            "milliseconds": _generate_cell(
                rng, ["5400000", "99000", "100500", "1.005e5"]
            ),
            "fastest_lap_time": rng.choice(_LAP_TIMES),
            "status_id": rng.randrange(4),
            "published_at": _generate_published_at(rng, race),
        }
        for race, driver_id in _held(rng, races)
    ]


def _generate_standings(rng: Random, races: list[Row]) -> list[Row]:
    return [
        {
            "race_id": race["race_id"],
            "driver_id": driver_id,
            "constructor_id": rng.choice(_TEAMS),
            "points": _generate_cell(rng, _POINTS),
            "wins": _generate_cell(rng, ["0", "1", "1.0", "2"]),
            "position": (
                "\\N"
                if race["year"] == 2001 or rng.random() < 0.4
                else _generate_cell(rng, _POSITIONS)
            ),
            "published_at": _generate_published_at(rng, race),
        }
        for race, driver_id in _held(rng, races)
    ]


def _assign_record_ids(
    rng: Random, id_column: str, rows: list[Row], copies: int
) -> list[Row]:
    rng.shuffle(rows)
    records = [row | {id_column: index - 5} for index, row in enumerate(rows)]
    records += rng.choices(records, k=copies) + records[:1] * copies
    rng.shuffle(records)
    return records
