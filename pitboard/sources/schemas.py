"""Schemas of the input tables.

The first column of each table is its id. In results and standings it also gives the submission order:
a smaller id was submitted earlier. Points, positions and wins arrive as raw strings.
"""

_RESULT_SCHEMA = {
    "result_id": "bigint",
    "race_id": "bigint",
    "driver_id": "bigint",
    "constructor_id": "bigint",
    "number": "int",
    "grid": "int",
    "position": "string",
    "position_text": "string",
    "position_order": "int",
    "points": "string",
    "laps": "int",
    "time": "string",
    "milliseconds": "string",
    "fastest_lap": "string",
    "fastest_lap_time": "string",
    "status_id": "bigint",
}

SCHEMAS: dict[str, dict[str, str]] = {
    "races": {
        "race_id": "bigint",
        "series_id": "bigint",
        "year": "int",
        "round": "int",
        "circuit_id": "bigint",
        "name": "string",
        "race_date": "date",
    },
    "drivers": {
        "driver_id": "bigint",
        "driver_ref": "string",
        "forename": "string",
        "surname": "string",
        "dob": "string",
        "nationality": "string",
        "url": "string",
    },
    "constructors": {
        "constructor_id": "bigint",
        "constructor_ref": "string",
        "name": "string",
        "nationality": "string",
        "url": "string",
    },
    "race_results": _RESULT_SCHEMA | {"published_at": "timestamp"},
    "sprint_results": _RESULT_SCHEMA,
    "driver_standings": {
        "driver_standing_id": "bigint",
        "race_id": "bigint",
        "driver_id": "bigint",
        "points": "string",
        "wins": "string",
        "published_at": "timestamp",
    },
    "constructor_standings": {
        "constructor_standing_id": "bigint",
        "race_id": "bigint",
        "constructor_id": "bigint",
        "points": "string",
        "position": "string",
        "published_at": "timestamp",
    },
    "circuits": {
        "circuit_id": "bigint",
        "circuit_ref": "string",
        "name": "string",
        "location": "string",
        "country": "string",
        "lat": "double",
        "lng": "double",
        "alt": "int",
        "url": "string",
    },
    "finish_statuses": {"status_id": "bigint", "status": "string"},
    "seasons": {"year": "int", "url": "string"},
}

# The dashboard's six input tables and the columns that it reads from each.
DASHBOARD_INPUTS = {
    "races": ("race_id", "series_id", "year", "round", "name"),
    "race_results": (
        "result_id",
        "race_id",
        "driver_id",
        "constructor_id",
        "position",
        "points",
    ),
    "drivers": ("driver_id", "forename", "surname", "dob", "nationality"),
    "constructors": ("constructor_id", "name", "nationality"),
    "driver_standings": (
        "driver_standing_id",
        "race_id",
        "driver_id",
        "points",
        "wins",
    ),
    "constructor_standings": (
        "constructor_standing_id",
        "race_id",
        "constructor_id",
        "points",
        "position",
    ),
}

DASHBOARD_FACTS = ("race_results", "driver_standings", "constructor_standings")

# String columns that reports parse as numbers.
NUMERIC_TEXT_COLUMNS = {
    "race_results": ("points", "position"),
    "sprint_results": ("points", "position"),
    "driver_standings": ("points", "wins"),
    "constructor_standings": ("points", "position"),
}


def ddl(table: str) -> str:
    """Return a table's schema as a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in SCHEMAS[table].items())


def id_column(table: str) -> str:
    """Return the name of a table's id column."""
    return next(iter(SCHEMAS[table]))


def source_columns(table: str) -> dict[str, str]:
    """Return a table's columns in single-championship source files, which have no series id or feed timestamp."""
    return {
        name: dtype
        for name, dtype in SCHEMAS[table].items()
        if name not in ("series_id", "published_at")
    }
