"""Build the expected dashboard document in plain Python from each chart's reference SQL."""

from collections.abc import Iterator
from pathlib import Path
from typing import Any

from pitboard.functions.cells import MISSING_TOKENS
from pitboard.plans.constructors import (
    constructor_rank_history,
    top_constructor_season_wins,
)
from pitboard.plans.countries import (
    country_season_stats,
    country_top_driver,
    country_total_stats,
)
from pitboard.plans.drivers import race_leaderboards, top_driver_season_points
from pitboard.sources.schemas import DASHBOARD_INPUTS
from tests.support.tables import Dataset, Row, write_tables


def build_expected_document(dataset: Dataset) -> dict[str, Any]:
    races = dataset.query("SELECT * FROM calendar")
    years = sorted({race["year"] for race in races})
    points = _group_series_by_name(
        dataset.expected(top_driver_season_points), "driver", "points"
    )
    wins = _group_series_by_name(
        dataset.expected(top_constructor_season_wins), "constructor", "wins"
    )
    stats, rank_history, leaderboards = map(
        dataset.expected,
        (country_season_stats, constructor_rank_history, race_leaderboards),
    )
    for race in races:
        race["standings"] = _select_records(
            leaderboards,
            "race_id",
            race["race_id"],
            ["rank"],
            ["driver", "points", "wins"],
        )
    bump_fields = ["constructor", "round", "rank", "points"]
    race_fields = ["round", "race", "standings"]
    return {
        "years": years,
        "top_drivers": list(points),
        "driver_points_season": points,
        "top_constructors": list(wins),
        "constructor_wins": wins,
        "choropleth_data": {
            str(year): _build_choropleth_layers(
                [row for row in stats if row["year"] == year]
            )
            for year in years
        },
        "choropleth_total": _build_choropleth_layers(
            dataset.expected(country_total_stats)
        ),
        "choropleth_top_driver": {
            row.pop("iso3"): row for row in dataset.expected(country_top_driver)
        },
        "bump_data": {
            str(year): _select_records(
                rank_history, "year", year, ["round", "rank"], bump_fields
            )
            for year in years
        },
        "bump_years": years,
        "anim_years": years[-5:],
        "animation_data": {
            str(year): _select_records(
                races, "year", year, ["round", "race_id"], race_fields
            )
            for year in years[-5:]
        },
    }


def _group_series_by_name(
    rows: list[Row], name_col: str, value_col: str
) -> dict[str, dict[str, float]]:
    ranks = sorted(
        {(row["rank"], row[name_col]) for row in rows if row[name_col] is not None}
    )
    return {
        label: {str(row["year"]): row[value_col] for row in rows if row["rank"] == rank}
        for rank, label in ranks
    }


def _build_choropleth_layers(rows: list[Row]) -> dict[str, dict[str, float]]:
    return {
        metric: {
            row["iso3"]: row[metric]
            for row in rows
            if row[metric] or metric in ("points", "drivers")
        }
        for metric in ("points", "wins", "drivers", "podiums")
    }


def _select_records(
    rows: list[Row], filter_col: str, value: Any, order_by: list[str], fields: list[str]
) -> list[Row]:
    matching_rows = sorted(
        (row for row in rows if row[filter_col] == value),
        key=lambda row: [row[name] for name in order_by],
    )
    return [{field: row[field] for field in fields} for row in matching_rows]


def flatten_document(value: Any, path: str = "") -> Iterator[Row]:
    if value and isinstance(value, dict | list):
        for key, child in (
            value.items() if isinstance(value, dict) else enumerate(value)
        ):
            yield from flatten_document(
                child, f"{path}/{str(key).replace('~', '~0').replace('/', '~1')}"
            )
        return
    kind = {
        dict: "empty_object",
        list: "empty_list",
        str: "text",
        type(None): "null",
    }.get(type(value), "number")
    yield {
        "path": path,
        "kind": kind,
        "text_value": value if kind == "text" else None,
        "number_value": float(value) if kind == "number" else None,
    }


def summary(document: dict[str, Any]) -> Row:
    bump_records = [
        record for season in document["bump_data"].values() for record in season
    ]
    races = [race for season in document["animation_data"].values() for race in season]
    return {
        key: document[key]
        for key in ("years", "anim_years", "top_drivers", "top_constructors")
    } | {
        "countries": len(document["choropleth_total"]["points"]),
        "country_points": sum(document["choropleth_total"]["points"].values(), 0.0),
        "bump_records": len(bump_records),
        "bump_points": sum((record["points"] for record in bump_records), 0.0),
        "animation_races": len(races),
        "animation_points": sum(
            (row["points"] for race in races for row in race["standings"]), 0.0
        ),
    }


def nullify_csv_missing_values(dataset: Dataset) -> dict[str, list[Row]]:
    """Return the dashboard input tables with nulls in place of values the CSV loader treats as missing."""

    def is_missing(table: str, cell: Any) -> bool:
        has_null_marker = (
            isinstance(cell, str)
            and "\\N" in cell
            and table not in ("races", "constructors")
        )
        return has_null_marker or cell in MISSING_TOKENS

    return {
        table: [
            {
                name: None if is_missing(table, cell) else cell
                for name, cell in row.items()
            }
            for row in rows
        ]
        for table, rows in zip(
            DASHBOARD_INPUTS, map(dataset.raw, DASHBOARD_INPUTS), strict=True
        )
    }


def build_expected_series_documents(
    dataset: Dataset, tmp_dir: Path
) -> dict[int, dict[str, Any]]:
    """Build the expected document for each series by filtering the calendar to that series."""
    tables = nullify_csv_missing_values(dataset)
    documents = {}
    for row in dataset.query("SELECT DISTINCT series_id FROM calendar"):
        races = [
            race for race in tables["races"] if race["series_id"] == row["series_id"]
        ]
        folder = write_tables(
            tmp_dir / f"only{row['series_id']}", **(tables | {"races": races})
        )
        documents[row["series_id"]] = build_expected_document(
            Dataset(dataset.spark, folder)
        )
    return documents
