"""Check sketch estimates against their error bounds and duplicate driver detection against brute force."""

import unicodedata
from itertools import combinations
from random import Random

import numpy as np
import pytest

from pitboard.plans.audits import duplicate_driver_candidates
from pitboard.plans.sketches import (
    approx_country_drivers,
    approx_frequent_constructors,
    approx_lap_time_quantiles,
    approx_season_driver_overlap,
)
from tests.support.brute_force import edit_distance
from tests.support.compare import assert_same_rows
from tests.support.tables import Dataset, write_tables


@pytest.fixture(scope="module")
def crowd(spark, tmp_path_factory):
    """Build a dataset with more drivers, teams and lap times than the sketches can represent exactly."""
    rng = Random(11)
    entries = [
        (year, driver + (year - 2000) * 6000)
        for year in (2000, 2001, 2007)
        for driver in range(40_000)
    ]
    results = [
        {
            "result_id": index,
            "race_id": year,
            "driver_id": driver,
            "constructor_id": int(rng.paretovariate(0.1)) % 10**9,
            "fastest_lap_time": f"{rng.triangular(40, 99, 50):.3f}",
        }
        for index, (year, driver) in enumerate(entries)
    ]
    folder = write_tables(
        tmp_path_factory.mktemp("crowd"),
        races=[
            {"race_id": year, "series_id": 1, "year": year, "circuit_id": 1}
            for year in (2000, 2001, 2007)
        ],
        drivers=[
            {"driver_id": driver, "nationality": "Irish"} for driver in range(82_000)
        ],
        race_results=results,
    )
    return Dataset(spark, folder)


@pytest.fixture(params=["sample", "messy", "empty", "crowd"])
def data(request):
    return request.getfixturevalue(request.param)


def test_approx_country_drivers_within_error_bounds(data):
    ranges = [(year, year) for year in range(2000, 2025)] + [
        (year, year + 4) for year in range(2000, 2025, 5)
    ]
    exact = data.query(f"""
        SELECT iso3, year_from, year_to, count(DISTINCT driver_id) AS drivers
        FROM map_results JOIN (VALUES {str(ranges)[1:-1]}, (2000, 2024)) ranges (year_from, year_to)
            ON year BETWEEN year_from AND year_to
        GROUP BY ALL""")
    estimates = {
        tuple(row.values())[:3]: row["approx_drivers"]
        for row in data.run(approx_country_drivers)
    }
    assert estimates == pytest.approx(
        {tuple(row.values())[:3]: row["drivers"] for row in exact}, rel=0.05
    )


def test_approx_season_driver_overlap_within_error_bounds(data):
    exact = data.query(
        "SELECT year, list(driver_id) AS drivers FROM entries GROUP BY year"
    )
    drivers_by_year = {row["year"]: set(row["drivers"]) for row in exact}
    rows = data.run(approx_season_driver_overlap)
    assert sorted((row["year_a"], row["year_b"]) for row in rows) == list(
        combinations(sorted(drivers_by_year), 2)
    )
    for row in rows:
        a = drivers_by_year[row["year_a"]]
        b = drivers_by_year[row["year_b"]]
        estimates = row["approx_either"], row["approx_both"]
        assert estimates == pytest.approx(
            (len(a | b), len(a & b)), abs=0.05 * len(a | b)
        )
        assert 0 <= row["approx_both"] <= row["approx_either"]


def test_approx_lap_time_quantiles_within_error_bounds(data):
    exact = data.query("""
        SELECT circuit_id, list(ms) AS laps
        FROM race_results JOIN races USING (race_id) JOIN durations ON cell = fastest_lap_time
        GROUP BY circuit_id""")
    laps = {row["circuit_id"]: np.array(row["laps"]) for row in exact}
    rows = data.run(approx_lap_time_quantiles)
    assert {row["circuit_id"]: row["lap_count"] for row in rows} == {
        key: len(times) for key, times in laps.items()
    }
    for row in rows:
        times = laps[row["circuit_id"]]
        for percentile in (10, 50, 90, 95):
            estimate = row[f"p{percentile}_ms"]
            assert estimate in times
            assert (
                np.mean(times < estimate) - 0.01
                <= percentile / 100
                <= np.mean(times <= estimate) + 0.01
            )


def test_approx_frequent_constructors_within_error_bounds(data):
    exact = data.query(
        """
        SELECT year, histogram(constructor_id) AS teams FROM race_results JOIN races USING (race_id) GROUP BY year"""
    )
    counts = {row["year"]: dict(row["teams"]) for row in exact}
    rows = data.run(approx_frequent_constructors)
    assert {row["year"]: row["year_rows"] for row in rows} == {
        year: sum(counts[year].values()) for year in counts
    }
    for row in rows:
        shares = {
            team: count / row["year_rows"]
            for team, count in counts[row["year"]].items()
        }
        estimates = {
            team["constructor_id"]: team["approx_rows"] / row["year_rows"]
            for team in row["teams"]
        }
        assert [team["constructor_id"] for team in row["teams"]] == sorted(estimates)
        assert all(team in estimates for team, share in shares.items() if share >= 0.01)
        assert all(
            shares[team] >= 0.005 and abs(share - shares[team]) <= 0.0025
            for team, share in estimates.items()
        )


def test_duplicate_driver_candidates_match_brute_force(dataset):
    drivers = dataset.query(
        "SELECT * FROM clean_drivers WHERE birth_date IS NOT NULL AND driver IS NOT NULL"
    )

    def normalize_name(driver):
        return " ".join(
            filter(
                None, unicodedata.normalize("NFC", driver["driver"]).lower().split(" ")
            )
        )

    expected = [
        {
            "driver_id_a": a["driver_id"],
            "driver_id_b": b["driver_id"],
            "birth_date": a["birth_date"],
            "edits": edits,
        }
        for a, b in combinations(
            sorted(drivers, key=lambda driver: driver["driver_id"]), 2
        )
        if a["birth_date"] == b["birth_date"]
        and (edits := edit_distance(normalize_name(a), normalize_name(b))) <= 2
    ]
    assert_same_rows(dataset.run(duplicate_driver_candidates), expected)
