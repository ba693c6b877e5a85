"""Tests for column expressions on valid and malformed synthetic values, with ANSI mode on and off."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from pitboard.functions.cells import (
    duration_ms,
    gap_ms,
    number,
    number_or_zero,
    unmarked,
)
from pitboard.functions.countries import COUNTRY_CODES, country_code
from pitboard.functions.dates import iso_date
from pitboard.functions.geo import great_circle_km
from pitboard.functions.names import match_name
from pitboard.functions.rules import round_chart_points

INVALID_NUMBERS = [
    None,
    "",
    " ",
    ".",
    "+",
    "\\N",
    "7\\N",
    "NaN",
    "inf",
    "1d",
    "1f",
    "0x1",
    "12,5",
    "1 2",
    "1e",
    "e1",
]
INVALID_NUMBERS += [
    "1e999",
    "-1e999",
    "9" * 400,
    "\t3",
    "3\n",
    "٣",
    "--1",
    "1.2.3",
    "1" * 50_000 + "x",
]
INVALID_DATES = [
    None,
    "",
    "1999-02-29",
    "1900-02-29",
    "0000-01-01",
    "1980-13-01",
    "1980-5-1",
    "1980-05",
    "01/05/1980",
]
INVALID_DATES += [" 1980-05-01", "1980-05-01\n", "1980-05-01T00:00", "+1980-05-01"]
INVALID_DURATIONS = [
    None,
    "",
    "1.5",
    "1.5000",
    "100.000",
    "1:60.000",
    "1:5.000",
    "1:00:00:00.000",
    " 1.000",
    "1.000\n",
]

CASES = {
    number: dict.fromkeys(
        ["3", "3.0", " 3", "3  ", "03", "+3", "3e0", "3.", ".3E+1", "30e-1"], 3.0
    )
    | {"-2.5": -2.5, "1e308": 1e308, "1e-999": 0.0}
    | dict.fromkeys(INVALID_NUMBERS),
    number_or_zero: {"-4": -4.0} | dict.fromkeys(INVALID_NUMBERS, 0.0),
    unmarked: {
        "\\N": None,
        "x\\Ny": None,
        None: None,
        "\\n": "\\n",
        "N": "N",
        " a ": " a ",
    },
    iso_date: {
        "2000-02-29": date(2000, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
    }
    | dict.fromkeys(INVALID_DATES),
    duration_ms: {
        "0.000": 0,
        "99.001": 99_001,
        "1:02.003": 62_003,
        "99:59.999": 5_999_999,
        "12:03:04.005": 43_384_005,
    }
    | dict.fromkeys([*INVALID_DURATIONS, "+1.000"]),
    gap_ms: {"+1.500": 1_500, "+1:01.000": 61_000}
    | dict.fromkeys([*INVALID_DURATIONS, "1.500", "++1.500", "+1 lap"]),
    country_code: {
        "German": "DEU",
        "East German": "DEU",
        "german": None,
        "German ": None,
        "Martian": None,
        None: None,
    },
    match_name: {
        " Jose\N{COMBINING ACUTE ACCENT}  DE   Ávila ": "josé de ávila",
        "Σο\tΚ": "σο\tκ",
        None: None,
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_functions_return_expected_values(spark, function, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    df = session.createDataFrame([(value,) for value in CASES[function]], "cell string")
    assert dict(df.select("cell", function("cell")).collect()) == CASES[function]


def test_three_countries_have_two_demonyms():
    assert (len(COUNTRY_CODES), len(set(COUNTRY_CODES.values()))) == (44, 41)


def test_chart_points_round_half_to_even(spark):
    rounded_df = spark.range(1).select(
        *(round_chart_points(F.lit(points)) for points in (0.25, 0.75, -0.25, 10.26))
    )
    assert tuple(rounded_df.first()) == (0.2, 0.8, -0.2, 10.3)


def test_great_circle_km_handles_identical_points_date_line_and_antipodes(spark):
    coordinates = [
        (12.3, 45.6, 12.3, 45.6),
        (0.0, 179.5, 0.0, -179.5),
        (30.0, 10.0, -30.0, -170.0),
    ]
    distances_df = spark.createDataFrame(coordinates, list("abcd")).select(
        great_circle_km(*"abcd")
    )
    same_point_km, date_line_km, antipode_km = (km for (km,) in distances_df.collect())
    assert same_point_km == 0
    assert date_line_km == pytest.approx(6371 * math.pi / 180, rel=1e-12)
    assert antipode_km == pytest.approx(6371 * math.pi, rel=1e-12)
