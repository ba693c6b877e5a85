"""Tests for date parsing and format inference. All data is synthetic, and many dates are deliberately invalid."""

import json
from datetime import date

import pytest

from pitboard.cli import main
from pitboard.config import Scope
from pitboard.functions.dates import (
    COMMON_FORMATS,
    validate_date_format,
    parse_date_strict,
)
from pitboard.operators.date_formats import infer_date_format
from pitboard.plans.audits import infer_birth_dates
from pitboard.plans.preparation_steps import eligibility_counts
from tests.support.tables import Dataset, frame, write_tables

LEAP_DAY = date(2004, 2, 29)
# Maps each format to (strings that parse to LEAP_DAY, values that parse to null).
DATE_FORMAT_CASES = {
    "yyyy-MM-dd HH:mm:ss": (
        ["2004-02-29 23:59:59"],
        ["2004-02-29 24:00:00", "2004-02-29 0:00:00", "2004-02-29"],
    ),
    "yyyy-MM-dd'T'H:mm": (
        ["2004-02-29T7:05", "2004-02-29T07:05"],
        ["2004-02-29T7:60", "2004-02-29 7:05"],
    ),
    "M/d/yyyy": (
        ["2/29/2004", "02/29/2004"],
        ["2/29/2003", "29/2/2004", "002/29/2004", "2/29/04", "2/29/0000"],
    ),
    "d.M.yyyy": (["29.2.2004"], ["29x2x2004", "0.2.2004", "٢٩.2.2004", "29.2.2004\n"]),
    "d MMM yyyy": (
        ["29 Feb 2004"],
        ["29 FEB 2004", "29 February 2004", "30 Feb 2004", " 29 Feb 2004", "29 Jan"],
    ),
    "MMMM d, yyyy": (["February 29, 2004"], ["Feb 29, 2004", "", None]),
    "yyyyMMdd": (["20040229"], ["2004229", "200402290"]),
}


@pytest.mark.parametrize("date_format", DATE_FORMAT_CASES)
def test_parse_date_strict_requires_exact_format_match(spark, date_format):
    valid_values, invalid_values = DATE_FORMAT_CASES[date_format]
    df = frame(
        spark, [(value,) for value in valid_values + invalid_values], "cell string"
    )
    parsed = dict(df.select("cell", parse_date_strict("cell", date_format)).collect())
    assert parsed == dict.fromkeys(valid_values, LEAP_DAY) | dict.fromkeys(
        invalid_values
    )


@pytest.mark.parametrize(
    "date_format",
    ["", "yyyy-MM", "yy-MM-dd", "yyyy-MM-dd M", "yyyy-MM-ddTHH", "yyyy-mm-dd"],
)
def test_invalid_date_format_raises(date_format):
    with pytest.raises(ValueError, match="the date format"):
        validate_date_format(date_format)


def test_birth_dates_are_parsed_with_most_common_format_per_nationality(any_spark):
    dobs_by_nationality = {
        "Irish": [
            "4/5/1990",
            "25/12/1991",
            "13/1/1992",
            "1/13/1993",
            "1994-01-02",
            "\\N",
        ],
        "irish": ["4/5/1990"],
        None: ["7 Oct 1582", None],
        "Thai": ["soon"],
    }
    rows = [
        (nationality, dob)
        for nationality, dobs in dobs_by_nationality.items()
        for dob in dobs
    ]
    rows = [(id_, *row) for id_, row in enumerate(rows)]
    drivers_df = frame(any_spark, rows, "driver_id int, nationality string, dob string")
    assert [row[3:] for row in sorted(infer_birth_dates(drivers_df).collect())] == [
        ("d/M/yyyy", 3, date(1990, 5, 4)),
        ("d/M/yyyy", 3, date(1991, 12, 25)),
        ("d/M/yyyy", 3, date(1992, 1, 13)),
        *[("d/M/yyyy", 3, None)] * 3,
        ("M/d/yyyy", 1, date(1990, 4, 5)),
        ("d MMM yyyy", 1, date(1582, 10, 7)),
        ("d MMM yyyy", 1, None),
        (None, 0, None),
    ]


def test_no_format_is_inferred_for_empty_input(spark):
    assert infer_date_format(frame(spark, [], "dob string"), "dob").collect() == [
        (None, 0)
    ]


def test_age_filter_uses_inferred_format_only_when_enabled(spark, tmp_path):
    birth_dates = ["1 Mar 2005", "2 Jun 1990", "2005-03-01"]
    dataset = Dataset(
        spark,
        write_tables(
            tmp_path,
            races=[{"race_id": 1, "year": 2020}],
            drivers=[
                {"driver_id": id_, "dob": dob} for id_, dob in enumerate(birth_dates)
            ],
            race_results=[
                {"result_id": id_, "race_id": 1, "driver_id": id_}
                for id_ in (0, 0, 1, 2)
            ],
        ),
    )
    inference_scope = Scope(
        birth_date_formats=COMMON_FORMATS, infer_birth_date_format=True
    )
    assert dataset.run(eligibility_counts) == [{"rows_before": 4, "rows_after": 3}]
    assert dataset.run(eligibility_counts, scope=inference_scope) == [
        {"rows_before": 4, "rows_after": 2}
    ]


def test_dashboard_job_infers_birth_date_format(spark, tmp_path):
    inputs = {
        "races": "raceId,year,round,name\n1,2020,1,Alpha GP\n",
        "drivers": 'driverId,forename,surname,dob,nationality\n1,,,"May 1, 2005",Thai\n2,,,"June 2, 1990",Irish\n',
        "constructors": "constructorId,name,nationality\n",
        "results": "resultId,raceId,driverId,constructorId,position,points\n1,1,1,1,1,9\n2,1,2,1,2,6\n",
        "driver_standings": "driverStandingsId,raceId,driverId,points,wins\n",
        "constructor_standings": "constructorStandingsId,raceId,constructorId,points,position\n",
    }
    for name, text in inputs.items():
        (tmp_path / f"{name}.csv").write_text(text)
    main(
        [
            "dashboard",
            str(tmp_path),
            str(tmp_path / "charts.json"),
            "--infer-birth-date-format",
        ]
    )
    assert json.loads((tmp_path / "charts.json").read_text())["choropleth_total"][
        "points"
    ] == {"IRL": 6}
