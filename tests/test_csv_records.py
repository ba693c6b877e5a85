"""Tests for CSV splitting at arbitrary offsets and malformed record handling, using synthetic data."""

import csv
import gzip
import io
import json
from collections import Counter
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pitboard.cli import main
from pitboard.config import RECORD_BYTES
from pitboard.jobs.dashboards import build_dashboard
from pitboard.jobs.ingest import load_csv, read_malformed_records
from pitboard.sources.csv_files import read_csv, scan_csv, split_valid_and_rejected
from pitboard.sources.csv_records import (
    RECORD_ORDER,
    CsvInputError,
    cell_count,
    group_files,
    read_records,
)
from pitboard.sources.tables import read_table

INPUTS = {
    "races": "raceId,year,round,name\n1,2020,1,Alpha GP\n",
    "drivers": "driverId,forename,surname,dob,nationality\n1,Ana,Kos\n",
    "constructors": "constructorId,name,nationality\n1,Alpha, Beta,British\n2,Bolt,Thai\n",
    "results": "resultId,raceId,driverId,constructorId,position,points\n1,1,1,1,1,9\n2,1,1,2,1,9\n",
    "driver_standings": "driverStandingsId,raceId,driverId,points,wins\n1,1,1,12,5,1\n2,1,1,9,1\n",
    "constructor_standings": "constructorStandingsId,raceId,constructorId,points,position\n",
}


def _session_with_split_size(spark, split_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    return session


@pytest.fixture
def faulty_dir(tmp_path):
    (tmp_path / "csv").mkdir()
    for name, text in INPUTS.items():
        (tmp_path / "csv" / f"{name}.csv").write_text(text)
    return tmp_path / "csv"


# The second CR prevents the first from forming a CRLF if the random text starts with an LF.
@pytest.mark.parametrize("end", ["\n", "\r\r"], ids=["feed", "return"])
@pytest.mark.parametrize("split_bytes", [97, 1500, 10**6])
def test_split_read_matches_sequential_reader_on_random_input(
    spark, tmp_path, split_bytes, end
):
    rng = Random(split_bytes)
    expected = []
    size = min(9 * split_bytes, 20_000)
    for file_index, quote_weight in enumerate([0.1, 1, 6]):
        weights = [quote_weight, quote_weight, 1, 3, 4, 1, 0.5, 6, 1]
        text = "".join(
            rng.choices(
                ['"', ',"', '""', ",", "\n", "\r\n", "\r", "a", "é"], weights, k=size
            )
        )
        (tmp_path / f"{file_index}.csv").write_bytes(
            f"\N{BYTE ORDER MARK}id,name{end}{text}".encode()
        )
        expected += filter(
            None, csv.reader(io.StringIO(text.rstrip("\r\n"), newline=""))
        )

    session = _session_with_split_size(spark, split_bytes)
    (files,) = group_files(session, str(tmp_path))
    records = read_records(session, files).select(
        *RECORD_ORDER, "record", cell_count("record").alias("cells")
    )
    records = sorted(records.collect())
    assert [
        next(csv.reader(io.StringIO(row.record, newline=""))) for row in records
    ] == expected
    assert [row.cells for row in records] == list(map(len, expected))


def test_multiline_file_is_read_in_parallel_and_numbered_in_file_order(spark, tmp_path):
    points = [str(i) for i in range(1500)]
    points[3], points[700] = "7\r\n", 'a "long" cell' + "\n1,2,3,4\n" * 1000
    with open(tmp_path / "driver_standings.csv", "w", newline="") as file:
        csv.writer(file).writerow(["race_id", "driver_id", "points", "wins"])
        csv.writer(file).writerows(
            [1, driver_id, value, 0] for driver_id, value in enumerate(points)
        )
    session = _session_with_split_size(spark, 2000)

    (files,) = group_files(session, str(tmp_path))
    partition_counts = (
        read_records(session, files).groupBy(F.spark_partition_id()).count().collect()
    )
    assert (
        len(partition_counts) > 8
        and max(row["count"] for row in partition_counts) < 400
    )
    df = read_csv(session, str(tmp_path), "driver_standings").select(
        "driver_standing_id", "driver_id", "points"
    )
    assert sorted(df.collect()) == [(i, i, value) for i, value in enumerate(points)]


def test_read_csv_uses_one_partition_per_split_and_preserves_row_order(spark, tmp_path):
    teams = [
        (id_ * 37 % 1000, "two\nlines" if 400 < id_ < 700 else "Bolt")
        for id_ in range(1000)
    ]
    with open(tmp_path / "constructors.csv", "w", newline="") as file:
        csv.writer(file).writerows([("constructor_id", "name", "nationality"), *teams])
    df = read_csv(_session_with_split_size(spark, 1000), str(tmp_path), "constructors")
    rows = df.select("constructor_id", "name", F.spark_partition_id()).collect()
    assert [row[:2] for row in rows] == teams and len({row[2] for row in rows}) >= 12


def test_files_are_split_across_partitions_for_all_line_endings(spark, tmp_path):
    (tmp_path / "constructors").mkdir()
    teams = []
    for file_index, line_ending in enumerate(["\r", "\r\n", "\n"]):
        file_rows = [
            (1000 * file_index + id_, "Bolt" if id_ % 100 else f"two{line_ending}lines")
            for id_ in range(1000)
        ]
        with open(
            tmp_path / "constructors" / f"{file_index}.csv", "w", newline=""
        ) as file:
            csv.writer(file, lineterminator=line_ending).writerows(
                [("constructor_id", "name", "nationality"), *file_rows]
            )
        teams += file_rows
    df = read_csv(_session_with_split_size(spark, 2000), str(tmp_path), "constructors")
    rows = df.select("constructor_id", "name", F.spark_partition_id()).collect()
    assert [row[:2] for row in rows] == teams and max(
        Counter(row[2] for row in rows).values()
    ) < 300


def test_split_boundaries_are_stable_when_split_size_changes(spark, tmp_path):
    (tmp_path / "constructors.csv").write_text(
        "constructor_id,name,nationality\n" + '1,"two\nlines",Thai\n' * 500
    )
    session = _session_with_split_size(spark, 2000)
    df = read_csv(session, str(tmp_path), "constructors")
    # Adding or removing executors also changes the split size.
    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    assert df.groupBy("name").count().collect() == [("two\nlines", 500)]


def test_unclosed_quote_exceeding_record_size_limit_raises(spark, tmp_path):
    text = 'constructor_id,name,nationality\n1,"Apex,Thai\n' + "2,Bolt,Thai\n" * 900
    (tmp_path / "constructors.csv").write_text(text)
    session = _session_with_split_size(spark, 2000)
    session.conf.set(RECORD_BYTES.key, "5000")
    with pytest.raises(
        CsvInputError, match=r"constructors\.csv has a quote that stays open"
    ):
        read_csv(session, str(tmp_path), "constructors")


def test_records_are_loaded_or_rejected_intact_with_source_file(spark, tmp_path):
    folder = tmp_path / "constructors"
    header = "constructor_id,name,nationality\n"
    folder.mkdir()
    single_line_csv = f'1,Alpha, Beta,British\n2,"Bolt, Ltd.",Thai\n3,Comet\n\n  \n4,,\n5,,,\n6,17" Rims,Swiss\n{header}7,"a,b"\n'
    (folder / "a+b 1.csv").write_text(header + single_line_csv)
    multiline_csv = '8,"x\ny",z,"\r\n"\r\n9,"x\n"\n10,Dart,"Irish\n11,a,b'
    (folder / "c.csv.gz").write_bytes(gzip.compress((header + multiline_csv).encode()))

    valid_df, padded_df, rejected_df = split_valid_and_rejected(
        scan_csv(spark, str(tmp_path), "constructors"), "constructors", strict=False
    )

    assert sorted(
        valid_df.select("constructor_id", "name", "nationality").collect()
    ) == [
        (2, "Bolt, Ltd.", "Thai"),
        (3, "Comet", None),
        (4, None, None),
        (6, '17" Rims', "Swiss"),
        (7, "a,b", None),
        (9, "x\n", None),
    ]
    malformed_df = padded_df.union(rejected_df).selectExpr(
        "row_id", "outcome", "cells", "record", "substring_index(file, '/', -1)"
    )
    assert sorted(malformed_df.collect()) == [
        (1, "rejected", 4, "1,Alpha, Beta,British", "a+b 1.csv"),
        (3, "padded", 2, "3,Comet", "a+b 1.csv"),
        (5, "rejected", 4, "5,,,", "a+b 1.csv"),
        (7, "padded", 2, '7,"a,b"', "a+b 1.csv"),
        (8, "rejected", 4, '8,"x\ny",z,"\r\n"', "c.csv.gz"),
        (9, "padded", 2, '9,"x\n"', "c.csv.gz"),
        (10, "rejected", 3, '10,Dart,"Irish\n11,a,b', "c.csv.gz"),
    ]


def test_read_csv_raises_on_extra_fields_even_when_only_counting(spark, faulty_dir):
    with pytest.raises(
        PySparkException,
        match=r"constructors\.csv has a record with 4 cells, but its header has 3",
    ):
        read_csv(spark, str(faulty_dir), "constructors").count()


def test_failed_strict_load_preserves_tables_and_corrected_load_clears_rejects(
    spark, faulty_dir, tmp_path
):
    def read_team_names():
        return sorted(
            row.name
            for row in read_table(spark, str(tmp_path), "constructors").collect()
        )

    def read_malformed_outcomes():
        return sorted(
            read_malformed_records(spark, str(tmp_path))
            .select("table_name", "outcome")
            .collect()
        )

    main(["ingest", str(faulty_dir), str(tmp_path), "--keep-rejects"])
    assert read_malformed_outcomes() == [
        ("constructors", "rejected"),
        ("driver_standings", "rejected"),
        ("drivers", "padded"),
    ]

    (faulty_dir / "constructors.csv").write_text(
        INPUTS["constructors"].replace("Alpha, Beta", '"Alpha, Beta"')
    )
    with pytest.raises(
        CsvInputError,
        match=r"driver_standings\.csv has a record with 6 cells.*: 1,1,1,12,5,1",
    ):
        load_csv(spark, str(faulty_dir), str(tmp_path))
    assert read_team_names() == ["Bolt"]

    (faulty_dir / "driver_standings.csv").write_text(
        INPUTS["driver_standings"].replace("12,5", "12.5")
    )
    load_csv(spark, str(faulty_dir), str(tmp_path))
    assert (read_team_names(), read_malformed_outcomes()) == (
        ["Alpha, Beta", "Bolt"],
        [("drivers", "padded")],
    )


def test_dashboard_job_fails_on_or_quarantines_malformed_records(
    spark, faulty_dir, tmp_path
):
    path = tmp_path / "charts.json"
    with pytest.raises(
        CsvInputError, match=r"constructors\.csv has a record with 4 cells"
    ):
        build_dashboard(spark, str(faulty_dir), str(path))
    assert not path.exists()

    main(
        [
            "dashboard",
            str(faulty_dir),
            str(path),
            "--rejects-dir",
            str(tmp_path / "rejects"),
        ]
    )
    document = json.loads(path.read_text("utf-8"))
    assert (document["top_constructors"], document["driver_points_season"]) == (
        ["Bolt"],
        {"Ana Kos": {"2020": 9}},
    )
    assert (
        read_malformed_records(spark, str(tmp_path / "rejects"))
        .filter("outcome = 'rejected'")
        .count()
        == 2
    )
