import gzip
from datetime import date, datetime, timezone

import pytest

from pitboard.jobs.ingest import csv_ingest, load_csv, results_from_csv
from pitboard.sources.csv_files import read_csv, write_csv
from pitboard.sources.csv_records import CsvInputError
from pitboard.sources.schemas import SCHEMAS
from pitboard.sources.tables import read_table
from tests.support.compare import assert_same_rows
from tests.support.document import nullify_csv_missing_values
from tests.support.tables import frame, collect_rows, write_tables


def _profile_columns(table, rows):
    for column, dtype in SCHEMAS[table].items():
        non_null_values = [row[column] for row in rows if row[column] is not None]
        yield {
            "table_name": table,
            "column_name": column,
            "row_count": len(rows),
            "null_count": len(rows) - len(non_null_values),
            "distinct_count": len(set(non_null_values)),
            "total_chars": (
                sum(map(len, non_null_values)) if dtype == "string" else None
            ),
        }


def _read_constructors(spark, folder):
    return sorted(
        map(
            tuple,
            read_csv(spark, str(folder), "constructors")
            .select("constructor_id", "name")
            .collect(),
        )
    )


def test_ingest_stores_each_row_once_and_profiles_columns(dataset, tmp_path):
    expected = nullify_csv_missing_values(dataset)
    profile = dataset.run(csv_ingest, output_dir=str(tmp_path))
    assert_same_rows(
        profile,
        [
            row
            for table, rows in expected.items()
            for row in _profile_columns(table, rows)
        ],
    )

    reloaded = load_csv(
        dataset.spark, f"{tmp_path}/exported_csv", f"{tmp_path}/loaded_tables"
    )
    assert reloaded.keys() == expected.keys()
    for table, rows in expected.items():
        assert_same_rows(collect_rows(reloaded[table]), rows)


def test_results_from_csv_matches_loaded_rows(messy):
    assert_same_rows(
        messy.run(results_from_csv), nullify_csv_missing_values(messy)["race_results"]
    )


def test_round_trip_preserves_special_characters_and_nullifies_only_missing_values(
    spark, tmp_path
):
    # Synthetic names, intentionally malformed.
    preserved_names = [
        "a\r\nb",
        "a\rb",
        "\n",
        " x ",
        '"',
        '""',
        'a,"b',
        "\\",
        'x\\"y',
        "#1",
        "\\N",
        "😀",
        "NA ",
        "none",
        "\t",
    ]
    missing_values = [
        "",
        "NA",
        "#N/A N/A",
        "-1.#QNAN",
        "<NA>",
        "None",
        "nan",
        "null",
        None,
    ]
    teams = [
        {"constructor_id": index, "name": name}
        for index, name in enumerate(preserved_names + missing_values)
    ]
    constructors_df = read_table(
        spark, write_tables(tmp_path / "tables", constructors=teams), "constructors"
    )
    write_csv(constructors_df, str(tmp_path), "constructors")
    assert _read_constructors(spark, tmp_path) == list(
        enumerate(preserved_names + [None] * len(missing_values))
    )


def test_quotes_strings_but_not_nulls_or_numbers(spark, tmp_path):
    rows = [
        (1, 'say "Li"', "", datetime(2020, 4, 4, 14, 30, 0, 25, timezone.utc)),
        (2, None, "7", None),
    ]
    write_csv(
        frame(spark, rows, "id int, a string, b string, at timestamp").coalesce(1),
        str(tmp_path),
        "notes",
    )
    (file,) = tmp_path.glob("notes/*.csv")
    header, *lines = file.read_bytes().splitlines()
    assert (header, sorted(lines)) == (
        b"id,a,b,at",
        [b'1,"say ""Li""","",2020-04-04T14:30:00.000025Z', b'2,,"7",'],
    )


def test_generated_ids_follow_file_and_line_order_and_large_files_are_split(
    spark, tmp_path
):
    session = spark.newSession()
    folder = tmp_path / "driver_standings"
    session.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    folder.mkdir()
    for name, driver_ids in {
        "part-0.csv": range(2),
        "part-1.csv": range(2, 2000),
    }.items():
        (folder / name).write_text(
            "race_id,driver_id,points,wins\n"
            + "".join(f'1,{id_},"0",0\n' for id_ in driver_ids)
        )
    standings_df = read_csv(session, str(tmp_path), "driver_standings")
    assert [
        row.driver_id for row in standings_df.orderBy("driver_standing_id").collect()
    ] == list(range(2000))

    header = "resultId,raceId,driverId,constructorId,position,points\n"
    (tmp_path / "results.csv").write_text(header + "1,1,1,1,1,9\n" * 2000)
    results_df = read_csv(session, str(tmp_path), "race_results")
    assert (
        results_df.rdd.getNumPartitions() > 5
        and results_df.filter("points = '9'").count() == results_df.count() == 2000
    )


def test_embedded_newline_is_parsed_by_default_and_rejected_without_multiline(
    spark, tmp_path
):
    folder = tmp_path / "constructors"
    folder.mkdir()
    (folder / "a.csv").write_text(
        'constructor_id,name,nationality\n1,"two\nlines",Thai\n'
    )
    (folder / "b.csv").write_text("constructor_id,name,nationality\n2,Bolt,Thai\n")
    assert _read_constructors(spark, tmp_path) == [(1, "two\nlines"), (2, "Bolt")]
    with pytest.raises(
        CsvInputError, match=r"a\.csv has a line that ends inside a quoted cell"
    ):
        read_csv(spark, str(tmp_path), "constructors", multiline=False)


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    folder = tmp_path / "drop 100%" / "constructors"
    folder.mkdir(parents=True)
    (folder / "a.csv").write_bytes(
        "\N{BYTE ORDER MARK}constructorId,name,nationality\r\n1,Équipe,French\r\n".encode()
    )
    (folder / "b [2].csv").write_text(
        '"nationality","owner","constructor_id","name"\nThai,Bo,2,"Bolt, Ltd."\n'
    )
    (folder / "c.csv.gz").write_bytes(
        gzip.compress(b"name,nationality,constructor_id\nComet,Irish,3\n")
    )
    (folder / "d.csv").write_text(
        ",constructor_id,name,a.b `c`,nationality\n0,4,Dart,x,Swiss\n"
    )
    (folder / "e.csv").write_text(
        "constructor_id,note,name,Note,nationality\n5,x,Echo,y,Swiss\n"
    )
    (folder / "empty.csv").touch()
    assert _read_constructors(spark, folder.parent) == [
        (1, "Équipe"),
        (2, "Bolt, Ltd."),
        (3, "Comet"),
        (4, "Dart"),
        (5, "Echo"),
    ]


def test_generates_unique_ids_unless_some_files_have_id_column(spark, tmp_path):
    folder = tmp_path / "driver_standings"
    folder.mkdir()
    (folder / "a.csv").write_text("race_id,driver_id,points,wins\n1,1,0,0\n1,2,0,0\n")
    (folder / "b.csv").write_text("driver_id,race_id,points,wins\n3,1,0,0\n4,1,0,0\n")
    standings_df = read_csv(spark, str(tmp_path), "driver_standings")
    ids = dict(standings_df.select("driver_id", "driver_standing_id").collect())
    assert len(set(ids.values())) == 4 and ids[1] < ids[2] and ids[3] < ids[4]

    (folder / "c.csv").write_text(
        "driverStandingsId,race_id,driver_id,points,wins\n0,1,5,0,0\n"
    )
    with pytest.raises(
        CsvInputError, match=r"a\.csv lacks the column\(s\) driver_standing_id"
    ):
        read_csv(spark, str(tmp_path), "driver_standings")


@pytest.mark.parametrize("multiline", [True, False])
def test_missing_optional_columns_and_unparseable_values_are_null(
    spark, tmp_path, multiline
):
    text = 'raceId,year,round,name,date\n7,2020,\\N,"A, B",2020-02-29\n8,2021,2.0,\\N,soon\n'
    (tmp_path / "races.csv").write_text(text)
    assert sorted(
        map(tuple, read_csv(spark, str(tmp_path), "races", multiline).collect())
    ) == [
        (7, 1, 2020, None, None, "A, B", date(2020, 2, 29)),
        (8, 1, 2021, 2, None, "\\N", None),
    ]


@pytest.mark.parametrize(
    ("text", "message"),
    [
        (None, "no CSV input for table 'constructors'"),
        ("", "no CSV input for table 'constructors'"),
        ("constructor_id,url\n", r"lacks the column\(s\) name, nationality"),
        (
            "constructor_id,name,nationality,constructorId\n",
            "constructor_id more than once",
        ),
    ],
)
def test_missing_file_or_invalid_header_raises_descriptive_error(
    spark, tmp_path, text, message
):
    if text is not None:
        (tmp_path / "constructors.csv").write_text(text)
    with pytest.raises(CsvInputError, match=message):
        read_csv(spark, str(tmp_path), "constructors")
