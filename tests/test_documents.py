import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pitboard.jobs.dashboards import (
    dashboard_document,
    dashboard_document_export,
    driver_season_documents,
    series_dashboards_export,
)
from pitboard.plans.championship import Championship
from pitboard.plans.document import build_document_lines
from pitboard.sources import json_files
from pitboard.sources.files import Files
from pitboard.sources.json_files import flatten_json, write_document
from pitboard.sources.schemas import DASHBOARD_FACTS
from pitboard.sources.whole_files import join_parts
from pitboard.sources.workspace import pin
from pitboard.streaming.dashboards import stream_dashboard_refresh
from tests.support.compare import assert_same_rows
from tests.support.document import flatten_document, summary
from tests.support.tables import read_series_documents, collect_rows, write_tables


def test_dashboard_jobs_handle_null_markers_in_names_consistently(spark, tmp_path):
    surnames = ["NA", "Roy", ""]
    teams = ["None", "Bolt", "null"]
    win = {"race_id": 1, "points": "9", "position": "1"}
    fact_rows = [win | {"driver_id": id_, "constructor_id": id_} for id_ in range(3)]
    folder = write_tables(
        tmp_path / "tables",
        races=[{"race_id": 1, "series_id": 1, "year": 2020, "round": 1, "name": "N/A"}],
        drivers=[
            {"driver_id": id_, "forename": "Bo", "surname": name}
            for id_, name in enumerate(surnames)
        ],
        constructors=[
            {"constructor_id": id_, "name": name} for id_, name in enumerate(teams)
        ],
        race_results=[row | {"result_id": id_} for id_, row in enumerate(fact_rows)],
        driver_standings=[
            row | {"driver_standing_id": id_} for id_, row in enumerate(fact_rows)
        ],
        constructor_standings=[
            row | {"constructor_standing_id": id_} for id_, row in enumerate(fact_rows)
        ],
    )
    dashboard_document_export(spark, folder, str(tmp_path))
    document = json.loads((tmp_path / "dashboard.json").read_text("utf-8"))
    assert (document["top_drivers"], document["top_constructors"]) == (
        ["Bo Roy"],
        ["Bolt"],
    )
    assert document["animation_data"]["2020"][0]["race"] is None
    for job in (series_dashboards_export, stream_dashboard_refresh):
        job(spark, folder, str(tmp_path / job.__name__))
        assert read_series_documents(tmp_path / job.__name__) == {1: document}


def test_failed_write_preserves_existing_document_and_rerun_overwrites_it(
    strained_spark, tmp_path
):
    path = tmp_path / "with space" / "out.json"
    numbers_df = (
        strained_spark.range(100)
        .repartition(4)
        .withColumn("line", F.col("id").cast("string"))
    )
    write_document(numbers_df.filter("id < 2"), ["id"], str(path))

    failing_df = numbers_df.withColumn(
        "line", F.expr("if(id = 70, raise_error('stopped'), line)")
    )
    with pytest.raises(PySparkException, match="stopped"):
        write_document(failing_df, ["id"], str(path))
    assert path.read_text() == "0\n1\n"

    write_document(numbers_df, ["id"], str(path))
    assert path.read_text().split() == list(map(str, range(100)))
    assert [
        entry.name for entry in path.parent.iterdir() if entry.suffix != ".crc"
    ] == ["out.json"]


@pytest.mark.parametrize("mounted", [True, False])
def test_write_document_concatenates_sorted_part_files_in_order(
    spark, strained_spark, tmp_path, monkeypatch, mounted
):
    path, part_groups = str(tmp_path / "out.json"), []
    write_document(spark.range(1).withColumn("line", F.lit("{}")), ["id"], path)
    monkeypatch.setattr(
        json_files,
        "join_parts",
        lambda *args: part_groups.extend(args[1]) or join_parts(*args),
    )
    if not mounted:
        monkeypatch.setattr(Files, "mounted_path", lambda *_: None)

    # Later part files are larger, so reading them largest first would fail the test.
    lines_df = (
        strained_spark.range(300)
        .repartition(4)
        .withColumn("line", F.expr(r"id || repeat('é\r', int(id))"))
    )
    write_document(lines_df, ["id"], path)

    assert [len(parts) for parts in part_groups] == [3]
    expected = "".join(str(i) + "é\r" * i + "\n" for i in range(300))
    assert (
        spark.read.text(path, wholetext=True).first().value
        == expected
        == Path(path).read_bytes().decode()
    )


def test_document_build_scans_each_fact_table_once(small_sample, monkeypatch):
    files_per_plan = []
    monkeypatch.setattr(
        "pitboard.plans.document.pin",
        lambda df: files_per_plan.append(df.inputFiles()) or pin(df),
    )
    build_document_lines(Championship.read(small_sample.spark, small_sample.folder))
    for table in DASHBOARD_FACTS:
        assert (
            sum(
                any(f"/{table}.parquet" in file for file in files)
                for files in files_per_plan
            )
            == 1
        )


def test_write_document_does_not_overwrite_directory(spark, tmp_path):
    existing_file = tmp_path / "reports" / "notes.txt"
    existing_file.parent.mkdir()
    existing_file.write_text("keep me")
    with pytest.raises(IsADirectoryError):
        write_document(
            spark.range(1).withColumn("line", F.lit("{}")),
            ["id"],
            str(existing_file.parent),
        )
    assert existing_file.read_text() == "keep me"


def test_driver_export_preserves_nulls_and_unicode_and_is_idempotent(messy, tmp_path):
    for _ in range(2):
        messy.run(driver_season_documents, output_dir=str(tmp_path))
    text = "".join(
        part.read_text("utf-8")
        for part in Path(tmp_path, "driver_seasons").glob("part-*")
    )
    assert '"driver":null' in text and "Σοφία" in text
    assert_same_rows(
        map(json.loads, text.splitlines()), messy.expected(driver_season_documents)
    )


def test_flatten_json_distinguishes_strings_from_numbers_and_escapes_paths(spark):
    document = {
        "a/b": {"~": ["1", 1, 2.5e-9, None, "null", [], {}, "[]"]},
        "": {"x": ""},
        "big": 1e300,
    }
    df = spark.createDataFrame([("", json.dumps(document))], "path string, json string")
    assert_same_rows(
        collect_rows(flatten_json(df, depth=3)), flatten_document(document), tolerance=0
    )


def _write_numbers(spark, folder, count, keys, keep_others=False):
    lines_df = spark.range(count).selectExpr(
        "id", f"nullif(id % {keys}, 0) AS key", "'é' || id AS line"
    )
    json_files.write_documents(
        lines_df, "key", ["id"], str(folder), "numbers.json", keep_others
    )
    return [(f"é{number}", number % keys or None) for number in range(count)]


def test_read_documents_partition_count_does_not_grow_with_file_count(
    strained_spark, tmp_path
):
    expected = _write_numbers(
        strained_spark, tmp_path / "with space", count=600, keys=200
    )
    lines_df = json_files.read_documents(
        strained_spark, "key", str(tmp_path / "with space")
    )
    assert_same_rows(map(tuple, lines_df.collect()), expected)
    assert lines_df.rdd.getNumPartitions() <= 3


def test_mounted_and_hadoop_writes_overwrite_each_other(spark, tmp_path, monkeypatch):
    for count, mounted in enumerate([False, True, False], 3):
        with monkeypatch.context() as patch:
            if not mounted:
                patch.setattr(Files, "mounted_path", lambda *_: None)
            expected = _write_numbers(spark, tmp_path, count, keys=2, keep_others=True)
        assert_same_rows(map(tuple, spark.read.text(str(tmp_path)).collect()), expected)
        assert_same_rows(
            map(
                tuple, json_files.read_documents(spark, "key", str(tmp_path)).collect()
            ),
            expected,
        )
