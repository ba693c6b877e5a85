"""Test stored tables under reruns, batch replays, incremental refreshes and interrupted writes."""

import time
from datetime import datetime, timezone
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import Observation
from pyspark.sql import functions as F

from pitboard import Championship, Scope
from pitboard.jobs.enriched import results_enriched
from pitboard.jobs.incremental import CountryStatistics, CurrentResults, results_upsert
from pitboard.jobs.validation import results_validation
from pitboard.plans.countries import country_season_stats
from pitboard.sources import versioned, workspace
from pitboard.sources.files import Files
from pitboard.sources.versioned import VersionedTable
from tests.support.compare import assert_same_rows
from tests.support.tables import frame, collect_rows

SCHEMA = "key int, value int"


def _create_table(spark, folder):
    return VersionedTable(spark, str(folder), SCHEMA, "key DIV 10")


def _read_sorted_rows(table):
    return sorted(map(tuple, table.read().collect()))


def _raise_interrupted(*_):
    raise InterruptedError


def test_enriched_table_is_overwritten_on_rerun_and_partitioned_by_year(
    messy, tmp_path
):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep me")
    messy.run(results_enriched, output_dir=str(tmp_path), scope=Scope(first_year=1990))
    expected = messy.expected(results_enriched)
    assert_same_rows(messy.run(results_enriched, output_dir=str(tmp_path)), expected)

    partition_df = messy.spark.read.parquet(
        f"{tmp_path}/results_enriched.parquet/year=2000"
    )
    assert partition_df.count() == sum(row["year"] == 2000 for row in expected)
    assert unrelated_file.exists()


def test_validation_routes_each_raw_row_to_exactly_one_partition(messy, tmp_path):
    invalid_ids = {
        row["result_id"]
        for row in messy.run(results_validation, output_dir=str(tmp_path))
    }
    raw_rows = messy.raw("race_results")
    for verdict in ("passed", "review"):
        stored_df = messy.spark.read.parquet(
            f"{tmp_path}/validated_results.parquet/verdict={verdict}"
        )
        expected = [
            row
            for row in raw_rows
            if (row["result_id"] in invalid_ids) == (verdict == "review")
        ]
        assert_same_rows(collect_rows(stored_df.drop("copies", "reasons")), expected)


def test_current_results_merge_is_order_independent_and_idempotent(messy, tmp_path):
    results_df = Championship.read(messy.spark, messy.folder).tables["race_results"]
    for batch_filter in (
        "result_id > 200",
        "result_id < 100",
        "result_id BETWEEN 50 AND 250",
        "result_id < 100",
    ):
        CurrentResults(messy.spark, str(tmp_path)).merge(
            results_df.filter(batch_filter)
        )
    assert_same_rows(
        collect_rows(CurrentResults(messy.spark, str(tmp_path)).table.read()),
        messy.expected(results_upsert),
    )


def test_refresh_rewrites_only_affected_years_and_is_idempotent(messy, tmp_path):
    data = Championship.read(messy.spark, messy.folder)
    results_df = data.tables["race_results"]
    is_new = F.coalesce(
        F.col("published_at") >= datetime(2024, 7, 3, tzinfo=timezone.utc), F.lit(False)
    )
    statistics = CountryStatistics(messy.spark, str(tmp_path))
    statistics.build(data.with_tables(race_results=results_df.filter(~is_new)))
    initial_files = set(statistics.table.read().inputFiles())

    for _ in range(2):
        statistics.refresh(data, results_df.filter(is_new))

    stored_df = statistics.table.read()
    assert {
        Path(file).parent.name for file in initial_files ^ set(stored_df.inputFiles())
    } == {"part=2024"}
    assert_same_rows(
        collect_rows(stored_df.drop("refreshed")), messy.expected(country_season_stats)
    )


def test_interrupted_merge_keeps_previous_version_and_succeeds_on_retry(
    spark, tmp_path, monkeypatch
):
    _create_table(spark, tmp_path).upsert(
        [0, 1], frame(spark, [(1, 1), (11, 1)], SCHEMA), ["key"]
    )
    updates_df = frame(spark, [(1, 2), (21, 2)], SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Files, "rename", _raise_interrupted)
        _create_table(spark, tmp_path).upsert([0, 2], updates_df, ["key"])
    assert _read_sorted_rows(_create_table(spark, tmp_path)) == [(1, 1), (11, 1)]

    _create_table(spark, tmp_path).upsert([0, 2], updates_df, ["key"])
    assert _read_sorted_rows(_create_table(spark, tmp_path)) == [
        (1, 2),
        (11, 1),
        (21, 2),
    ]


def test_merge_applies_each_batch_id_once_and_can_empty_a_partition(spark, tmp_path):
    table = _create_table(spark, tmp_path)
    batch_df = frame(spark, [(1, 1), (11, 1)], SCHEMA)
    for batch_id in (0, 0, 1, 1, 0):
        table.merge([0, 1], lambda stored_df: stored_df.unionByName(batch_df), batch_id)
    table.merge([0], lambda stored_df: stored_df.filter("false"))
    assert _read_sorted_rows(table) == [(11, 1), (11, 1)]


def test_append_preserves_existing_files_until_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "_MAX_FOLDERS", 3)
    table = _create_table(spark, tmp_path)
    file_sets = []
    for batch_id in (0, 1, 1, 2, 3):
        table.append([0], frame(spark, [(1, batch_id)], SCHEMA), batch_id)
        file_sets.append(set(table.read().inputFiles()))
    assert (
        file_sets[0] < file_sets[1] == file_sets[2] < file_sets[3]
        and len(file_sets[4]) == 1
    )
    assert _read_sorted_rows(table) == [(1, 0), (1, 1), (1, 2), (1, 3)]


def test_merge_fails_on_concurrent_commit(spark, tmp_path):
    def simulate_concurrent_write(_):
        _create_table(spark, tmp_path).upsert(
            [0], frame(spark, [(1, 1)], SCHEMA), ["key"]
        )
        return frame(spark, [(2, 2)], SCHEMA)

    with pytest.raises(Py4JJavaError, match="already exists"):
        _create_table(spark, tmp_path).merge([0], simulate_concurrent_write)
    assert _read_sorted_rows(_create_table(spark, tmp_path)) == [(1, 1)]


def test_merge_rejects_writes_to_undeclared_partitions(spark, tmp_path):
    with pytest.raises(ValueError, match="partitions it did not name"):
        _create_table(spark, tmp_path).merge(
            [0], lambda _: frame(spark, [(11, 1)], SCHEMA)
        )


def test_table_instance_deletes_only_its_own_superseded_folders(spark, tmp_path):
    _create_table(spark, tmp_path).upsert([0], frame(spark, [(1, 0)], SCHEMA), ["key"])
    (previous_run_dir,) = tmp_path.glob("rows-*")
    table = _create_table(spark, tmp_path)
    for value in range(1, 5):
        table.upsert([0], frame(spark, [(1, value)], SCHEMA), ["key"])
    assert _read_sorted_rows(table) == [(1, 4)]
    assert previous_run_dir.exists() and len(list(tmp_path.glob("rows-*"))) == 3
    assert table.expired_folders() == [str(previous_run_dir)]


def test_metrics_fall_back_to_materialized_rows_on_observation_timeout(
    spark, monkeypatch
):
    monkeypatch.setattr(workspace, "_OBSERVATION_WAIT_SECONDS", 0.01)
    monkeypatch.setattr(Observation, "get", property(lambda _: time.sleep(2)))
    _, metrics = workspace.materialize_with_metrics(
        workspace.pin, spark.range(5), total=F.sum("id")
    )
    assert metrics == {"total": 10}


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert workspace.get_checkpoint_folder(configured_session) == "hdfs:///shared"


def test_small_batch_is_deduplicated_against_few_stored_rows(
    spark, tmp_path, monkeypatch
):
    def build_batch(ids_df, offset):
        return ids_df.selectExpr(
            "id DIV 10 AS race_id",
            "id % 10 AS driver_id",
            f"id + {offset} AS result_id",
            "1L AS constructor_id",
            "'1' AS position",
            "'2' AS points",
            "timestamp(NULL) AS published_at",
        )

    current_results = CurrentResults(spark, str(tmp_path))
    input_counts = []
    latest_version = versioned.latest_version
    current_results.merge(build_batch(spark.range(5000), 0))
    monkeypatch.setattr(
        versioned,
        "latest_version",
        lambda *args: input_counts.append(args[0].count()) or latest_version(*args),
    )
    current_results.merge(
        build_batch(spark.range(4990, 5010), 10_000).union(
            build_batch(spark.range(10), -100)
        )
    )

    assert sorted(row.result_id for row in current_results.table.read().collect()) == [
        *range(4990),
        *range(14_990, 15_010),
    ]
    assert len(input_counts) == 1 and input_counts[0] < 250


@pytest.mark.parametrize("task_rows", [1, 100])
def test_keep_latest_handles_null_keys_and_file_compaction(
    spark, tmp_path, monkeypatch, task_rows
):
    monkeypatch.setattr(versioned, "_MAX_FILES", 2)
    monkeypatch.setattr(versioned, "_TASK_ROWS", task_rows)
    table = VersionedTable(spark, str(tmp_path), SCHEMA, "zeroifnull(key) DIV 10")
    for rows in (
        [(None, 1), (1, 1), (1, 2), (2, 5), (3, 1)],
        [(None, 3)],
        [(2, 4), (3, 6)],
    ):
        table.keep_latest(frame(spark, rows, SCHEMA), ["key"], "value")
    stored_df = table.read()
    assert_same_rows(
        map(tuple, stored_df.collect()), [(None, 3), (1, 2), (2, 5), (3, 6)]
    )
    assert len(stored_df.inputFiles()) == 1
