"""Tests that scratch tables are retained while in use and deleted afterwards."""

from pathlib import Path

import pytest

from pitboard.sources.workspace import (
    materialize_and_clean_up,
    session_folder,
    shuffles_freed,
    stage,
    make_iteration_stager,
)

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def list_scratch_tables(spark):
    return {
        marker.parent
        for marker in Path(session_folder(spark).removeprefix("file:")).rglob(
            "_SUCCESS"
        )
    }


def ids(df):
    return sorted(row.id for row in df.collect())


def test_nested_materialization_keeps_only_final_result(spark):
    input_df = stage(spark.range(6))
    tables_before = list_scratch_tables(spark)

    def run_outer_step():
        even_df = materialize_and_clean_up(
            spark, lambda: stage(stage(input_df).filter("id % 2 = 0"))
        )
        return stage(even_df.filter("id > 0"))

    assert ids(materialize_and_clean_up(spark, run_outer_step)) == [2, 4]
    assert (
        tables_before < list_scratch_tables(spark)
        and len(list_scratch_tables(spark) - tables_before) == 1
    )
    assert ids(input_df) == list(range(6))


def test_failed_step_is_cleaned_up_and_later_tables_are_retained(spark):
    tables_before = list_scratch_tables(spark)

    def stage_and_raise():
        stage(spark.range(3))
        raise KeyError("stopped")

    with pytest.raises(KeyError):
        materialize_and_clean_up(spark, stage_and_raise)
    assert list_scratch_tables(spark) == tables_before
    staged_df = stage(spark.range(2))
    materialize_and_clean_up(spark, lambda: spark.range(0))
    assert ids(staged_df) == [0, 1]


def test_iteration_stager_keeps_only_latest_state(spark):
    tables_before = list_scratch_tables(spark)
    stage_next = make_iteration_stager(spark)
    state_df = spark.range(2)
    for _ in range(4):
        state_df = stage_next(state_df.selectExpr("id + 10 AS id"))
        assert len(list_scratch_tables(spark) - tables_before) == 1
    assert ids(state_df) == [40, 41]


def test_restores_original_shuffle_cleanup_config(spark):
    original_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    with shuffles_freed(spark):
        with shuffles_freed(spark):
            pass
        assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == original_value
