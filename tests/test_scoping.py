"""Test the Bloom filters and bucketing that reduce the cost of joining results and standings to races."""

import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pitboard.config import FILTER_KEYS
from pitboard.jobs.bucketing import bucket_tables
from pitboard.jobs.enriched import results_enriched
from pitboard.operators.key_filters import build_bloom_predicate
from pitboard.plans.audits import orphan_reference_audit
from pitboard.plans.calendars import get_animated_seasons
from pitboard.plans.championship import PER_SERIES, Championship
from pitboard.sources.schemas import DASHBOARD_FACTS
from pitboard.sources.tables import read_table
from tests.support.compare import assert_same_rows
from tests.support.tables import Dataset, collect_rows, write_tables


@pytest.fixture(scope="module")
def bucketed(messy, tmp_path_factory):
    """Bucket the messy tables, then drop their catalog entries to simulate reading from a new application."""
    folder = str(tmp_path_factory.mktemp("bucketed") / "it's here")
    bucket_tables(messy.spark, messy.folder, folder, buckets=4)
    for table in messy.spark.catalog.listTables(pattern="pitboard_*"):
        messy.spark.sql(f"DROP TABLE {table.name}")
    return Dataset(messy.spark, folder)


def test_bloom_predicate_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(-30_000, 30_000, 20).union(spark.range(1).select(F.lit(None)))
    filtered_df = (
        spark.range(-50_000, 50_000)
        .selectExpr("int(id) AS id")
        .filter(build_bloom_predicate(keys_df, "id"))
    )
    true_positives, false_positives, min_id = filtered_df.selectExpr(
        "count_if(id % 20 = 0)", "count_if(id % 20 != 0)", "min(id)"
    ).first()
    assert (true_positives, min_id) == (
        3000,
        -30_000,
    ) and false_positives < 0.01 * 57_000


def test_bloom_predicate_uses_range_above_key_limit_and_rejects_all_without_keys(spark):
    session = spark.newSession()
    session.conf.set(FILTER_KEYS.key, "2")
    assert (
        session.range(100)
        .filter(build_bloom_predicate(session.range(10, 40, 10), "id"))
        .count()
        == 21
    )
    assert (
        session.range(100)
        .filter(build_bloom_predicate(session.range(0), "id"))
        .isEmpty()
    )


def test_bloom_filter_is_skipped_when_calendar_is_broadcast(small_sample, capsys):
    Championship.read(small_sample.spark, small_sample.folder).in_scope(
        "race_results"
    ).explain()
    assert "Subquery" not in capsys.readouterr().out


@pytest.mark.parametrize("table", DASHBOARD_FACTS)
def test_bucketed_facts_preserve_rows_and_join_races_without_shuffle(
    messy, bucketed, table, capsys
):
    assert_same_rows(
        collect_rows(read_table(bucketed.spark, bucketed.folder, table)),
        messy.raw(table),
    )
    Championship.read(bucketed.spark, bucketed.folder).as_loaded().in_scope(
        table
    ).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert re.search(r"PartitionFilters: \[.*year#\d+ >= 2000", plan)


@pytest.mark.parametrize("report", [results_enriched, orphan_reference_audit])
def test_reports_return_same_rows_on_bucketed_tables(messy, bucketed, report):
    assert_same_rows(bucketed.run(report), messy.expected(report))


def test_recent_seasons_per_series_match_with_and_without_bucketing(messy, bucketed):
    unbucketed_data, bucketed_data = (
        Championship.read(dataset.spark, dataset.folder)
        for dataset in (messy, bucketed)
    )
    seasons = get_animated_seasons(unbucketed_data, PER_SERIES)
    assert_same_rows(
        *(
            collect_rows(data.in_seasons("driver_standings", seasons))
            for data in (bucketed_data, unbucketed_data)
        )
    )


def test_skewed_race_is_spread_across_buckets_and_old_partitions_are_pruned(
    strained_spark, tmp_path
):
    races = [
        {"race_id": year, "series_id": 1, "year": year, "round": 1}
        for year in range(2010, 2016)
    ]
    standings = [
        {"driver_standing_id": id_, "race_id": min(2010 + id_, 2015), "driver_id": id_}
        for id_ in range(400)
    ]
    source_dir = write_tables(
        tmp_path / "plain", races=races, driver_standings=standings
    )
    output_dir = tmp_path / "bucketed"
    bucket_tables(strained_spark, source_dir, str(output_dir), buckets=4)
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in output_dir.glob("driver_standings.parquet/year=2015/part-*")
    ]
    assert len(row_counts) == 4 and max(row_counts) < 160

    # Corrupt the oldest season's file so that the read fails unless its partition is pruned.
    (oldest_file,) = Path(output_dir).glob("driver_standings.parquet/year=2010/part-*")
    oldest_file.write_bytes(b"not Parquet")
    data = Championship.read(strained_spark, str(output_dir))
    assert (
        len(data.in_seasons("driver_standings", get_animated_seasons(data)).collect())
        == 399
    )
    with pytest.raises(ValueError, match="folder that they are read from"):
        bucket_tables(strained_spark, source_dir, f"{source_dir}/")
