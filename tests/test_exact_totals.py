"""Tests for order-independent sums and mergeable exact distinct counts."""

import json
from decimal import Decimal
from itertools import permutations
from random import Random

from pyspark.sql import functions as F

from pitboard.config import Scope
from pitboard.functions.sums import exact_sum, finalize_exact_sum
from pitboard.jobs.country_summaries import CountrySummaries
from pitboard.jobs.dashboards import publish_dashboard
from pitboard.plans.championship import Championship
from pitboard.plans.countries import (
    country_rollup,
    country_season_stats,
    country_top_driver,
    country_total_stats,
)
from pitboard.streaming.countries import stream_country_season_stats
from tests.support.compare import assert_same_rows
from tests.support.tables import Dataset, frame, collect_rows, write_tables


def _make_thai_results(spark, folder, results):
    """Build a dataset of Thai drivers from (year, driver_id, points) tuples, with one race per year."""
    rows = [
        dict(result_id=i, race_id=year, driver_id=id_, points=points)
        for i, (year, id_, points) in enumerate(results)
    ]
    races = [
        {"race_id": year, "series_id": 1, "year": year, "round": 1}
        for year in {row[0] for row in results}
    ]
    driver_defaults = {"forename": "No.", "nationality": "Thai"}
    drivers = [
        driver_defaults | {"driver_id": id_, "surname": str(id_)}
        for id_ in {row[1] for row in results}
    ]
    return Dataset(
        spark, write_tables(folder, races=races, drivers=drivers, race_results=rows)
    )


def test_exact_sum_matches_decimal_sum_regardless_of_order_and_grouping(spark):
    rng = Random(1)
    values = [f"{rng.uniform(-50, 50):.{rng.randrange(12)}f}" for _ in range(500)] + [
        "1e300",
        "-1e300",
        "99999.9",
    ]
    expected = float(sum(Decimal(value) for value in values if "e" not in value))
    for num_groups in (1, 7, 90):
        df = frame(
            spark,
            [(rng.randrange(num_groups), float(value)) for value in values],
            "lot int, points double",
        )
        partial_sums_df = df.groupBy("lot").agg(exact_sum("points").alias("points"))
        assert partial_sums_df.agg(finalize_exact_sum("points")).first()[0] == expected


def test_midpoint_rounding_is_independent_of_row_order(spark, tmp_path):
    orders = enumerate(permutations(["0.1", "0.2", "0.15"]), 2000)
    dataset = _make_thai_results(
        spark,
        tmp_path,
        [(year, -year, points) for year, order in orders for points in order],
    )
    for report in (country_season_stats, stream_country_season_stats):
        assert [row["points"] for row in dataset.run(report)] == [0.4] * 6
    assert sorted(row["points"] for row in dataset.run(country_rollup)) == [0.4] * 6 + [
        2.7
    ]
    assert dataset.run(country_top_driver) == [
        {"iso3": "THA", "driver": "No. -2000", "points": 0.45}
    ]

    publish_dashboard(
        Championship.read(spark, dataset.folder), str(tmp_path / "charts.json")
    )
    seasons = json.loads((tmp_path / "charts.json").read_text())["choropleth_data"]
    assert [season["points"] for season in seasons.values()] == [{"THA": 0.4}] * 6


def test_summaries_count_distinct_ids_across_batches_and_seasons(spark, tmp_path):
    ids = [-(2**63), -32768, -1, 0, 1, 32768, 32769, 2**63 - 1]
    seasons = {2000: ids[:5], 2001: ids[3:], 2003: ids[:4]}
    dataset = _make_thai_results(
        spark,
        tmp_path,
        [(year, id_, "1") for year in seasons for id_ in seasons[year]] * 2,
    )
    data = Championship.read(spark, dataset.folder)
    summaries = CountrySummaries(spark, str(tmp_path))
    for batch_id in (0, 1, 1):
        summaries.add(
            data,
            data.tables["race_results"].filter(
                (F.col("result_id") > 16) == bool(batch_id)
            ),
            batch_id,
        )

    assert summaries.period(2001, 2003).select("points", "drivers").collect() == [
        (18, 8)
    ]
    turnover_df = summaries.turnover().select(
        "year", "drivers", "newcomers", "retained", "returned", "drivers_so_far"
    )
    assert sorted(turnover_df.collect()) == [
        (2000, 5, 5, 0, 0, 5),
        (2001, 5, 3, 2, 0, 8),
        (2003, 4, 0, 0, 4, 8),
    ]


def test_period_query_reads_only_summary_partitions_in_range(messy, tmp_path):
    summaries = CountrySummaries(messy.spark, str(tmp_path))
    summaries.build(Championship.read(messy.spark, messy.folder))
    period_df = summaries.period(2001, 2010)
    assert {file.split("part=")[1][:4] for file in period_df.inputFiles()} <= {
        "2001",
        "2003",
        "2010",
    }
    assert_same_rows(
        collect_rows(period_df), messy.run(country_total_stats, scope=Scope(2001, 2010))
    )
