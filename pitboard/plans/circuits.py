"""Circuit reports: lap records, travel distances, and finishing positions by grid position."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboard.functions.cells import duration_ms, is_whole_number
from pitboard.functions.geo import great_circle_km, is_valid_coordinate
from pitboard.operators.ranking import first_per_group
from pitboard.operators.scans import (
    max_before,
    min_before,
    scan_groups,
    scan_large_groups,
)
from pitboard.plans.championship import SEASON_KEYS, Championship

# Positions above this value are treated as data entry errors and counted as non-finishes.
_LAST_PLACE = 999


def circuit_lap_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each circuit's lap record history, one row per record-setting race. Undated races are excluded."""
    data = Championship.read(spark, data_dir)
    laps = data.current_results(
        "race_results", lap_ms=duration_ms("fastest_lap_time")
    ).filter("lap_ms > 0")
    fastest_laps = first_per_group(laps, ["race_id"], ["lap_ms", "driver_id"]).join(
        data.races, "race_id"
    )
    fastest_laps = fastest_laps.filter("race_date IS NOT NULL").select(
        "circuit_id", "race_id", "race_date", "driver_id", "lap_ms"
    )
    history = scan_large_groups(
        fastest_laps,
        ["circuit_id"],
        ["race_date", "race_id"],
        record_ms=min_before("lap_ms"),
    )
    circuit_names = data.tables["circuits"].selectExpr("circuit_id", "name AS circuit")
    return (
        history.filter("record_ms IS NULL OR lap_ms < record_ms")
        .join(circuit_names, "circuit_id", "left")
        .selectExpr(
            "circuit_id",
            "circuit",
            "race_id",
            "race_date",
            "driver_id",
            "lap_ms",
            "record_ms - lap_ms AS improvement_ms",
        )
    )


def season_travel_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each season's travel distance between circuits, skipping races without valid coordinates."""
    data = Championship.read(spark, data_dir)
    coordinates = (
        data.tables["circuits"]
        .filter(is_valid_coordinate("lat", "lng"))
        .select("circuit_id", "lat", "lng")
    )
    races = data.races.select(*SEASON_KEYS, "round", "race_id", "circuit_id").join(
        coordinates, "circuit_id", "left"
    )
    race_location = F.expr("if(lat IS NULL, NULL, struct(round, race_id, lat, lng))")
    legs = scan_groups(
        races, SEASON_KEYS, ["round", "race_id"], previous=max_before(race_location)
    )
    return (
        legs.withColumn(
            "km", great_circle_km("previous.lat", "previous.lng", "lat", "lng")
        )
        .groupBy(SEASON_KEYS)
        .agg(
            F.expr("count(lat) AS stops"),
            F.expr("count_if(lat IS NULL) AS skipped"),
            F.expr("zeroifnull(sum(km)) AS total_km"),
            F.expr("zeroifnull(max(km)) AS longest_km"),
        )
    )


def grid_finish_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heatmap data: the distribution of finishing positions per grid position, for races and for sprints."""
    starters = (
        Championship.read(spark, data_dir)
        .race_and_sprint_results()
        .filter("grid IS NOT NULL")
    )
    position = F.col("position")
    finish = F.when(
        position.between(1, _LAST_PLACE) & is_whole_number(position),
        position.try_cast("int"),
    )
    finish_counts = starters.groupBy("source", "grid", finish.alias("finish")).agg(
        F.expr("count(*) AS entries")
    )
    return finish_counts.withColumn(
        "share", F.expr("entries / sum(entries) OVER (PARTITION BY source, grid)")
    )
