"""Driver Elo ratings based on pairwise comparisons of finishing positions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitboard.config import PAIR_LIMIT, get_shuffle_partitions
from pitboard.models.finishes import get_comparable_finishes
from pitboard.operators.combine import union_all
from pitboard.operators.skew import broadcast_if_small
from pitboard.plans.championship import ENTRY_KEYS, Championship
from pitboard.sources.workspace import materialize_with_metrics, pin, stage

START_RATING = 1500
# Maximum rating change from a single race.
K_FACTOR = 16
# Rating difference at which the higher-rated driver is ten times as likely to finish ahead.
RATING_SCALE = 400


def driver_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's year-end Elo rating for every year they raced, across all series and eras.

    Each classified driver is compared with all others in the race, using start-of-year ratings. Each year
    depends on the previous one, so years run sequentially while races within a year run in parallel.
    """
    # The self-comparison counts as a draw in both the actual and expected score, so it cancels out.
    finishes = get_comparable_finishes(Championship.read(spark, data_dir), "year")
    finishes = finishes.selectExpr(
        "year", *ENTRY_KEYS, "field", "field - ahead - level / 2 AS score"
    )
    finishes = stage(finishes.hint("rebalance", "year"), partition_by=["year"])
    max_field_sizes = dict(finishes.groupBy("year").agg(F.max("field")).collect())

    ratings = finishes.selectExpr(
        "year", "driver_id", "0L AS races", "0D AS rating"
    ).limit(0)
    driver_count = 0
    history = [ratings]
    for year in sorted(max_field_sizes):
        prev_ratings = broadcast_if_small(
            ratings.select("driver_id", "rating"), driver_count
        )
        entries = (
            finishes.filter(f"year = {year}")
            .join(prev_ratings, "driver_id", "left")
            .fillna({"rating": START_RATING})
        )
        prev_changes = ratings.selectExpr(
            "driver_id", "0 AS races", f"rating - {START_RATING} AS change"
        )
        new_ratings = (
            _compute_rating_changes(entries, max_field_sizes[year])
            .unionByName(prev_changes)
            .groupBy("driver_id")
            .agg(
                F.expr("sum(races) AS races"),
                F.expr(f"{START_RATING} + sum(change) AS rating"),
            )
        )
        ratings, metrics = materialize_with_metrics(
            pin, new_ratings, drivers=F.count("*")
        )
        driver_count = metrics["drivers"]
        history.append(ratings.filter("races > 0").withColumn("year", F.lit(year)))
    return union_all(history)


def _compute_rating_changes(entries: DataFrame, max_field_size: int) -> DataFrame:
    """Compute the rating change from each finish, as one partial change per ``opponents`` list."""
    limit = PAIR_LIMIT.get(entries.sparkSession)
    opponents = F.collect_list("rating").over(Window.partitionBy("race_id"))
    by_race = entries.filter(f"field <= {limit}").repartition(
        get_shuffle_partitions(entries.sparkSession), "race_id"
    )
    matchups = by_race.withColumns({"opponents": opponents, "races": F.lit(1)})
    if max_field_size > limit:
        matchups = union_all(
            [
                matchups,
                _pair_opponents_by_tile(entries.filter(f"field > {limit}"), limit),
            ]
        )
    win_probability = f"1 / (1 + pow(10, (other - rating) / {RATING_SCALE}))"
    expected_score = (
        f"aggregate(opponents, 0D, (total, other) -> total + {win_probability})"
    )
    rating_change = (
        f"{K_FACTOR} * (races * score - {expected_score}) / (field - 1) AS change"
    )
    return matchups.selectExpr("driver_id", "races", rating_change)


def _pair_opponents_by_tile(entries: DataFrame, limit: int) -> DataFrame:
    """Hash large fields into buckets, with one tile per bucket pair. A finish counts only in its diagonal tile."""
    num_buckets = f"ceil(field / {limit})"
    buckets = entries.groupBy(
        "race_id", "field", F.expr(f"pmod(xxhash64(driver_id), {num_buckets}) AS band")
    )
    buckets = buckets.agg(
        F.expr("collect_list(struct(driver_id, rating, score)) AS drivers")
    )
    buckets = buckets.withColumn(
        "other_band", F.expr(f"explode(sequence(0, {num_buckets} - 1))")
    )
    opponents = buckets.selectExpr(
        "race_id",
        "other_band AS band",
        "band AS other_band",
        "drivers.rating AS opponents",
    )
    join_keys = ["race_id", "band", "other_band"]
    tiles = buckets.repartition(
        get_shuffle_partitions(entries.sparkSession), *join_keys
    ).join(opponents.hint("shuffle_hash"), join_keys)
    return tiles.selectExpr(
        "field", "opponents", "int(band = other_band) AS races", "inline(drivers)"
    )
