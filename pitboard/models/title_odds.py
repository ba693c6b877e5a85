"""Mid-season title probabilities from a Monte Carlo simulation of the remaining races."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboard.config import WINDOW_LIMIT, get_shuffle_partitions
from pitboard.operators.scans import count_before, scan_groups
from pitboard.operators.skew import with_group_aggregates
from pitboard.plans.championship import ENTRY_KEYS, SEASON_KEYS, Championship
from pitboard.sources.workspace import pin, stage

_LEADERS_SCHEMA = "series_id bigint, year int, trial bigint, driver_id bigint, total double, trials bigint"
# Maximum number of array elements that a task holds for one batch of trials.
_MAX_CELLS = 1 << 21


def season_title_odds(
    spark: SparkSession, data_dir: str, trials: int = 10_000, seed: int = 0
) -> DataFrame:
    """Estimate each driver's mid-season title probability in every championship.

    Each trial samples the remaining races with replacement from the first-half races; ties go to the smaller
    driver id. With the default number of trials, the standard error is at most 0.005. A very large season is
    split into hash buckets of drivers, which run in separate tasks using the same random draws.
    """
    first_half = _get_first_half_entries(Championship.read(spark, data_dir))

    def simulate_trials(entries: pa.Table) -> pa.Table:
        season = entries.slice(0, 1).to_pylist()[0]
        entries = entries.sort_by("driver_id")
        driver_ids, driver_offsets = np.unique(
            entries["driver_id"].to_numpy(), return_index=True
        )
        races = entries["race"].to_numpy()
        points = entries["points"].to_numpy()
        rng = np.random.default_rng(
            [value % (1 << 64) for value in (seed, season["series_id"], season["year"])]
        )
        race_probs = np.full(season["races"], 1 / season["races"])
        batch_size = 1 + _MAX_CELLS // max(season["races"], len(races))
        leaders, totals = [], []
        for batch_start in range(0, trials, batch_size):
            race_counts = 1 + rng.multinomial(
                season["races_left"], race_probs, min(batch_size, trials - batch_start)
            )
            scores = np.add.reduceat(
                race_counts[:, races] * points, driver_offsets, axis=1
            ).round(9)
            leaders.append(driver_ids[scores.argmax(axis=1)])
            totals.append(scores.max(axis=1))
        leaders = np.concatenate(leaders)
        totals = np.concatenate(totals)
        counts = np.ones(trials, np.int64)
        if season["bands"] == 1:
            # With a single bucket the leaders are final, so pre-aggregate to one row each before the shuffle.
            leaders, first_idx, counts = np.unique(
                leaders, return_index=True, return_counts=True
            )
            totals = totals[first_idx]
        keys = entries.select(SEASON_KEYS).take(np.zeros(len(leaders), np.int64))
        result_cols = {
            "trial": np.arange(len(leaders)),
            "driver_id": leaders,
            "total": totals,
            "trials": counts,
        }
        return pa.table({name: keys[name] for name in SEASON_KEYS} | result_cols)

    buckets = first_half.withColumn("band", F.expr("pmod(xxhash64(driver_id), bands)"))
    buckets = buckets.repartition(
        get_shuffle_partitions(spark), *SEASON_KEYS, "band"
    ).groupBy(*SEASON_KEYS, "band")
    champions = buckets.applyInArrow(simulate_trials, _LEADERS_SCHEMA).groupBy(
        *SEASON_KEYS, "trial", "trials"
    )
    champions = champions.agg(
        F.expr("min_by(driver_id, struct(-total, driver_id)) AS driver_id")
    )
    title_probs = champions.groupBy(*SEASON_KEYS, "driver_id").agg(
        F.expr(f"sum(trials) / {trials} AS title_chance")
    )
    standings = first_half.groupBy(*SEASON_KEYS, "driver_id").agg(
        F.expr("sum(points) AS early_points"), F.expr("max(races_left) AS races_left")
    )
    return standings.join(title_probs, [*SEASON_KEYS, "driver_id"], "left").fillna(
        {"title_chance": 0}
    )


def _get_first_half_entries(championship: Championship) -> DataFrame:
    """Return each season's first-half entries. ``race`` indexes their contested races and ``races`` counts them."""
    calendar = championship.races.select(*SEASON_KEYS, "round", "race_id")
    calendar = stage(
        with_group_aggregates(calendar, SEASON_KEYS, F.expr("count(*) AS listed"))
    )
    calendar = scan_groups(
        calendar, SEASON_KEYS, ["round", "race_id"], earlier=count_before()
    )
    first_half = calendar.filter("earlier < listed DIV 2")
    first_half = first_half.selectExpr(
        *SEASON_KEYS, "race_id", "listed - listed DIV 2 AS races_left"
    )
    entries = stage(
        championship.current_results("race_results")
        .select(*ENTRY_KEYS, "points")
        .join(first_half, "race_id")
    )
    contested = scan_groups(
        pin(entries.groupBy(*SEASON_KEYS, "race_id").count()),
        SEASON_KEYS,
        ["race_id"],
        race=count_before(),
    )
    num_buckets = F.expr(
        f"ceil(sum(count) / {WINDOW_LIMIT.get(entries.sparkSession)}) AS bands"
    )
    contested = with_group_aggregates(
        contested, SEASON_KEYS, F.expr("count(*) AS races"), num_buckets
    )
    return entries.join(
        stage(contested.select("race_id", "race", "races", "bands")), "race_id"
    )
