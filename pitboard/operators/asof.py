"""Point-in-time lookups: as-of joins and aggregation over intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(
    snapshots: DataFrame,
    timeline: DataFrame,
    keys: Sequence[str],
    entity_col: str,
    step_col: str,
) -> DataFrame:
    """Return each entity's latest snapshot at or before every step of its group's timeline.

    ``snapshots`` must be unique by keys, entity and step, and ``timeline`` by keys and step. The whole
    snapshot row is forward-filled, including nulls, and its own step is renamed ``source_<step_col>``.
    An entity has no rows before its first snapshot, and values are never filled across groups.
    """
    source_col = f"source_{step_col}"
    valid_until = F.lead(step_col).over(
        Window.partitionBy(entity_col, *keys).orderBy(step_col)
    )
    spans = snapshots.withColumn("_until", valid_until).withColumnRenamed(
        step_col, source_col
    )
    in_range = f"{step_col} >= {source_col} AND (_until IS NULL OR {step_col} < _until)"
    return spans.join(timeline, list(keys)).filter(in_range).drop("_until")


def max_over_spans(
    spans: DataFrame, steps: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """For each step, return the maximum of each value column over the spans covering it, or null if none do.

    ``steps`` indexes each group's rows in ``step``, from 0 to ``steps`` - 1. A span covers the
    half-open interval [``start``, ``stop``).

    A range join of spans to steps would be quadratic. Instead, as in a segment tree, each span is
    decomposed into aligned blocks of 1, 2, 4, ... steps, the maximum is aggregated per block, and
    each step joins to the one block of each size that contains it.
    """
    levels = spans.filter("start < stop").withColumn(
        "_level", F.expr(_explode_levels_sql("stop - start"))
    )
    block_ranges = levels.selectExpr(
        *keys,
        *value_cols,
        "_level",
        "shiftright(start - 1, _level) + 1 AS low",
        "shiftright(stop, _level) - 1 AS high",
    )
    # Only a span's first and last block at each level can lack a sibling; the rest are covered by their parents.
    unpaired = (
        "explode(array(if(low % 2 = 1, low, NULL), if(high % 2 = 0, high, NULL)))"
    )
    span_blocks = (
        block_ranges.filter("low <= high")
        .withColumn("_block", F.expr(unpaired))
        .filter("_block IS NOT NULL")
    )
    max_aggs = [F.max(name).alias(name) for name in value_cols]
    block_maxima = span_blocks.groupBy(*keys, "_level", "_block").agg(*max_aggs)

    lookups = steps.withColumn("_level", F.expr(_explode_levels_sql("steps")))
    lookups = lookups.withColumn("_block", F.expr("shiftright(step, _level)"))
    return (
        lookups.join(block_maxima, [*keys, "_level", "_block"], "left")
        .groupBy(*steps.columns)
        .agg(*max_aggs)
    )


def _explode_levels_sql(length: str) -> str:
    return f"explode(sequence(0, length(bin({length})) - 1))"
