"""Detection of consecutive runs (gaps and islands) and time-based sessionization."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def run_number(value: Column, window: WindowSpec) -> Column:
    """Assign a 1-based number to each run of consecutive rows with the same ``value``, which must not be null."""
    is_run_start = ~value.eqNullSafe(F.lag(value).over(window))
    return F.count_if(is_run_start).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )


def time_bucket(timestamp_col: str, length: timedelta) -> Column:
    """Return the index of the fixed-length time bucket that contains the timestamp."""
    micros = length // timedelta(microseconds=1)
    return F.expr(
        f"(unix_micros({timestamp_col}) - pmod(unix_micros({timestamp_col}), {micros})) DIV {micros}"
    )


def merge_sessions(
    intervals: DataFrame, keys: Sequence[str], gap: timedelta, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's intervals (``first_at`` to ``last_at``) that are at most ``gap`` apart, summing ``sum_cols``.

    Intervals may be single events or sessions from an earlier call. Those that start in the same time
    bucket of length ``gap`` always share a session and are pre-aggregated before the shuffle, so the
    window processes at most one row per bucket, even for a hot key.
    """
    session_aggs = [
        F.expr("min(first_at) AS first_at"),
        F.expr("max(last_at) AS last_at"),
    ]
    session_aggs += [F.sum(column).alias(column) for column in sum_cols]
    buckets = intervals.groupBy(*keys, time_bucket("first_at", gap).alias("_slot")).agg(
        *session_aggs
    )

    window = Window.partitionBy(*keys).orderBy("_slot")
    max_previous_end = F.max(F.unix_micros("last_at")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.unix_micros("first_at") - max_previous_end > gap // timedelta(
        microseconds=1
    )
    session_id = F.count_if(is_new_session).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        buckets.withColumn("_session", session_id)
        .groupBy(*keys, "_session")
        .agg(*session_aggs)
        .drop("_session")
    )
