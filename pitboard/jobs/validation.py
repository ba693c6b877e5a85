"""Data quality checks that quarantine raw results the charts would silently drop, coerce or double-count."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboard.config import DEFAULT_SCOPE, Scope
from pitboard.functions.cells import MISSING_MARKER, is_whole_number, number
from pitboard.functions.rules import meets_min_age
from pitboard.plans.championship import ENTRY_KEYS, Championship
from pitboard.sources.tables import store_table
from pitboard.sources.workspace import new_scratch_path, stage

# Reasons for quarantining a result, in the order they are reported.
VIOLATION_REASONS = (
    "unknown_race",
    "unknown_driver",
    "unknown_constructor",
    "under_age",
    "bad_position",
    "bad_points",
    "repeated",
    "superseded",
)


def find_rule_violations(championship: Championship) -> DataFrame:
    """Return each ``result_id`` that violates a rule, with its row count (``copies``) and ``reasons``."""
    raw_df = championship.tables["race_results"]
    position = number("position")
    entry_counts_df = raw_df.groupBy(ENTRY_KEYS).agg(
        F.expr("max(result_id) AS latest_id"), F.expr("count(*) AS filings")
    )
    value_violations = {
        "bad_position": _is_invalid_value(
            "position", is_whole_number(position) & (position >= 1)
        ),
        "bad_points": _is_invalid_value("points", number("points").isNotNull()),
    }
    joined_df = (
        raw_df.withColumns(value_violations)
        .join(stage(entry_counts_df.filter("filings > 1")), ENTRY_KEYS, "left")
        .join(championship.races.select("race_id", "year"), "race_id", "left")
        .join(
            championship.drivers.selectExpr(
                "driver_id", "birth_year", "true AS known_driver"
            ),
            "driver_id",
            "left",
        )
        .join(
            championship.teams.selectExpr("constructor_id", "true AS known_team"),
            "constructor_id",
            "left",
        )
    )
    row_violations = {
        "unknown_race": F.isnull("year"),
        "unknown_driver": F.isnull("known_driver"),
        "unknown_constructor": F.isnull("known_team"),
        "under_age": ~meets_min_age(championship.scope.min_age),
        "superseded": F.expr("result_id < latest_id"),
    }
    flag_columns = [*value_violations, *row_violations]
    # Duplicates share a race and driver, so only the few candidate rows need to be counted by id.
    candidates_df = joined_df.withColumns(row_violations).filter(
        " OR ".join([*flag_columns, "filings > 1"])
    )
    counts_df = candidates_df.groupBy("result_id", *flag_columns).agg(
        F.expr("count(*) AS copies"), F.expr("count(*) > 1 AS repeated")
    )
    reasons = F.array_compact(
        F.array(*(F.when(F.col(reason), reason) for reason in VIOLATION_REASONS))
    )
    return counts_df.filter(" OR ".join(VIOLATION_REASONS)).select(
        "result_id", "copies", reasons.alias("reasons")
    )


def _is_invalid_value(column_name: str, is_valid: Column) -> Column:
    return ~F.coalesce((F.col(column_name) == MISSING_MARKER) | is_valid, F.lit(False))


def results_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Write all raw results partitioned by validation verdict, and return those needing review with reasons.

    A single write produces the ``verdict=passed`` and ``verdict=review`` partitions of ``validated_results``,
    so every row ends up in exactly one.
    """
    championship = Championship.read(spark, data_dir, scope)
    validated_df = championship.tables["race_results"].join(
        stage(find_rule_violations(championship)), "result_id", "left"
    )
    validated_df = validated_df.withColumn(
        "verdict", F.expr("if(reasons IS NULL, 'passed', 'review')")
    )
    stored_df = store_table(
        validated_df,
        output_dir or new_scratch_path(spark),
        "validated_results",
        partition_by=["verdict"],
    )
    return (
        stored_df.filter("verdict = 'review'")
        .select("result_id", *ENTRY_KEYS, "copies", "reasons")
        .distinct()
    )
