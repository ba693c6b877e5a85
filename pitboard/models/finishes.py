"""Finishing positions as relative ranks within a race, comparable across field sizes."""

from pyspark.sql import DataFrame

from pitboard.operators.ranking import with_rank_counts
from pitboard.plans.championship import ENTRY_KEYS, Championship
from pitboard.sources.workspace import stage


def get_comparable_finishes(championship: Championship, *columns: str) -> DataFrame:
    """Return classified entries, including the given ``columns``, for races with at least two of them.

    ``field`` is the number of classified entries in the race, ``ahead`` the number with a better
    position, and ``level`` the number tied on the same position, including this entry.
    """
    classified = (
        championship.entries()
        .filter("position IS NOT NULL")
        .selectExpr(*ENTRY_KEYS, *columns, "-position AS merit")
    )
    ranked = with_rank_counts(stage(classified), ["race_id"], standing=["merit"])
    return ranked.filter("group_size > 1").selectExpr(
        *ENTRY_KEYS, *columns, "group_size AS field", "standing.*"
    )
