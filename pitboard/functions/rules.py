"""Sporting rules shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PODIUM_PLACES = 3


def is_win() -> Column:
    """Return whether the numeric ``position`` is 1; false for an unclassified car."""
    return F.expr("position <=> 1")


def is_podium() -> Column:
    """Return whether the numeric ``position`` is at most 3, with no lower bound; false for an unclassified car."""
    return F.expr(f"coalesce(position <= {PODIUM_PLACES}, false)")


def is_unclassified() -> Column:
    """Return whether the numeric ``position`` is null."""
    return F.isnull("position")


def is_retirement() -> Column:
    """Return whether the raw ``position_text`` indicates a retirement."""
    return F.expr("position_text <=> 'R'")


def meets_min_age(min_age: int) -> Column:
    """Return whether the driver is at least ``min_age`` by the end of ``year``; true if the age is unknown."""
    return F.expr(f"coalesce(CAST(year AS bigint) - birth_year >= {min_age:d}, true)")


def round_chart_points(points: Column) -> Column:
    """Round points to one decimal place for the map chart, using half-even rounding."""
    return F.bround(points, 1)
