"""Sums that do not depend on the order of the rows.

Doubles round after every addition, so 0.1 + 0.2 + 0.15 lies above 0.45 in one order and not in another,
and a cluster has no fixed order. An *exact amount* holds a number's decimal digits instead, to 15 places.
Such amounts can be summed in any number of steps, stored, and summed further without any rounding.

The digits have room for 10 ** 12 rows. That leaves none for a cell of 10 ** 11 or more, which no sport
awards; such cells are summed apart, as doubles, so that they neither fail a job nor drown the others.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_TYPE = "decimal(38, 15)"
_OVERFLOW_THRESHOLD = 1e11

EXACT_SUM_TYPE = f"struct<digits: {_DECIMAL_TYPE}, outsized: double>"


def exact_sum(number: str) -> Column:
    """An aggregate: the exact amount that an SQL expression for doubles adds up to."""
    digits = f"sum(try_cast(if(abs({number}) < {_OVERFLOW_THRESHOLD}D, {number}, 0) AS {_DECIMAL_TYPE}))"
    return F.expr(
        f"struct({digits} AS digits, sum(if(abs({number}) >= {_OVERFLOW_THRESHOLD}D, {number}, 0)) AS outsized)"
    )


def merged_sum(amount: str) -> Column:
    """An aggregate: the exact amount that a column of exact amounts adds up to."""
    return F.expr(
        f"struct(sum({amount}.digits) AS digits, sum({amount}.outsized) AS outsized)"
    )


def exact_sum_to_double(amount: Column) -> Column:
    """The double that is nearest to an exact amount."""
    return amount["digits"].cast("double") + amount["outsized"]


def finalize_exact_sum(amount: str) -> Column:
    """An aggregate: what a column of exact amounts adds up to, as a double."""
    return exact_sum_to_double(merged_sum(amount))
