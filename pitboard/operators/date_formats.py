"""Date format inference for string columns.

A single value such as 4/5/1990 could be in April or May, but the rest of the column can disambiguate it. Each
value votes for every format it matches, and the format with the most votes parses them all. Votes are partially
aggregated in each task, so only one small row per source is shuffled, and the result is independent of row order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitboard.functions.dates import COMMON_FORMATS, parse_date_strict
from pitboard.operators.skew import broadcast_if_small
from pitboard.sources.workspace import materialize_with_metrics, stage


def infer_date_format(
    df: DataFrame,
    input_col: str,
    formats: Sequence[str] = COMMON_FORMATS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the ``source_format`` matching the most values and its match count (``votes``), per source or overall.

    Ties go to the format listed first. If no value matches any format, the format is null with 0 votes.
    """
    if not formats:
        raise ValueError("there must be at least one format to choose from")
    vote_counts = df.groupBy(*by).agg(
        F.array(*(F.count(parse_date_strict(input_col, fmt)) for fmt in formats)).alias(
            "votes"
        )
    )
    max_votes = F.array_max("votes")
    best_format = F.lit(list(formats))[F.array_position("votes", max_votes) - 1]
    return vote_counts.select(
        *by,
        F.when(max_votes > 0, best_format).alias("source_format"),
        max_votes.alias("votes")
    )


def with_inferred_dates(
    df: DataFrame,
    input_col: str,
    output_col: str,
    by: Sequence[str],
    formats: Sequence[str] = COMMON_FORMATS,
) -> DataFrame:
    """Add each source's ``source_format`` and ``votes``, and parse dates into ``output_col`` using only that format.

    A source is a group of rows with equal ``by`` columns, compared null-safely. Scans the input twice.
    """
    df = df.withColumn("_source", F.struct(*by))
    source_formats, metrics = materialize_with_metrics(
        stage,
        infer_date_format(df, input_col, formats, ["_source"]),
        sources=F.count("*"),
    )
    parsed_dates = (
        F.when(F.col("source_format") == fmt, parse_date_strict(input_col, fmt))
        for fmt in formats
    )
    joined = df.join(broadcast_if_small(source_formats, metrics["sources"]), "_source")
    return joined.drop("_source").withColumn(output_col, F.coalesce(*parsed_dates))
