"""Partition and bucket the input tables by season and race once, to reduce scans and shuffles in downstream reports."""

from pyspark.sql import DataFrame, SparkSession

from pitboard.config import DEFAULT_SCOPE, Scope
from pitboard.operators.skew import estimated_bytes
from pitboard.plans.drivers import race_leaderboards
from pitboard.sources.bucketed import write_bucketed
from pitboard.sources.files import Files
from pitboard.sources.schemas import DASHBOARD_INPUTS, SCHEMAS
from pitboard.sources.tables import read_table, table_path
from pitboard.sources.workspace import new_scratch_path

_BUCKET_BYTES = 1 << 30


def bucket_tables(
    spark: SparkSession, data_dir: str, bucketed_dir: str, buckets: int | None = None
) -> None:
    """Copy the input tables into the bucketed layout. Any report can then use ``bucketed_dir`` as its ``data_dir``.

    A join runs one task per bucket, so the default is one bucket per gigabyte, with at least one per core.
    """
    fs = Files(spark)
    if fs.qualified(data_dir) == fs.qualified(bucketed_dir):
        raise ValueError(
            "tables cannot be bucketed in the folder that they are read from"
        )
    table_names = [
        table
        for table in SCHEMAS
        if table in DASHBOARD_INPUTS or fs.exists(table_path(data_dir, table))
    ]
    tables = {table: read_table(spark, data_dir, table) for table in table_names}
    buckets_by_size = sum(map(estimated_bytes, tables.values())) // _BUCKET_BYTES
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    write_bucketed(
        tables,
        bucketed_dir,
        buckets
        or min(
            max(buckets_by_size, spark.sparkContext.defaultParallelism), max_buckets
        ),
    )


def bucketed_race_leaderboards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Write the bucketed tables and build race leaderboards, scanning only the recent seasons' partitions."""
    bucketed_dir = f"{output_dir or new_scratch_path(spark)}/bucketed_tables"
    bucket_tables(spark, data_dir, bucketed_dir)
    return race_leaderboards(spark, bucketed_dir, scope)
