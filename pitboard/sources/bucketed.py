"""Bucketed layout of the input tables, so results and standings join to races without a shuffle.

Each fact table is partitioned by race ``year``, so reports can prune the seasons they do not need,
and bucketed by race like the calendar, so both sides of a join are co-located. A very large race is
salted into *slices* that hash to different buckets, and the bucketed calendar, ``race_slices``, has
one row per slice. Rows with no matching race are stored in the null year partition.

Readers that are unaware of the bucketing can still read the folder as plain Parquet tables.
"""

import json
from collections.abc import Mapping
from hashlib import sha256
from threading import Lock
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboard.config import WINDOW_LIMIT
from pitboard.operators.combine import union_all
from pitboard.sources.files import Files
from pitboard.sources.schemas import DASHBOARD_FACTS, SCHEMAS, ddl, id_column
from pitboard.sources.tables import store_table, table_path
from pitboard.sources.workspace import run_concurrently, stage

BUCKET_KEYS = ["race_id", "slice"]

_SLICES_TABLE = "race_slices"
_catalog_lock = Lock()


class _Layout(NamedTuple):
    """Bucketing metadata. Spark reads bucket specs from its catalog, so each ``version`` gets new table names."""

    buckets: int
    version: str

    def catalog_name(self, folder: str, table: str) -> str:
        return f"pitboard_{table}_{sha256(f'{folder}/{self.version}'.encode()).hexdigest()[:16]}"


def write_bucketed(tables: Mapping[str, DataFrame], folder: str, buckets: int) -> None:
    """Overwrite the input tables in ``folder``. ``tables`` must include ``races`` and the three fact tables.

    Drivers and teams are not bucketed: Spark can optimize a skewed join only if it shuffles both sides itself.
    """
    spark = tables["races"].sparkSession
    layout = _Layout(buckets, uuid4().hex)
    row_counts = (
        union_all(tables[table].select("race_id") for table in DASHBOARD_FACTS)
        .groupBy("race_id")
        .count()
    )
    num_slices = F.expr(f"int(zeroifnull(count) DIV {WINDOW_LIMIT.get(spark)}) + 1")
    races = stage(
        tables["races"]
        .join(row_counts, "race_id", "left")
        .withColumn("slices", num_slices)
    )

    def save_bucketed_table(df: DataFrame, table: str, *partition_by: str) -> None:
        writer = df.repartition(buckets, *BUCKET_KEYS).write.partitionBy(*partition_by)
        writer = (
            writer.bucketBy(buckets, *BUCKET_KEYS)
            .sortBy(*BUCKET_KEYS)
            .option("partitionOverwriteMode", "static")
        )
        path = Files(spark).qualified(table_path(folder, table))
        writer.saveAsTable(
            layout.catalog_name(folder, table), "parquet", "overwrite", path=path
        )

    def save_input_table(table: str) -> None:
        if table not in DASHBOARD_FACTS:
            store_table(tables[table], folder, table)
            return
        # Include the partition id in the salt, so that even duplicate rows are spread across slices.
        salted = tables[table].withColumn(
            "lot", F.hash(id_column(table), F.spark_partition_id())
        )
        joined = salted.join(
            races.select("race_id", "year", "slices"), "race_id", "left"
        )
        slice_expr = F.expr(f"pmod(lot, coalesce(slices, {buckets:d})) AS slice")
        save_bucketed_table(
            joined.select(*SCHEMAS[table], slice_expr, "year"), table, "year"
        )

    # The first write deletes the layout file and it is recreated last, so an interrupted run leaves no stale metadata.
    save_bucketed_table(
        races.select(
            *SCHEMAS["races"], F.expr("explode(sequence(0, slices - 1)) AS slice")
        ),
        _SLICES_TABLE,
    )
    run_concurrently(spark, save_input_table, tables)
    Files(spark).create(_layout_path(folder), json.dumps(layout._asdict()))


def read_bucketed(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Return the fact tables with ``year`` and ``slice``, and the slices as ``races``; empty if not bucketed."""
    fs = Files(spark)
    if not fs.is_folder(table_path(folder, _SLICES_TABLE)) or not fs.exists(
        _layout_path(folder)
    ):
        return {}
    layout = _Layout(**json.loads(fs.first_line(_layout_path(folder))))

    def get_or_register_table(table: str, schema_ddl: str, by_year: bool) -> DataFrame:
        if not spark.catalog.tableExists(name := layout.catalog_name(folder, table)):
            location = (
                fs.qualified(table_path(folder, table))
                .replace("\\", "\\\\")
                .replace("'", "\\'")
            )
            spark.sql(
                f"""
                CREATE TABLE {name} ({schema_ddl}, slice int) USING parquet
                {"PARTITIONED BY (year int)" if by_year else ""}
                CLUSTERED BY ({", ".join(BUCKET_KEYS)}) INTO {layout.buckets:d} BUCKETS LOCATION '{location}'"""
            )
            if by_year:
                spark.catalog.recoverPartitions(name)
        return spark.table(name)

    with _catalog_lock:
        facts = {
            table: get_or_register_table(table, ddl(table), by_year=True)
            for table in DASHBOARD_FACTS
        }
        return facts | {
            "races": get_or_register_table(_SLICES_TABLE, ddl("races"), by_year=False)
        }


def _layout_path(folder: str) -> str:
    return f"{table_path(folder, _SLICES_TABLE)}/_layout.json"
