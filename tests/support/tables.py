"""Helpers for Parquet test datasets that both Spark and DuckDB can read."""

import json
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pitboard.catalog import Report, get_reference_sql, prepend_shared_views
from pitboard.sources.schemas import SCHEMAS

Row = dict[str, Any]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_rows(path: Path, table: str, rows: Iterable[Row]) -> None:
    """Write one Parquet file with the table's schema. Columns missing from a row are written as null."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in SCHEMAS[table].items()
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder: Path, **tables: list[Row]) -> str:
    """Write each input table as two Parquet files. Omitted tables are written empty."""
    for table in SCHEMAS:
        for part in range(2):
            write_rows(
                folder / f"{table}.parquet" / f"{part}.parquet",
                table,
                tables.get(table, [])[part::2],
            )
    return str(folder)


def frame(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame from tuples and a DDL schema such as ``id int, name string``."""
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).repartition(3)


def collect_rows(df: DataFrame) -> list[Row]:
    return df.toArrow().to_pylist()


def read_series_documents(output_dir: Path) -> dict[int, Any]:
    """Read the published documents, keyed by series ID. Each series must have exactly one file."""
    documents = {}
    for partition_dir in output_dir.glob("series_dashboards/series_id=*"):
        (file,) = partition_dir.glob("[!.]*")
        assert file.name == "dashboard.json"
        documents[int(partition_dir.name.partition("=")[2])] = json.loads(
            file.read_text("utf-8")
        )
    return documents


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    def run(self, report: Report, **options: Any) -> list[Row]:
        return collect_rows(report(self.spark, self.folder, **options))

    def raw(self, table: str) -> list[Row]:
        return pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()

    def query(self, statement: str) -> list[Row]:
        """Run SQL that may use the shared views."""
        return self.execute(prepend_shared_views(statement)).to_pylist()

    def expected(self, report: Report) -> list[Row]:
        return self.execute(get_reference_sql(report)).to_pylist()

    def execute(self, sql: str) -> pa.Table:
        with duckdb.connect() as connection:
            connection.execute("SET TimeZone = 'UTC'")
            for table in (*SCHEMAS, "documents", "benchmark"):
                path = Path(self.folder, f"{table}.parquet")
                if path.exists():
                    connection.read_parquet(
                        str(path / "*.parquet" if path.is_dir() else path)
                    ).create_view(table)
            return connection.sql(sql).to_arrow_table()
