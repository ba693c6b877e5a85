"""Read and write Parquet tables in a folder, where the table ``races`` is the file or folder ``races.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pitboard.sources.schemas import SCHEMAS, ddl


def table_path(folder: str, table: str) -> str:
    return f"{folder}/{table}.parquet"


def quoted(column: str) -> str:
    """Quote a column name with backticks so that Spark treats it literally, including any dots."""
    return "`{}`".format(column.replace("`", "``"))


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an input table with its declared schema to avoid a schema inference job."""
    df = spark.read.schema(ddl(table)).parquet(table_path(folder, table))
    # Partition discovery adds a year column to tables partitioned by year, even if the schema has none.
    return df if "year" in SCHEMAS[table] else df.drop("year")


class ParquetTables(dict[str, DataFrame]):
    """The input tables in a folder, keyed by name and loaded lazily on first access."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__()
        self._spark, self._folder = spark, folder

    def __missing__(self, table: str) -> DataFrame:
        return self.setdefault(table, read_table(self._spark, self._folder, table))


def store_table(
    rows: DataFrame, folder: str, table: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a table and return a DataFrame that reads it back. The rest of the folder is preserved."""
    path = table_path(folder, table)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .select(*map(quoted, rows.columns))
    )
