"""Base classes for streaming jobs: file ingestion from an inbox directory, checkpointing and historical backfill.

No job sets a watermark, because results can be corrected years after a race and no row may be dropped.
State that never expires grows as large as the history, so it is kept in stored tables instead of the
executors' state stores. The tables are partitioned by season, publication time or id range, so a
batch of recent rows reads only recent partitions.
"""

from abc import ABC, abstractmethod
from functools import cached_property, partial
from itertools import pairwise
from typing import Any, ClassVar, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitboard.config import BATCH_BYTES, DEFAULT_SCOPE, Scope
from pitboard.plans.championship import Championship
from pitboard.sources.files import Files
from pitboard.sources.schemas import ddl, id_column
from pitboard.sources.tables import store_table
from pitboard.sources.versioned import VersionedTable, partition_by_id_range
from pitboard.sources.workspace import (
    run_concurrently,
    materialize_with_metrics,
    pin,
    new_scratch_path,
)


class Batch(NamedTuple):
    """A micro-batch's rows, its zero-based batch id, and the table partitions it affects."""

    rows: DataFrame
    number: int
    partitions: list[int]


class LiveJob(ABC):
    """A streaming query that merges the Parquet files arriving under ``<inbox_dir>/<table>/`` into stored tables.

    The tables named in ``feeds`` are streamed; all others come from ``data``. ``partitioning`` is the
    default partition expression for the stored tables. Tables and checkpoints are kept in ``output_dir``,
    so a new job using the same directories resumes where the last one stopped.
    """

    feeds: ClassVar[tuple[str, ...]]
    partitioning: ClassVar[str]

    def __init__(
        self, spark: SparkSession, data: Championship, inbox_dir: str, output_dir: str
    ) -> None:
        self.spark = spark
        self.data = data
        self.inbox_dir = inbox_dir
        self.output_dir = output_dir
        self._files = Files(spark)
        self._tables: list[VersionedTable] = []
        for table in self.feeds:
            self._files.ensure_folder(f"{inbox_dir}/{table}")

    @abstractmethod
    def changes(self, streaming_data: Championship) -> DataFrame:
        """Build the stream to merge from ``streaming_data``, whose feed tables are streaming DataFrames."""

    @abstractmethod
    def merge(self, batch: Batch) -> None:
        """Apply a micro-batch. Must be idempotent, as Spark may replay the batch after a restart."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the job's current stored output."""

    def table(
        self, name: str, schema: str, partitioning: str | None = None
    ) -> VersionedTable:
        table = VersionedTable(
            self.spark,
            f"{self.output_dir}/{name}",
            schema,
            partitioning or self.partitioning,
        )
        self._tables.append(table)
        return table

    def expired_folders(self) -> list[str]:
        """List the directories from earlier runs that no reader needs, across the tables this job has opened."""
        return [folder for table in self._tables for folder in table.expired_folders()]

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start or resume the query, with a trigger such as ``processingTime="1 minute"``."""
        options = {
            "recursiveFileLookup": True,
            "maxBytesPerTrigger": BATCH_BYTES.get(self.spark),
        }
        streams = {
            table: self.spark.readStream.schema(ddl(table))
            .options(**options)
            .parquet(f"{self.inbox_dir}/{table}")
            for table in self.feeds
        }
        writer = self.changes(
            self.data.with_tables(**streams)
        ).writeStream.foreachBatch(self._compute_and_merge)
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.output_dir}/progress/{type(self).__name__}"
        )

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.start(availableNow=True).awaitTermination()

    def backfill(self, num_deliveries: int) -> None:
        """Replay the history in ``data`` as deliveries of consecutive id ranges, processing each in turn.

        All deliveries are staged first and then moved to the inbox one by one, so an interrupted
        backfill resumes with the remaining ones and rerunning a completed backfill adds no input.
        """
        pending_dir = f"{self.inbox_dir}/backfill"
        if not self._files.exists(pending_dir):
            with self._files.temporary_folder(self.inbox_dir) as temp_dir:
                staging_dir = f"{temp_dir}/backfill"
                run_concurrently(
                    self.spark,
                    lambda table: self._write_deliveries(
                        table, num_deliveries, staging_dir
                    ),
                    self.feeds,
                )
                self._files.rename(staging_dir, pending_dir)
        for delivery in self._files.names(pending_dir):
            for table in self._files.names(f"{pending_dir}/{delivery}"):
                self._files.rename(
                    f"{pending_dir}/{delivery}/{table}",
                    f"{self.inbox_dir}/{table}/backfill-{delivery}",
                )
            self.catch_up()

    @classmethod
    def replay(
        cls,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        scope: Scope = DEFAULT_SCOPE,
        num_deliveries: int = 3,
    ) -> DataFrame:
        """Backfill from the tables in ``data_dir`` through a job-specific inbox and return the stored output."""
        output_dir = output_dir or new_scratch_path(spark)
        job = cls(
            spark,
            Championship.read(spark, data_dir, scope),
            f"{output_dir}/inbox/{cls.__name__}",
            output_dir,
        )
        job.backfill(num_deliveries)
        return job.current()

    def _compute_and_merge(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch: a merge reads it several times, and each read would otherwise recompute it.
        with self._files.temporary_folder(self.output_dir) as temp_dir:
            store_batch = partial(store_table, folder=temp_dir, table="batch")
            rows, metrics = materialize_with_metrics(
                store_batch,
                batch_df,
                partitions=F.expr(f"collect_set({self.partitioning})"),
            )
            self.merge(Batch(rows, batch_id, metrics["partitions"]))

    def _write_deliveries(self, table: str, num_deliveries: int, folder: str) -> None:
        """Split a table into consecutive id ranges of roughly equal row count and write each as a delivery."""
        rows = self.data.tables[table]
        id_col = id_column(table)
        quantiles = rows.approxQuantile(
            id_col, [step / num_deliveries for step in range(1, num_deliveries)], 0.01
        ) or [0] * (num_deliveries - 1)
        bounds = list(pairwise([None, *map(int, quantiles), None]))

        def write_delivery(index: int) -> None:
            lower, upper = bounds[index]
            lower_bounded = (
                rows if lower is None else rows.filter(f"{id_col} > {lower}")
            )
            delivery_rows = (
                lower_bounded
                if upper is None
                else lower_bounded.filter(f"{id_col} <= {upper}")
            )
            delivery_rows.write.parquet(f"{folder}/{index:06d}/{table}")

        run_concurrently(self.spark, write_delivery, range(num_deliveries))


class OncePerResultJob(LiveJob):
    """A streaming job that processes each ``result_id`` once, regardless of duplicates or late arrival."""

    feeds = ("race_results",)
    partitioning = partition_by_id_range("result_id", width=1 << 18)

    @cached_property
    def _arrivals(self) -> VersionedTable:
        return self.table(f"arrivals/{type(self).__name__}", "result_id bigint")

    @abstractmethod
    def take_in(self, results: DataFrame, batch_id: int) -> None:
        """Apply a batch's previously unseen results. Must be idempotent."""

    def merge(self, batch: Batch) -> None:
        new_results = pin(
            batch.rows.distinct().join(
                self._arrivals.read(batch.partitions), "result_id", "left_anti"
            )
        )
        # Record the ids last, so a retry after a failure between the two writes sees the same results as new.
        self.take_in(new_results, batch.number)
        self._arrivals.append(
            batch.partitions, new_results.select("result_id"), batch.number
        )
