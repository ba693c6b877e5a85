"""A versioned Parquet table that supports merges and stays consistent if a write is interrupted.

Spark cannot overwrite files that it is reading, and its partition overwrite is not atomic. Each
commit therefore writes the affected partitions to a new folder, then adds a small manifest that
lists the current folders of every partition. Readers use the latest manifest.
"""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitboard.operators.combine import latest_version
from pitboard.operators.key_filters import build_bloom_predicate
from pitboard.operators.ranking import first_per_group
from pitboard.sources.files import Files
from pitboard.sources.tables import store_table

# The partition expression and the single partition of a small table that is always rewritten in full.
UNPARTITIONED = "0"
WHOLE_TABLE = (0,)

_MAX_RETAINED_MANIFESTS = 50
# Compact a partition into one folder once appends have spread it over this many.
_MAX_FOLDERS = 16
# Partitions that average this many files are compacted with a shuffle instead of being copied file by file.
_MAX_FILES = 8
# Maximum number of new rows in one partition to process in a single task.
_TASK_ROWS = 1_000_000


def partition_by_id_range(
    column: str, width: int = 4096, partitions: int = 4096
) -> str:
    """Return a partition expression that co-locates adjacent ids, so that recent ids affect few partitions."""
    return f"pmod({column} DIV {width}, {partitions})"


def partition_by_year_and_id_range(column: str, width: int = 4096) -> str:
    """Return a partition expression on ``year`` and then id range, for ids that are not correlated with time."""
    return f"pmod(year, 64) * 64 + {partition_by_id_range(column, width, 64)}"


def partition_by_utc_year(timestamp_col: str) -> str:
    """Return a partition expression on a timestamp's UTC year, independent of the session time zone."""
    return f"pmod(year(date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))), 4096)"


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    last_batch: int = -1
    folders: dict[str, list[str]] = field(default_factory=dict)

    def has_batch(self, batch: int | None) -> bool:
        return batch is not None and batch <= self.last_batch

    def folders_in_use(self) -> set[str]:
        return {name for names in self.folders.values() for name in names}


class VersionedTable:
    """A single-writer table. If two writes overlap, the later commit fails.

    ``partitioning`` is a SQL expression that maps each row to a low-cardinality integer, such as its year
    or ``partition_by_id_range``. Rows that a merge must process together have to share a partition.

    For idempotent writes, pass a monotonically increasing ``batch`` id. The write is skipped if that
    batch has already been committed.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partitioning: str
    ) -> None:
        self._spark = spark
        self._path = path
        self._partition = F.expr(partitioning)
        self._schema = StructType.fromDDL(schema)
        self._files = Files(spark)
        self._superseded: set[str] = set()

    @property
    def columns(self) -> list[str]:
        return self._schema.fieldNames()

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the latest committed version, optionally only the given partitions. Empty before the first commit."""
        manifest = self._manifest()
        return self._read(
            manifest, manifest.folders if partitions is None else partitions
        )

    def partitions(self) -> list[int]:
        """Return the non-empty partitions."""
        return sorted(map(int, self._manifest().folders))

    def partitions_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct partitions that ``rows`` belong to."""
        return rows.agg(F.collect_set(self._partition)).first()[0]

    def expired_folders(self) -> list[str]:
        """Return the folders referenced only by versions older than the last two. They are safe to delete.

        A table cleans up the folders that it wrote in the current run. These are left over from earlier runs.
        """
        manifests = [self._load(name) for name in self._manifest_names()]
        old, recent = (
            set().union(*map(_Manifest.folders_in_use, group))
            for group in (manifests[:-2], manifests[-2:])
        )
        return [
            f"{self._path}/{name}"
            for name in self._files.names(self._path)
            if name in old - recent
        ]

    def merge(
        self,
        partitions: Collection[int],
        transform: Callable[[DataFrame], DataFrame],
        batch: int | None = None,
    ) -> None:
        """Overwrite the given partitions with the result of applying ``transform`` to their rows."""
        manifest = self._manifest()
        if partitions and not manifest.has_batch(batch):
            updated_df = self._laid_out(transform(self._read(manifest, partitions)))
            self._commit(
                manifest, updated_df, partitions, replaced=partitions, batch=batch
            )

    def upsert(
        self, partitions: Collection[int], rows: DataFrame, keys: Sequence[str]
    ) -> None:
        """Upsert rows into the given partitions, replacing existing rows with the same keys."""
        self.merge(
            partitions,
            lambda existing_df: existing_df.join(
                rows, list(keys), "left_anti"
            ).unionByName(rows),
        )

    def add(
        self,
        partitions: Collection[int],
        rows: DataFrame,
        keys: Sequence[str],
        batch: int,
        **agg_funcs: Callable,
    ) -> None:
        """Add the values in ``rows`` to the existing totals for the same keys in the given partitions.

        ``agg_funcs`` overrides the aggregate function per column. The default is ``sum``.
        """
        aggs = [
            agg_funcs.get(name, F.sum)(name).alias(name)
            for name in self.columns
            if name not in keys
        ]
        self.merge(
            partitions,
            lambda existing_df: existing_df.unionByName(rows).groupBy(*keys).agg(*aggs),
            batch,
        )

    def keep_latest(
        self, rows: DataFrame, keys: Sequence[str], version_col: str
    ) -> None:
        """Upsert rows, keeping the latest version per key. Rows with the same key and version must be identical.

        A Bloom filter selects the existing rows that may match an incoming key. The rest are copied without a shuffle.
        """
        manifest = self._manifest()
        partition_counts = dict(rows.groupBy(self._partition).count().collect())
        if not partition_counts:
            return

        def deduplicate(df: DataFrame) -> DataFrame:
            return self._laid_out(latest_version(df, keys, version_col))

        existing_df = self._read(manifest, partition_counts)
        existing_file_count = len(existing_df.inputFiles())
        with self._files.temporary_folder(self._path) as staging_folder:
            if not existing_file_count and max(partition_counts.values()) <= _TASK_ROWS:
                # A single shuffle co-locates both the versions of each key and the rows of each output file.
                repartitioned_df = self._laid_out(rows, gather=False).repartition(
                    "part"
                )
                merged_df = first_per_group(
                    repartitioned_df, ["part", *keys], [F.desc(version_col)]
                )
            elif 0 < existing_file_count < _MAX_FILES * len(partition_counts):
                rows, key_hash = store_table(rows, staging_folder, "new"), F.xxhash64(
                    *keys
                ).alias("_key")
                existing_df, may_match = existing_df.select(
                    "*", key_hash
                ), build_bloom_predicate(rows.select(key_hash), "_key")
                unchanged_df = self._laid_out(
                    existing_df.filter(~may_match), gather=False
                )
                merged_df = unchanged_df.unionByName(
                    deduplicate(
                        existing_df.filter(may_match).drop("_key").unionByName(rows)
                    )
                )
            else:
                merged_df = deduplicate(existing_df.unionByName(rows))
            self._commit(
                manifest,
                merged_df,
                partition_counts,
                replaced=partition_counts,
                batch=None,
            )

    def append(
        self,
        partitions: Collection[int],
        rows: DataFrame,
        batch: int,
        gather: bool = True,
    ) -> None:
        """Append rows to the given partitions, rewriting existing rows only when a partition needs compaction.

        ``gather=False`` skips the shuffle, so each task writes one file per partition. Use it for few partitions.
        """
        manifest = self._manifest()
        if partitions and not manifest.has_batch(batch):
            fragmented = [
                part
                for part in partitions
                if len(manifest.folders.get(str(part), ())) >= _MAX_FOLDERS
            ]
            output_df = self._laid_out(
                self._read(manifest, fragmented).unionByName(rows),
                gather or bool(fragmented),
            )
            self._commit(
                manifest, output_df, partitions, replaced=fragmented, batch=batch
            )

    def _laid_out(self, rows: DataFrame, gather: bool = True) -> DataFrame:
        """Conform rows to the schema and add the ``part`` column, rebalancing by it if ``gather`` is set."""
        output_df = rows.to(self._schema).withColumn("part", self._partition)
        return output_df.hint("rebalance", "part") if gather else output_df

    def _commit(
        self,
        old: _Manifest,
        rows: DataFrame,
        partitions: Collection[int],
        replaced: Collection[int],
        batch: int | None,
    ) -> None:
        folder = self._files.new_folder(self._path, "rows")
        rows.write.mode("append").partitionBy("part").parquet(folder)
        written = {
            name.removeprefix("part=")
            for name in self._files.names(folder)
            if name.startswith("part=")
        }
        if unexpected := written - set(map(str, partitions)):
            raise ValueError(
                f"a change to {self._path} put rows in partitions it did not name: {sorted(unexpected)}"
            )

        folder_name = folder.rpartition("/")[2]
        folders = {
            part: old.folders[part] for part in old.folders.keys() - map(str, replaced)
        }
        folders |= {part: [*folders.get(part, ()), folder_name] for part in written}
        new_manifest = _Manifest(
            old.version + 1, old.last_batch if batch is None else batch, folders
        )
        self._files.create(
            self._manifest_path(new_manifest.version),
            json.dumps(asdict(new_manifest), sort_keys=True),
        )

        # Retain superseded folders for one more commit so that in-flight reads can finish.
        for superseded in self._superseded:
            self._files.discard(f"{self._path}/{superseded}")
        self._superseded = (
            old.folders_in_use() | {folder_name}
        ) - new_manifest.folders_in_use()
        self._files.discard(
            self._manifest_path(new_manifest.version - _MAX_RETAINED_MANIFESTS)
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self._path}/manifests/{version:012d}.json"

    def _manifest_names(self) -> list[str]:
        return [
            name
            for name in self._files.names(f"{self._path}/manifests")
            if name.endswith(".json")
        ]

    def _load(self, name: str) -> _Manifest:
        return _Manifest(
            **json.loads(self._files.first_line(f"{self._path}/manifests/{name}"))
        )

    def _manifest(self) -> _Manifest:
        names = self._manifest_names()
        return self._load(names[-1]) if names else _Manifest()

    def _read(
        self, manifest: _Manifest, partitions: Collection[int | str]
    ) -> DataFrame:
        paths = [
            f"{self._path}/{name}/part={part}"
            for part in partitions
            for name in manifest.folders.get(str(part), ())
        ]
        if not paths:
            return self._spark.range(0).select().to(self._schema).limit(0)
        return self._spark.read.schema(self._schema).parquet(*paths)
