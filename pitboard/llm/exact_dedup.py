"""Exact deduplication with an extendible hash index on shared storage, using only DataFrame operations.

Texts are keyed by hash. The directory maps a key's leading bits to a bucket, which covers a range of
keys. A bucket that exceeds its capacity is split in two, and the directory doubles when the local depth
exceeds the global depth. Each bucket is owned by one task, which compares texts byte by byte and
resolves hash collisions by chaining.

An insert writes only the affected buckets, as a new generation of files, followed by a new directory.
Files are immutable, so failed tasks can be retried safely and older versions stay readable.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitboard.config import BROADCAST_LIMIT, get_shuffle_partitions
from pitboard.llm.corpus import (
    document_key,
    find_dropped_or_duplicate_keys,
    filter_and_deduplicate,
    read_documents,
    text_or_empty,
)
from pitboard.operators.combine import union_all
from pitboard.operators.skew import broadcast_if_small
from pitboard.sources.files import Files
from pitboard.sources.tables import store_table, table_path
from pitboard.sources.workspace import (
    materialize_and_clean_up,
    materialize_with_metrics,
    new_scratch_path,
    shuffles_freed,
    stage,
)

# A bucket id is a 1 bit followed by the bucket's key prefix, so bucket b splits into 2b and 2b + 1.
_ENTRY_SCHEMA = "bucket long, key long, link int, chain int, text string, keep_id long, group_size long, bytes long"
_DOUBLINGS_PER_PASS = 14
# Splitting a bucket filled by a few very long texts does not help and would only inflate the directory.
_MIN_KEYS_TO_SPLIT = 16
_MAX_BUCKET_BYTES = 256 << 20
_BUCKETS_PER_OWNER = 8
_MIN_HOT_KEY_ROWS = 32


@dataclass(frozen=True)
class HashIndex:
    """An immutable version of the index. Create one with ``HashIndex.open``; ``insert`` returns the next version.

    ``bucket_bytes`` is the bucket capacity; the default gives each task several buckets. ``key_bits`` is
    the hash width, which affects only collision chain length. Concurrent inserts are not supported.
    """

    spark: SparkSession
    folder: str
    bucket_bytes: int | None = None
    key_bits: int = 60
    generation: int = 0
    depth: int = 0

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str | None = None,
        bucket_bytes: int | None = None,
        key_bits: int = 60,
    ) -> "HashIndex":
        """Open the latest committed version, or an empty index if none exists. ``folder`` defaults to scratch space."""
        if not 1 <= key_bits <= 60:
            raise ValueError("key_bits must lie between 1 and 60")
        index = cls(spark, folder or new_scratch_path(spark), bucket_bytes, key_bits)
        fs = Files(spark)
        while fs.exists(f"{index._path('directory', index.generation + 1)}/_SUCCESS"):
            index = replace(index, generation=index.generation + 1)
        if not index.generation:
            return index
        depth, key_bits = (
            index.directory().agg(F.max("depth"), F.max("key_bits")).first()
        )
        return replace(index, depth=depth, key_bits=key_bits)

    def directory(self) -> DataFrame:
        """Return the ``bucket``, local ``depth`` and ``generation`` for each ``slot`` (a global-depth key prefix)."""
        if not self.generation:
            return self.spark.sql(
                "SELECT 0L AS slot, 1L AS bucket, 0 AS depth, 0 AS generation"
            )
        return self.spark.read.parquet(self._path("directory", self.generation))

    def entries(self) -> DataFrame:
        """Return each distinct ``text`` with its ``key``, group, and chain position (``link``) and size (``chain``)."""
        if not self.generation:
            return self.spark.sql(
                f"SELECT inline(CAST(array() AS array<struct<{_ENTRY_SCHEMA}>>))"
            )
        *older, latest = (
            self.spark.read.schema(_ENTRY_SCHEMA).parquet(
                self._path("buckets", generation)
            )
            for generation in range(1, self.generation + 1)
        )
        live_entries = (
            entries.join(
                self.directory().filter(F.col("generation") == generation),
                "bucket",
                "left_semi",
            )
            for generation, entries in enumerate(older, 1)
        )
        return union_all([*live_entries, latest])

    def insert(self, docs: DataFrame) -> "HashIndex":
        """Upsert each row into the duplicate group for its text. The largest ``doc_id`` represents the group."""
        rows = docs.select(
            self._key().alias("key"),
            text_or_empty().alias("text"),
            F.col("doc_id").cast("long").alias("keep_id"),
            F.lit(1).cast("long").alias("group_size"),
        )
        key_stats = rows.groupBy("key").agg(
            F.max(F.octet_length("text")).alias("bytes"), F.count("*").alias("copies")
        )
        key_stats, totals = materialize_with_metrics(
            stage, key_stats, size=F.sum("bytes"), rows=F.sum("copies")
        )
        buckets, depth = self._grown_buckets(
            key_stats.select("key", "bytes"), totals["size"] or 0
        )
        next_index = replace(self, generation=self.generation + 1, depth=depth)
        directory = _build_hash_directory(buckets, depth)

        # Pre-aggregate hot keys map-side so that their duplicates are not all shuffled to one task.
        hot_keys = F.broadcast(
            key_stats.filter(
                F.col("copies") > self._hot_copies(totals["rows"] or 0)
            ).select("key")
        )
        preaggregated = _merge_duplicate_groups(
            rows.join(hot_keys, "key", "left_semi"), "key"
        )
        combined = union_all(
            [
                rows.join(hot_keys, "key", "left_anti"),
                preaggregated,
                self.entries().select(*rows.columns),
            ]
        )
        affected_rows = next_index._located(combined, directory).filter(
            F.col("generation") == next_index.generation
        )
        # Each partition owns an equal key range, which is a run of adjacent buckets.
        num_partitions = get_shuffle_partitions(self.spark)
        affected_rows = affected_rows.withColumn(
            "owner",
            F.expr(f"int((bucket / shiftleft(1L, depth) - 1) * {num_partitions})"),
        )
        chain_window = Window.partitionBy("owner", "key").orderBy("text")
        full_chain_window = chain_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        entries = (
            _merge_duplicate_groups(
                affected_rows.repartitionById(num_partitions, "owner"),
                "owner",
                "bucket",
                "key",
            )
            .withColumns(
                {
                    "link": F.row_number().over(chain_window),
                    "chain": F.count("*").over(full_chain_window).cast("int"),
                    "bytes": F.octet_length("text").cast("long"),
                }
            )
            .drop("owner")
        )
        # Write the directory last: until it exists, this generation is uncommitted and can be overwritten.
        entries.write.mode("overwrite").option("compression", "zstd").parquet(
            next_index._path("buckets", next_index.generation)
        )
        directory = directory.withColumn("key_bits", F.lit(self.key_bits))
        store_table(directory, self.folder, f"directory-{next_index.generation}")
        return next_index

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc`` (the document key), ``text_sha256``, ``keep_id`` and ``group_size`` for already inserted rows.

        Texts were compared byte by byte on insert, so they are shuffled again only to resolve hash
        collisions. Rows with a hot key are salted by id, whether or not the key has collisions.
        """
        rows = docs.select(
            document_key().alias("doc"),
            F.sha2(text_or_empty(), 256).alias("text_sha256"),
            self._key().alias("key"),
            text_or_empty().alias("text"),
        )
        entries = self.entries()
        num_colliding, total_rows = entries.selectExpr(
            "count_if(chain > 1)", "zeroifnull(sum(group_size))"
        ).first()
        num_salts = F.ceil(F.col("group_size") / self._hot_copies(total_rows))
        matches = [
            _salted_join(
                rows.drop("text"),
                entries.filter("chain = 1").drop("text"),
                num_salts,
                "key",
            )
        ]
        if num_colliding:
            colliding_entries = entries.filter("chain > 1")
            colliding_rows = rows.join(
                broadcast_if_small(colliding_entries.select("key"), num_colliding),
                "key",
                "left_semi",
            )
            matches.append(
                _salted_join(
                    colliding_rows,
                    colliding_entries,
                    F.max(num_salts).over(Window.partitionBy("key")),
                    "key",
                    "text",
                )
            )
        return union_all(
            df.select("doc", "text_sha256", "keep_id", "group_size") for df in matches
        )

    def _grown_buckets(
        self, incoming: DataFrame, total_bytes: int
    ) -> tuple[DataFrame, int]:
        """Split the buckets that the incoming keys would overflow, and return all buckets and the new global depth."""
        existing = self.entries().select("key", "bytes")
        generation = self.generation + 1
        buckets = self.directory().select(
            "bucket", "depth", F.lit(generation).alias("generation")
        )
        key_sizes = incoming
        if self.generation:
            total_bytes += existing.agg(F.sum("bytes")).first()[0] or 0
            affected = self._located(incoming, self.directory()).withColumn(
                "generation", F.lit(generation)
            )
            buckets = union_all([self.directory(), affected]).groupBy("bucket", "depth")
            buckets = stage(buckets.agg(F.max("generation").alias("generation")))
            key_sizes = (
                incoming.unionByName(existing)
                .groupBy("key")
                .agg(F.max("bytes").alias("bytes"))
            )
        target_bucket_bytes = total_bytes // (
            _BUCKETS_PER_OWNER * get_shuffle_partitions(self.spark)
        )
        capacity = self.bucket_bytes or min(target_bucket_bytes, _MAX_BUCKET_BYTES)

        index = self
        while True:
            # Each pass computes the size of every bucket that the next several doublings could create.
            max_depth = min(index.depth + _DOUBLINGS_PER_PASS, self.key_bits)
            prefixes = index._located(
                key_sizes, _build_hash_directory(buckets, index.depth)
            ).filter(F.col("generation") == generation)
            prefixes = prefixes.groupBy(
                "depth",
                (
                    F.shiftright("key", self.key_bits - max_depth) + (1 << max_depth)
                ).alias("cell"),
            )
            prefixes = prefixes.agg(
                F.sum("bytes").alias("bytes"), F.count("*").alias("keys")
            )
            candidates = prefixes.selectExpr(
                "cell",
                "bytes",
                "keys",
                f"explode(sequence(depth, {max_depth})) AS depth",
            )
            candidates = candidates.groupBy(
                F.expr(f"shiftright(cell, {max_depth} - depth) AS bucket"), "depth"
            )
            overflow_flags = candidates.agg(
                F.expr(
                    f"sum(bytes) > {capacity} AND sum(keys) > {_MIN_KEYS_TO_SPLIT} AS overfull"
                )
            )
            splits = overflow_flags.filter("overfull").selectExpr(
                "stack(3, bucket, depth, true, 2 * bucket, depth + 1, false, 2 * bucket + 1, depth + 1, false)"
                " AS (bucket, depth, gone)",
                f"{generation} AS generation",
            )
            leaves = union_all([buckets, splits]).groupBy(
                "bucket", "depth", "generation"
            )
            leaves = (
                leaves.agg(F.count_if("gone").alias("gone"))
                .filter("gone = 0")
                .drop("gone")
            )
            buckets, metrics = materialize_with_metrics(
                stage, leaves, depth=F.max("depth")
            )
            index = replace(index, depth=metrics["depth"])
            if index.depth <= max_depth:
                return buckets, index.depth

    def _located(self, df: DataFrame, directory: DataFrame) -> DataFrame:
        slot = F.shiftright("key", self.key_bits - self.depth)
        return df.withColumn("slot", slot).join(
            broadcast_if_small(directory, 1 << self.depth), "slot"
        )

    def _hot_copies(self, total_rows: int) -> int:
        """Return the row count above which a key is hot, chosen so that the hot keys always fit in a broadcast."""
        return max(_MIN_HOT_KEY_ROWS, total_rows // BROADCAST_LIMIT.get(self.spark))

    def _key(self) -> Column:
        return F.shiftrightunsigned(F.xxhash64(text_or_empty()), 64 - self.key_bits)

    def _path(self, table: str, generation: int) -> str:
        return table_path(self.folder, f"{table}-{generation}")


def _build_hash_directory(buckets: DataFrame, depth: int) -> DataFrame:
    start_slot, end_slot = (
        f"shiftleft({bucket}, {depth} - depth) - {1 << depth}"
        for bucket in ("bucket", "bucket + 1")
    )
    return buckets.selectExpr(
        f"explode(sequence({start_slot}, {end_slot} - 1)) AS slot",
        "bucket",
        "depth",
        "generation",
    )


def _merge_duplicate_groups(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys, "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )


def _salted_join(
    df: DataFrame, entries: DataFrame, num_salts: Column, *join_keys: str
) -> DataFrame:
    """Join rows to index entries replicated ``num_salts`` times. Entries sharing a key must use the same count."""
    entries = entries.withColumn("salts", num_salts)
    df = df.join(
        F.broadcast(entries.filter("salts > 1 AND link = 1").select("key", "salts")),
        "key",
        "left",
    )
    df = df.withColumn(
        "salt", F.expr("pmod(xxhash64(doc.id), coalesce(salts, 1))")
    ).drop("salts")
    return df.join(
        entries.withColumn("salt", F.expr("explode(sequence(0, salts - 1))")),
        [*join_keys, "salt"],
    )


def find_exact_duplicates(docs: DataFrame, index: HashIndex | None = None) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are compared byte by byte, with null treated as empty. The largest id in each group is kept; a
    null id is kept only if the group has no other. Repeated rows each count towards the group size and
    appear in the output. If an ``index`` of earlier batches is given, its rows are counted too.
    """
    groups = (index or HashIndex.open(docs.sparkSession)).insert(docs).groups(docs)
    return groups.selectExpr(
        "doc.id AS doc_id",
        "keep_id",
        "group_size",
        "doc.id <=> keep_id AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the row that ``find_exact_duplicates`` selects, with all its columns."""

    def find_flagged_keys() -> DataFrame:
        groups = HashIndex.open(docs.sparkSession).insert(docs).groups(docs)
        return find_dropped_or_duplicate_keys(
            groups.selectExpr("doc AS key", "doc.id <=> keep_id AS kept")
        )

    with shuffles_freed(docs.sparkSession):
        return filter_and_deduplicate(
            docs,
            document_key(),
            materialize_and_clean_up(docs.sparkSession, find_flagged_keys),
        )


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group and whether the document is kept."""
    return find_exact_duplicates(read_documents(spark, data_dir))
