"""Sample sources to target mixture weights in fixed-size token blocks.

Each source's documents are shuffled and packed contiguously into blocks. Every output shard samples its
per-source block counts from a multinomial distribution. A source's draws are numbered, a pseudorandom
permutation maps each draw number to a block index, and the blocks are joined on that index.

Blocks only reference document slices, so token data moves just once, when ``SourceMix.blocks`` materializes them.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboard.config import get_shuffle_partitions
from pitboard.llm.arrays import hash_columns, spans
from pitboard.llm.corpus import (
    document_key,
    find_dropped_or_duplicate_keys,
    filter_and_deduplicate,
    read_documents,
    get_unused_column_name,
    text_or_empty,
    split_on_whitespace,
)
from pitboard.llm.runtime import repartition_by_keys, ship_library
from pitboard.operators.scans import count_before, scan_large_groups, sum_before
from pitboard.operators.skew import broadcast_if_small, join_aggregated
from pitboard.sources.workspace import materialize_with_metrics, stage

_SLOT_SCHEMA = (
    "shard long, slot int, stream string, epoch long, block long, length long"
)
# Each task (lane) samples this many shards sequentially, from an equal share of every source's blocks.
_SHARDS_PER_LANE = 16
_FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class SourceMix:
    """A sampled mix of sources. ``stream`` is the join key for a source; unlike ``source``, it is never null.

    - ``sources``: each ``source`` with its ``source_size``, ``weight`` and ``target``.
    - ``layout``: each input ``row`` with its ``size`` and its ``offset`` in its stream.
    - ``slots``: the ``block`` assigned to each ``shard`` and ``slot``, and that block's ``length``. Only a
      source's last block, and the block with which it reaches its target, can be partial.
    """

    sources: DataFrame
    layout: DataFrame
    slots: DataFrame
    block_tokens: int
    source_count: int

    def pieces(self) -> DataFrame:
        """Return the document slices in each slot: ``taken`` tokens of a ``row``, beginning at token ``start``."""
        block_size = self.block_tokens
        block_expr = f"explode(sequence(offset div {block_size}, (offset + size - 1) div {block_size})) AS block"
        sampled_df = (
            self.layout.filter("size > 0")
            .selectExpr("*", block_expr)
            .join(self.slots, ["stream", "block"])
        )
        sampled_df = sampled_df.withColumn(
            "start", F.expr(f"greatest(block * {block_size} - offset, 0)")
        )
        slice_length = F.expr(
            f"least(block * {block_size} + length - offset, size) - start"
        )
        return sampled_df.withColumn("taken", slice_length).filter("taken > 0")

    def usage(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, ``target`` and sampled token count (``taken``)."""
        token_counts_df = (
            self.pieces().groupBy("row").agg(F.sum("taken").alias("taken"))
        )
        usage_df = self.layout.join(token_counts_df, "row", "left").join(
            broadcast_if_small(self.sources, self.source_count), "stream"
        )
        usage_df = usage_df.withColumns(
            {"doc_id": F.col("doc.id"), "taken": F.zeroifnull("taken")}
        )
        return usage_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self, docs: DataFrame, tokens: Column) -> DataFrame:
        """Return the packed blocks: each ``shard`` and ``slot`` with its ``tokens`` and their ``doc_ids``."""
        slices_df = self.pieces().groupBy("doc", "stream", "row")
        slices_df = slices_df.agg(
            F.collect_list(F.struct("shard", "slot", "offset", "start", "taken")).alias(
                "pieces"
            )
        )
        tokens_df = docs.select(
            document_key().alias("doc"),
            _source_join_key().alias("stream"),
            tokens.alias("tokens"),
        )
        pieces_df = join_aggregated(
            slices_df, tokens_df.dropDuplicates(["doc", "stream"]), ["doc", "stream"]
        ).selectExpr(
            "inline(transform(pieces, p -> struct(p.shard, p.slot,"
            " struct(p.offset, doc.id, slice(tokens, int(p.start) + 1, int(p.taken)) AS tokens) AS piece)))"
        )
        packed_df = pieces_df.groupBy("shard", "slot").agg(
            F.sort_array(F.collect_list("piece")).alias("pieces")
        )
        return packed_df.selectExpr(
            "shard", "slot", "flatten(pieces.tokens) AS tokens", "pieces.id AS doc_ids"
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return whole rows in sampled order, once per sampled block that contains the row's middle token."""
        join_key = F.struct(
            document_key().alias("doc"), _source_join_key().alias("stream")
        )
        key_col = get_unused_column_name(docs)
        position_col = f"{key_col}_"
        midpoints_df = self.pieces().filter(
            "start <= size div 2 AND size div 2 < start + taken"
        )
        sampled_df = midpoints_df.selectExpr(
            f"struct(doc, stream) AS {key_col}",
            f"struct(shard, slot, offset) AS {position_col}",
        )
        sampled_df, metrics = materialize_with_metrics(
            stage, sampled_df, shards=F.max(f"{position_col}.shard") + 1
        )
        duplicate_keys_df = stage(
            find_dropped_or_duplicate_keys(
                self.layout.selectExpr("struct(doc, stream) AS key", "true AS kept")
            )
        )
        # Shards are equal in size, so equal shard ranges balance the partitions without sampling the texts.
        num_partitions = get_shuffle_partitions(docs.sparkSession)
        partition_id = F.expr(
            f"int({position_col}.shard * {num_partitions} DIV {metrics['shards'] or 1})"
        )
        mixed_df = (
            filter_and_deduplicate(docs, join_key, duplicate_keys_df)
            .withColumn(key_col, join_key)
            .join(sampled_df, key_col)
        )
        return (
            mixed_df.repartitionById(num_partitions, partition_id)
            .sortWithinPartitions(position_col)
            .drop(key_col, position_col)
        )


def mix_sources(
    docs: DataFrame,
    tokens: Column,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_tokens: int = 1024,
    shard_blocks: int = 256,
    seed: int = 0,
) -> SourceMix:
    """Sample ``share`` times the total ``tokens`` (an array per row), using a table of ``source`` and ``weight``.

    A source's target is capped at ``max_epochs`` times its size, and the excess is redistributed by weight. Each
    source meets its target to the nearest token and repeats no block until all have been used. A null source is
    treated like any other. Sources without a positive weight and rows without tokens contribute nothing.
    Duplicate rows count separately. The result depends on the rows and the seed, not on partitioning.
    """
    if min(max_epochs, block_tokens, shard_blocks) < 1 or share < 0:
        raise ValueError(
            "max_epochs, block_tokens and shard_blocks must be at least 1, and share at least 0"
        )
    token_count = F.zeroifnull(F.array_size(tokens)).cast("long")
    doc_sizes_df = docs.select(
        document_key().alias("doc"),
        _source_join_key().alias("stream"),
        token_count.alias("size"),
    )
    doc_sizes_df = stage(
        doc_sizes_df.withColumn("row", F.monotonically_increasing_id())
    )
    source_sizes_df = doc_sizes_df.groupBy("stream").agg(
        F.sum("size").alias("source_size")
    )
    weights = weights.groupBy(_source_join_key().alias("stream")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources_df = source_sizes_df.join(weights, "stream", "left").selectExpr(
        "stream",
        "if(stream = '1', NULL, substr(stream, 2)) AS source",
        "source_size",
        "greatest(weight, 0) AS weight",
    )
    sources_df, totals = materialize_with_metrics(
        stage, sources_df, size=F.sum("source_size"), count=F.count("*")
    )
    sources_df = _allocate_token_targets(
        sources_df, share * (totals["size"] or 0), max_epochs
    )

    shuffled_df = doc_sizes_df.withColumn("lot", F.xxhash64("doc", F.lit(seed)))
    layout_df = scan_large_groups(
        shuffled_df, ["stream"], ["lot", "doc", "row"], offset=sum_before("size")
    ).drop("lot")
    # Slots derive from the small sources table, so Spark would underestimate their size and broadcast them.
    slots_df = stage(_sample_slots(sources_df, block_tokens, shard_blocks, seed))
    return SourceMix(
        sources_df, stage(layout_df), slots_df, block_tokens, totals["count"]
    )


def assign_cyclic_weights(
    docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Assign the ``cycle`` weights round-robin to the sources in code-point order, with a null source last."""
    sources_df = docs.select("source", _source_join_key().alias("stream")).distinct()
    ranked_df = scan_large_groups(sources_df, [], ["stream"], rank=count_before())
    return ranked_df.select(
        "source",
        F.lit(list(cycle))[(F.col("rank") % len(cycle)).cast("int")].alias("weight"),
    )


def mix_by_words(docs: DataFrame) -> SourceMix:
    """Build the default mix: the corpus word count as the budget, with source weights cycling through 1, 2 and 3."""
    return mix_sources(
        docs, split_on_whitespace(text_or_empty()), assign_cyclic_weights(docs)
    )


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the default mix samples from each document, with its source's size and target."""
    return mix_by_words(read_documents(spark, data_dir)).usage()


def _source_join_key() -> Column:
    return F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1"))


def _allocate_token_targets(
    sources_df: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate by water-filling: raise the tokens per unit of weight until the uncapped sources fill the budget."""
    cap = F.col("source_size") * max_epochs
    tokens_per_weight = 0.0
    prev_capped_count = -1
    while True:
        is_capped = F.col("weight") * tokens_per_weight > cap
        capped_count, capped_tokens, uncapped_weight = sources_df.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources_df.withColumn(
                "target",
                F.least(F.col("weight") * tokens_per_weight, cap.cast("double")),
            )
        prev_capped_count = capped_count
        tokens_per_weight = max(
            tokens_per_weight, (budget - (capped_tokens or 0)) / uncapped_weight
        )


def _sample_slots(
    sources_df: DataFrame, block_tokens: int, shard_blocks: int, seed: int
) -> DataFrame:
    def block_count_expr(tokens_expr: str) -> str:
        return f"(({tokens_expr} + {block_tokens - 1}) div {block_tokens})"

    quotas_df = sources_df.selectExpr(
        "stream", "source_size", "bigint(round(target)) AS quota"
    ).filter("quota > 0")
    draws_expr = f"(quota div source_size) * {block_count_expr('source_size')} + {block_count_expr('quota % source_size')} AS draws"
    quotas_df = quotas_df.selectExpr(
        "*", draws_expr, f"xxhash64(stream, {seed}) AS salt"
    )
    total_draws = quotas_df.agg(F.sum("draws")).first()[0] or 0
    num_lanes = 1 + total_draws // (_SHARDS_PER_LANE * shard_blocks)
    allocations_df = repartition_by_keys(quotas_df, "stream").selectExpr(
        "*", f"explode(sequence(0, least(draws, {num_lanes}) - 1)) AS turn"
    )
    allocations_df = allocations_df.selectExpr(
        "stream",
        "source_size",
        "quota",
        "salt",
        f"(pmod(salt, {num_lanes}) + turn) % {num_lanes} AS lane",
        f"turn * (draws div {num_lanes}) + least(turn, draws % {num_lanes}) AS first_draw",
        f"draws div {num_lanes} + int(turn < draws % {num_lanes}) AS draws",
    )

    def sample_lane(allocations: pa.Table) -> pa.Table:
        return _fill_lane(
            allocations.sort_by("stream"), num_lanes, block_tokens, shard_blocks, seed
        )

    ship_library(sources_df.sparkSession)
    return (
        repartition_by_keys(allocations_df, "lane")
        .groupBy("lane")
        .applyInArrow(sample_lane, _SLOT_SCHEMA)
    )


def _fill_lane(
    allocations: pa.Table,
    num_lanes: int,
    block_tokens: int,
    shard_blocks: int,
    seed: int,
) -> pa.Table:
    lane = allocations["lane"][0].as_py()
    rng = np.random.default_rng([seed % (1 << 64), lane])
    remaining = allocations["draws"].to_numpy().copy()
    next_draw = allocations["first_draw"].to_numpy().copy()
    source_indices, draw_indices = [], []
    while remaining.any():
        counts = np.zeros_like(remaining)
        # Draws that exceed a source's remaining capacity are resampled from the other sources.
        while shortfall := min(shard_blocks, remaining.sum()) - counts.sum():
            capacity = remaining - counts
            counts += np.minimum(
                rng.multinomial(shortfall, capacity / capacity.sum()), capacity
            )
        order = rng.permutation(counts.sum())
        source_indices.append(np.repeat(np.arange(len(counts)), counts)[order])
        draw_indices.append(spans(next_draw, counts)[order])
        remaining = remaining - counts
        next_draw = next_draw + counts

    sampled = allocations.take(np.concatenate(source_indices))
    source_size, quota, salt = (
        sampled[name].to_numpy() for name in ("source_size", "quota", "salt")
    )
    epoch, index_in_epoch = np.divmod(
        np.concatenate(draw_indices), -(-source_size // block_tokens)
    )
    shard, slot = np.divmod(np.arange(len(sampled)), shard_blocks)
    return pa.table(
        {
            "shard": shard * num_lanes + lane,
            "slot": slot.astype(np.int32),
            "stream": sampled["stream"],
            "epoch": epoch,
            "block": permute_indices(
                index_in_epoch, source_size // block_tokens, hash_columns(salt, epoch)
            ),
            "length": np.minimum(
                np.minimum(quota - epoch * source_size, source_size)
                - index_in_epoch * block_tokens,
                block_tokens,
            ),
        }
    )


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)``. Indices beyond that range are unchanged.

    Uses a Feistel network over the next power of four, cycle-walking until the result is in range.
    """
    results = indices.astype(np.uint64)
    pending = np.flatnonzero(indices < sizes)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        high = results[pending] >> bits
        low = results[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            high, low = low, high ^ (
                hash_columns(key + np.uint64(round_index), low) & mask
            )
        results[pending] = (high << bits) | low
        pending = pending[results[pending].astype(np.int64) >= sizes[pending]]
    return results.astype(np.int64)
