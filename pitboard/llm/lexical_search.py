"""Exact BM25 top-k search for batches of queries, using Bloom signatures for pruning.

The signatures (see ``signatures``) give an upper bound on every document's score. The few documents with
the highest bounds are scored from their texts first, and the k-th best score becomes the pruning threshold.
Every document whose bound reaches that threshold is then scored too, so no result can be missed.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
Every corpus row is a separate document, so duplicate rows are counted and returned separately.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboard.llm.arrays import list_array, lengths_to_offsets
from pitboard.llm.corpus import DOCUMENT_KEY_TYPE, select_keyed_texts, read_documents
from pitboard.llm.runtime import (
    ColumnBatch,
    map_partitions,
    map_text_batches,
    settle,
    slices,
)
from pitboard.llm.signatures import (
    QueryBatch,
    BM25Scorer,
    TermCounts,
    build_signature_blocks,
)
from pitboard.operators.ranking import top_k
from pitboard.operators.scans import scan_large_groups, sum_before
from pitboard.operators.skew import broadcast_if_small
from pitboard.sources.tables import store_table, table_path
from pitboard.sources.workspace import (
    materialize_and_clean_up,
    materialize_with_metrics,
    new_scratch_path,
    stage,
)

# Each index row holds either a block of signatures or the document frequencies of the terms in one batch.
_INDEX_SCHEMA = f"docs array<{DOCUMENT_KEY_TYPE}>, lengths array<long>, slices binary, terms array<binary>, holders array<int>"
_RANKING_SCHEMA = "item_id long, rank int, doc_id long, score long"
_BATCH_BYTES = 4 << 20
_SEEDS_PER_RESULT = 2
# Even a short query needs a full row of score bounds, so each query counts as at least this many terms.
_MIN_TERMS = 64
_MAX_DOC_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SignatureIndex:
    """A persisted Bloom signature index over ``docs``, reusable across searches."""

    docs: DataFrame
    table: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, folder: str | None = None, bits_per_key: float = 12
    ) -> "SignatureIndex":
        """Index every row in one pass without a shuffle. Fewer bits mean more texts to score, but the same results."""
        texts = select_keyed_texts(docs).withColumn(
            "text", F.col("text").cast("binary")
        )
        index_rows = map_partitions(
            texts, partial(_build_index_rows, bits_per_key=bits_per_key), _INDEX_SCHEMA
        )
        return cls(
            docs,
            store_table(
                index_rows, folder or new_scratch_path(docs.sparkSession), "signatures"
            ),
        )

    @classmethod
    def open(cls, docs: DataFrame, folder: str) -> "SignatureIndex":
        """Load the index previously built from ``docs`` in ``folder``."""
        return cls(
            docs,
            docs.sparkSession.read.schema(_INDEX_SCHEMA).parquet(
                table_path(folder, "signatures")
            ),
        )

    def search(
        self,
        items: DataFrame,
        top: int = 10,
        k1_tenths: int = 8,
        b_percent: int = 90,
        block_terms: int = 1 << 16,
    ) -> DataFrame:
        """Return the ``rank``, ``doc_id`` and ``score`` of the top documents for each ``item_id`` and ``text``.

        Only positive scores are returned, so an item without terms or an empty corpus produces no rows.
        Ties are broken by ascending ``doc_id``, nulls last. Identical items are deduplicated, and an id with
        several texts is searched once per text. Items are broadcast and searched in blocks of ``block_terms``
        terms, a limit that only a block's last item may exceed.
        """
        if top < 1 or k1_tenths < 0 or not 0 <= b_percent <= 100:
            raise ValueError(
                "top must be positive, k1_tenths not negative and b_percent between 0 and 100"
            )
        spark = self.docs.sparkSession
        lengths = self.table.selectExpr("explode(lengths) AS length")
        scorer = BM25Scorer(
            *lengths.selectExpr("count(*)", "zeroifnull(sum(length))").first(),
            k1_tenths,
            b_percent,
        )
        term_offset = sum_before(F.greatest(F.size("entries"), F.lit(_MIN_TERMS)))
        items_with_offsets = scan_large_groups(
            self._weighted(items, scorer), [], ["item"], start=term_offset
        )
        blocks = stage(
            items_with_offsets.withColumn(
                "block", F.expr(f"start DIV {block_terms:d}")
            ),
            ["block"],
        )

        path = new_scratch_path(spark)

        def append_ranking(ranking: DataFrame) -> DataFrame:
            ranking.write.mode("append").parquet(path)
            return spark.read.schema(_RANKING_SCHEMA).parquet(path)

        rankings = spark.createDataFrame([], _RANKING_SCHEMA)
        for (block,) in blocks.select("block").distinct().collect():
            rankings = materialize_and_clean_up(
                spark,
                partial(
                    self._search, blocks.filter(F.col("block") == block), scorer, top
                ),
                append_ranking,
            )
        return rankings

    def _weighted(self, items: DataFrame, scorer: BM25Scorer) -> DataFrame:
        """Return each ``item`` with its ``entries``: the terms that occur in the corpus with a positive IDF weight."""
        texts = select_keyed_texts(
            items.select(F.col("item_id").alias("doc_id"), "text")
        )
        query_terms = map_text_batches(
            texts, _distinct_terms, f"item {DOCUMENT_KEY_TYPE}, term binary"
        ).distinct()
        query_terms, metrics = materialize_with_metrics(
            stage, query_terms, terms=F.count("*")
        )
        doc_freqs = self.table.selectExpr("inline(arrays_zip(terms, holders))").toDF(
            "term", "holders"
        )
        doc_freqs = doc_freqs.join(
            broadcast_if_small(query_terms.select("term"), metrics["terms"]),
            "term",
            "left_semi",
        )
        idf = F.expr(
            f"floor(1000 * ln({2 * scorer.documents + 2} / (2 * sum(holders) + 1))) AS weight"
        )
        weights = (
            doc_freqs.groupBy("term").agg(idf).filter("weight > 0").hint("rebalance")
        )
        entries = F.collect_list(F.struct("term", "weight")).alias("entries")
        return stage(query_terms.join(weights, "term").groupBy("item").agg(entries))

    def _search(self, items: DataFrame, scorer: BM25Scorer, top: int) -> DataFrame:
        query_table = items.select("item.id", "entries").toArrow()
        entries = query_table["entries"].combine_chunks()
        terms, weights = entries.flatten().flatten()
        terms = terms.cast(pa.large_binary()).dictionary_encode()
        offsets = lengths_to_offsets(entries.value_lengths())
        queries = QueryBatch(
            terms.dictionary,
            terms.indices.to_numpy(),
            weights.to_numpy(),
            offsets,
            scorer,
        )
        query_broadcast = items.sparkSession.sparkContext.broadcast(
            (queries, query_table["id"].combine_chunks())
        )
        blocks = self.table.select("docs", "lengths", "slices").filter(
            "slices IS NOT NULL"
        )
        candidate_schema = f"query int, doc {DOCUMENT_KEY_TYPE}, bound long"
        num_seeds = _SEEDS_PER_RESULT * top

        seeds = map_partitions(
            blocks,
            partial(_select_top_candidates, shared=query_broadcast, places=num_seeds),
            candidate_schema,
        )
        seeds = self._best(
            top_k(seeds, ["query"], [F.desc("bound"), "doc"], num_seeds),
            query_broadcast,
            top,
        )
        # Minimum score per query, and maximum id on a tie. With fewer than ``top`` results, any positive score qualifies.
        thresholds = np.tile([1, _MAX_DOC_ID], (len(query_table), 1))
        for kth_result in seeds.filter(F.col("rank") == top).collect():
            thresholds[kth_result.query] = kth_result.score, (
                _MAX_DOC_ID if kth_result.doc_id is None else kth_result.doc_id
            )
        candidates = map_partitions(
            blocks,
            partial(_prune_by_score_bound, shared=query_broadcast, bars=thresholds),
            candidate_schema,
        )
        return self._best(candidates, query_broadcast, top).select(
            "item_id", "rank", "doc_id", "score"
        )

    def _best(self, candidates: DataFrame, shared: Broadcast, top: int) -> DataFrame:
        """Score candidate (``query``, ``doc``) pairs from the document text and keep the top results per query."""
        queries_by_doc = candidates.groupBy("doc").agg(
            F.collect_set("query").alias("queries")
        )
        queries_by_doc, metrics = materialize_with_metrics(
            settle, queries_by_doc, pairs=F.zeroifnull(F.sum(F.size("queries")))
        )
        texts = select_keyed_texts(self.docs).join(
            broadcast_if_small(queries_by_doc, metrics["pairs"]), "doc"
        )
        texts = texts.select(
            F.col("doc.id").alias("doc_id"), F.col("text").cast("binary"), "queries"
        )
        scored = map_text_batches(
            texts,
            partial(_score_candidates, shared=shared),
            "query int, item_id long, doc_id long, score long",
        )
        return top_k(
            scored.filter("score > 0"),
            ["query"],
            [F.desc("score"), F.asc_nulls_last("doc_id")],
            top,
        )


def benchmark_search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, to identify possible benchmark contamination."""
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    return SignatureIndex.build(read_documents(spark, data_dir)).search(items)


def _build_index_rows(
    batches: Iterator[pa.RecordBatch], bits_per_key: float
) -> Iterator[ColumnBatch]:
    null_row = dict.fromkeys(["docs", "lengths", "slices", "terms", "holders"], [None])

    def build_row(**columns: np.ndarray | pa.Array) -> ColumnBatch:
        return null_row | {
            name: list_array(values, [0, len(values)])
            for name, values in columns.items()
        }

    for batch in slices(batches, _BATCH_BYTES):
        counts = TermCounts.of(batch["text"])
        yield build_row(terms=counts.terms, holders=np.bincount(counts.term))
        for rows, block in build_signature_blocks(counts, bits_per_key):
            yield build_row(
                docs=batch["doc"].take(rows), lengths=counts.length[rows]
            ) | {"slices": [block.tobytes()]}


def _distinct_terms(batch: pa.RecordBatch) -> ColumnBatch:
    counts = TermCounts.of(batch["text"])
    return {
        "item": batch["doc"].take(counts.row),
        "term": counts.terms.take(counts.term),
    }


def _iter_score_bounds(
    batches: Iterator[pa.RecordBatch], queries: QueryBatch
) -> Iterator[tuple[pa.StructArray, np.ndarray]]:
    """Yield each block's documents and their score upper bounds for all queries."""
    for batch in batches:
        for docs, lengths, block in zip(*batch.columns):
            block = np.frombuffer(block.as_buffer(), np.uint8).reshape(
                -1, (len(docs) + 7) // 8
            )
            yield docs.values, queries.bounds(block, lengths.values.to_numpy())


def _select_top_candidates(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, places: int
) -> Iterator[ColumnBatch]:
    """Yield the documents that enter the partition's running top ``places`` by score bound for each query."""
    queries, item_ids = shared.value
    top_bounds = np.zeros((len(item_ids), places), np.int64)
    for docs, bounds in _iter_score_bounds(batches, queries):
        merged_bounds = np.hstack([top_bounds, bounds])
        top_indices = np.argpartition(merged_bounds, -places)[:, -places:]
        previous_min = top_bounds.min(axis=1, keepdims=True)
        top_bounds = np.take_along_axis(merged_bounds, top_indices, 1)
        new_entries = np.nonzero((top_indices >= places) & (top_bounds > previous_min))
        yield {
            "query": new_entries[0],
            "doc": docs.take(top_indices[new_entries] - places),
            "bound": top_bounds[new_entries],
        }


def _prune_by_score_bound(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, bars: np.ndarray
) -> Iterator[ColumnBatch]:
    for docs, bounds in _iter_score_bounds(batches, shared.value[0]):
        loses_tie = docs.field("id").fill_null(_MAX_DOC_ID).to_numpy() > bars[:, 1:]
        query_idx, row_idx = np.nonzero(bounds >= bars[:, :1] + loses_tie)
        yield {
            "query": query_idx,
            "doc": docs.take(row_idx),
            "bound": bounds[query_idx, row_idx],
        }


def _score_candidates(batch: pa.RecordBatch, shared: Broadcast) -> ColumnBatch:
    queries, item_ids = shared.value
    row_idx = pc.list_parent_indices(batch["queries"]).to_numpy()
    query_idx = batch["queries"].flatten().to_numpy()
    scores = queries.scores(batch["text"], row_idx, query_idx)
    return {
        "query": query_idx,
        "item_id": item_ids.take(query_idx),
        "doc_id": batch["doc_id"].take(row_idx),
        "score": scores,
    }
