"""Byte-level BPE encoding and decoding for DataFrames, using a token rank file."""

import base64
from collections.abc import Callable
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboard.llm.arrays import (
    binary_array,
    flatten_to_bytes,
    list_array,
    lengths_to_offsets,
)
from pitboard.llm.corpus import read_documents, get_tokenizer_path, text_or_empty
from pitboard.llm.prefix_codec import PrefixCodec
from pitboard.llm.runtime import ColumnBatch, map_partitions, map_text_batches
from pitboard.llm.word_memo import (
    SPLIT_PATTERN,
    WordTokenCache,
    encode_whole,
    find_word_boundaries,
)


class _Vocabulary:
    """BPE vocabulary. Only the ranks and pattern are broadcast; each worker builds its lookup structures lazily."""

    def __init__(self, rank_file: str, pattern: str) -> None:
        lines = map(
            bytes.split, filter(None, Path(rank_file).read_bytes().splitlines())
        )
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._pattern = pattern
        if any(bytes([byte]) not in self._ranks for byte in range(256)):
            raise ValueError(
                f"{rank_file} is not byte-level: some single bytes have no rank"
            )

    @cached_property
    def _codec(self) -> PrefixCodec:
        return PrefixCodec(self._ranks, self._pattern)

    @cached_property
    def _encode(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        def encode_texts(texts: list[str]) -> list[list[int]]:
            return list(map(self._codec.encode, texts))

        if self._pattern == SPLIT_PATTERN:
            return WordTokenCache(
                encode_texts, np.diff(flatten_to_bytes(self._tokens.fill_null(b""))[1])
            ).encode
        return partial(encode_whole, encode=encode_texts)

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_rank = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        return list_array(*self._encode(texts))

    def decode(self, ids: pa.Array) -> pa.Array:
        data, offsets = self._spell(ids.flatten())
        return binary_array(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )

    def edit(
        self,
        ids: np.ndarray,
        table: np.ndarray | None,
        start: int | None,
        end: int | None,
        replacement: bytes,
    ) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = self._spell(ids)
        if table is None:
            table = np.array(
                self._codec.revise("", [], data.tobytes().decode())[0], np.int32
            )
        if len(table) != len(data):
            raise ValueError(
                f"a table of {len(table)} last tokens does not belong to a text of {len(data)} bytes"
            )
        start, end = (
            len(data) if offset is None else offset for offset in (start, end)
        )
        if not 0 <= start <= end <= len(data):
            raise ValueError(
                f"the edit from {start} to {end} does not lie in a text of {len(data)} bytes"
            )
        boundaries = np.flatnonzero(find_word_boundaries(data))
        left = boundaries[boundaries + 2 <= start].max(initial=0)
        right = boundaries[boundaries >= end].min(initial=len(data))
        old_bytes = data[left:right].tobytes()
        new_bytes = data[left:start].tobytes() + replacement + data[end:right].tobytes()
        revised = self._codec.revise(
            old_bytes.decode(), table[left:right].tolist(), new_bytes.decode()
        )
        new_entries, new_ids = (np.array(values, np.int32) for values in revised)
        token_start, token_end = np.searchsorted(offsets, [left, right])
        return np.hstack([ids[:token_start], new_ids, ids[token_end:]]), np.hstack(
            [table[:left], new_entries, table[right:]]
        )

    def _spell(self, ids: np.ndarray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise ValueError("some ids are null or not in the vocabulary")
        return flatten_to_bytes(tokens)


def encode_documents(
    docs_df: DataFrame,
    rank_file: str,
    pattern: str = SPLIT_PATTERN,
    decode: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, plus the round-tripped ``decoded`` bytes if ``decode`` is set.

    ``rank_file`` has one base64 token and its rank per line, and is read on the Spark driver.
    There are no special tokens. Null or empty text produces no ids. Rows are encoded independently, so
    duplicate rows and null ``doc_id`` values do not affect the encoding.
    """
    vocabulary = _broadcast_vocabulary(docs_df, rank_file, pattern)

    def encode_batch(batch: pa.RecordBatch) -> ColumnBatch:
        ids = vocabulary.value.encode(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "ids": ids,
            "decoded": vocabulary.value.decode(ids) if decode else None,
        }

    texts_df = docs_df.select("doc_id", text_or_empty().alias("text"))
    return map_text_batches(
        texts_df,
        encode_batch,
        "doc_id long, ids array<int>" + ", decoded binary" * decode,
    )


def decode_documents(encoded_df: DataFrame, rank_file: str) -> DataFrame:
    """Return each row's ``doc_id`` and the bytes ``decoded`` from its token ``ids``.

    A null array decodes to empty bytes. Unknown token ids raise an error.
    """
    vocabulary = _broadcast_vocabulary(encoded_df, rank_file, SPLIT_PATTERN)

    def decode_batch(batch: pa.RecordBatch) -> ColumnBatch:
        return {
            "doc_id": batch["doc_id"],
            "decoded": vocabulary.value.decode(batch["ids"]),
        }

    return map_partitions(
        encoded_df.select("doc_id", "ids"),
        partial(map, decode_batch),
        "doc_id long, decoded binary",
    )


def apply_edits(edits_df: DataFrame, rank_file: str) -> DataFrame:
    """Replace bytes ``[start, end)`` with ``replacement`` in each row and re-tokenise incrementally.

    Returns ``doc_id``, ``ids`` and ``last_tokens``, a lookup table of the last token of each prefix. Pass it
    back with the next edit to recompute only the entries near that edit; if missing or null, it is built first.
    Either way, the ids match a full encoding of the edited text. A null offset means the end of the text, so
    setting both to null appends. Null ``ids`` or ``replacement`` values are treated as empty.
    """
    vocabulary = _broadcast_vocabulary(edits_df, rank_file, SPLIT_PATTERN)

    def edit_batch(batch: pa.RecordBatch) -> ColumnBatch:
        token_columns = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("ids", "last_tokens")
        )
        edit_columns = (
            batch[name].to_pylist() for name in ("start", "end", "replacement")
        )
        ids, last_tokens = zip(
            *map(vocabulary.value.edit, *token_columns, *edit_columns)
        )
        return {"doc_id": batch["doc_id"], "ids": ids, "last_tokens": last_tokens}

    last_tokens_expr = (
        "last_tokens"
        if "last_tokens" in edits_df.columns
        else "CAST(NULL AS array<int>) AS last_tokens"
    )
    coalesce_exprs = (
        "coalesce(ids, array()) AS ids",
        "coalesce(binary(replacement), X'') AS replacement",
    )
    input_df = edits_df.selectExpr(
        "doc_id", "start", "end", last_tokens_expr, *coalesce_exprs
    )
    return map_partitions(
        input_df,
        partial(map, edit_batch),
        "doc_id long, ids array<int>, last_tokens array<int>",
    )


def _broadcast_vocabulary(df: DataFrame, rank_file: str, pattern: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(_Vocabulary(rank_file, pattern))


def get_multilingual_rank_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the default multilingual BPE rank file."""
    return get_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)


def token_round_trip_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    return encode_documents(
        read_documents(spark, data_dir),
        get_multilingual_rank_path(tokenizer_dir),
        decode=True,
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
