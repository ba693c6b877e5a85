"""Read and write token ids as compressed binary files with random access by document.

A token folder contains files in the ``seekable`` format and a Parquet manifest that lists them in order.
Each run writes to its own subfolder and each task attempt uses unique file names. Only files listed in
the manifest are read, so failed or retried tasks cannot corrupt the output.
"""

import json
import os
from collections.abc import Callable, Collection, Iterator
from functools import cached_property, partial
from itertools import chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitboard.config import get_shuffle_partitions
from pitboard.llm.corpus import read_documents, get_tokenizer_path, text_or_empty
from pitboard.llm.runtime import (
    ColumnBatch,
    map_partitions,
    resolve_filesystem,
    slices,
    create_task_folder,
)
from pitboard.llm.seekable import FrameReader, write_frames
from pitboard.llm.word_memo import WordTokenCache, encode_whole
from pitboard.sources.files import Files
from pitboard.sources.tables import store_table, table_path
from pitboard.sources.workspace import new_scratch_path

_MANIFEST_SCHEMA = "task int, part int, file string, id_bytes int, first_id long, last_id long, n_docs long, n_tokens long"
_READ_BYTES = 4 << 20
_RUN_PREFIX = "run-"


class _Tokenizer:
    """A broadcastable tokenizer definition that each worker loads lazily."""

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text("utf-8")
        vocabulary = Tokenizer.from_str(self._definition).get_vocab()
        self.largest_id = max(vocabulary.values())
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(self.largest_id + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        config = json.loads(self._definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        self._splits_by_word = (
            (
                pre_tokenizer.get("type"),
                pre_tokenizer.get("add_prefix_space"),
                pre_tokenizer.get("use_regex", True),
            )
            == ("ByteLevel", False, True)
            and not config.get("normalizer")
            and not any(
                token["lstrip"]
                or token["rstrip"]
                or token["content"].split() != [token["content"]]
                for token in config.get("added_tokens", [])
            )
        )
        self._added = [token["content"] for token in config.get("added_tokens", [])]

    @cached_property
    def _encode_each(self) -> Callable[[list[str]], list[list[int]]]:
        # Each task has one core, so the library's thread pool would only add contention.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    @cached_property
    def _memo(self) -> WordTokenCache:
        return WordTokenCache(self._encode_each, self._token_bytes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Added tokens are extracted before pre-tokenisation, which changes how the preceding whitespace is split.
        if self._splits_by_word and not any(
            pc.match_substring(texts, token).true_count for token in self._added
        ):
            return self._memo.encode(texts)
        return encode_whole(texts, self._encode_each)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = 1 << 26,
    level: int = 1,
) -> DataFrame:
    """Tokenise every row, append ``end_id``, and write the ids in ascending ``doc_id`` order. Returns the manifest.

    Null ids sort last, and ties are broken by a hash of the text. Duplicate rows are preserved. Null or
    empty text is encoded as just ``end_id``, and empty input produces an empty manifest. The writer rolls
    over to a new file once it reaches ``file_tokens`` tokens. Writing to the same folder again overwrites
    the manifest and leaves the previous files in a subfolder reported by ``list_expired_runs``.
    """
    spark = docs.sparkSession
    run_dir = f"{_RUN_PREFIX}{uuid4().hex}"
    location = create_task_folder(spark, f"{folder}/{run_dir}")
    tokenizer = _Tokenizer(tokenizer_path)
    id_bytes = 2 if max(tokenizer.largest_id, end_id) < 1 << 16 else 4
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)
    end_marker = end_id.to_bytes(id_bytes, "little")

    def encode_batch(batch: pa.RecordBatch) -> Iterator[tuple[int | None, bytes]]:
        token_ids, offsets = broadcast_tokenizer.value.encode(batch["text"])
        packed, offsets = (
            token_ids.astype(f"<u{id_bytes}").tobytes(),
            (offsets * id_bytes).tolist(),
        )
        return zip(
            batch["doc_id"].to_pylist(),
            (
                packed[start:stop] + end_marker
                for start, stop in zip(offsets, offsets[1:])
            ),
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        documents = chain.from_iterable(map(encode_batch, slices(batches)))
        for part, first_doc in enumerate(documents):
            entry = _write_file(
                location, chain([first_doc], documents), file_tokens, id_bytes, level
            )
            entry |= {
                "task": TaskContext.get().partitionId(),
                "part": part,
                "file": f"{run_dir}/{entry['file']}",
            }
            yield {name: [value] for name, value in entry.items()}

    # Use the input partition id as the last sort key so that even identical rows can span several range partitions.
    rows = docs.select(
        "doc_id", text_or_empty().alias("text"), F.spark_partition_id().alias("reader")
    )
    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text"), "reader"
    sorted_rows = rows.repartitionByRange(
        get_shuffle_partitions(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    preceding_files = Window.orderBy("task", "part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    start = F.zeroifnull(F.sum("n_tokens").over(preceding_files))
    return store_table(
        map_partitions(sorted_rows, write_partition, _MANIFEST_SCHEMA).withColumn(
            "start", start
        ),
        folder,
        "manifest",
    )


def _write_file(
    location: str,
    documents: Iterator[tuple[int | None, bytes]],
    file_tokens: int,
    id_bytes: int,
    level: int,
) -> dict[str, object]:
    file_name, doc_ids, n_tokens = f"tokens-{uuid4().hex}.zst", [], 0

    def take_until_token_limit() -> Iterator[tuple[int | None, bytes]]:
        nonlocal n_tokens
        while n_tokens < file_tokens and (document := next(documents, None)):
            doc_ids.append(document[0])
            n_tokens += len(document[1]) // id_bytes
            yield document

    filesystem, path = resolve_filesystem(f"{location}/{file_name}")
    with filesystem.open_output_stream(
        path, compression=None, buffer_size=1 << 20
    ) as sink:
        write_frames(sink, take_until_token_limit(), level)
    last_id = max((doc_id for doc_id in doc_ids if doc_id is not None), default=None)
    return dict(
        file=file_name,
        id_bytes=id_bytes,
        first_id=doc_ids[0],
        last_id=last_id,
        n_docs=len(doc_ids),
        n_tokens=n_tokens,
    )


def list_expired_runs(spark: SparkSession, folder: str) -> list[str]:
    """List run subfolders the manifest does not reference. They are safe to delete when no write is in progress."""
    active_run_rows = (
        spark.read.parquet(table_path(folder, "manifest"))
        .selectExpr("substring_index(file, '/', 1)")
        .take(1)
    )
    run_dirs = {
        name for name in Files(spark).names(folder) if name.startswith(_RUN_PREFIX)
    }
    return [
        f"{folder}/{name}" for name in sorted(run_dirs.difference(*active_run_rows))
    ]


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read the documents in a token folder. If ``doc_ids`` is given, decompress and return only those documents.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``, packed as
    little-endian unsigned 32-bit integers. A corrupt frame fails the job.
    """
    manifest = spark.read.parquet(table_path(folder, "manifest"))
    if doc_ids is not None:
        doc_ids = sorted(doc_ids)
        requested_ids = F.lit(doc_ids).cast("array<long>")
        manifest = manifest.filter(
            F.exists(
                requested_ids,
                lambda doc_id: doc_id.between(F.col("first_id"), F.col("last_id")),
            )
        )
    read_partition = partial(
        _read_files, location=Files(spark).uri(folder), doc_ids=doc_ids
    )
    repartitioned = manifest.repartition(get_shuffle_partitions(spark))
    return map_partitions(
        repartitioned,
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], location: str, doc_ids: list[int] | None
) -> Iterator[ColumnBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        filesystem, path = resolve_filesystem(f"{location}/{entry['file']}")
        with filesystem.open_input_file(path) as source:
            reader, stored_dtype = FrameReader(source), f"<u{entry['id_bytes']}"
            offsets, frames = reader.plain_offsets // entry["id_bytes"], np.arange(
                len(reader.doc_ids)
            )
            if doc_ids is not None:
                frames = np.flatnonzero(
                    pc.is_in(reader.doc_ids, pa.array(doc_ids, pa.int64()))
                )
            for frame_batch in np.split(
                frames,
                np.flatnonzero(np.diff(reader.plain_offsets[frames] // _READ_BYTES))
                + 1,
            ):
                token_arrays = (
                    np.frombuffer(reader.content(frame), stored_dtype)
                    for frame in frame_batch.tolist()
                )
                yield {
                    "doc_id": reader.doc_ids.take(frame_batch),
                    "start": entry["start"] + offsets[frame_batch],
                    "n_tokens": offsets[frame_batch + 1] - offsets[frame_batch],
                    "ids": [
                        token_ids.astype("<u4").tobytes() for token_ids in token_arrays
                    ],
                }


def token_file_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token files, read them back, and report each document's offset, length and checksum."""
    folder = new_scratch_path(spark)
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    write_token_files(read_documents(spark, data_dir), folder, tokenizer_path, end_id=2)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
