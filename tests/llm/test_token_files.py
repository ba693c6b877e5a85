import io
import struct
import zlib

import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from pitboard.llm.corpus import get_tokenizer_path
from pitboard.llm.seekable import CorruptFileError, FrameReader, write_frames
from pitboard.llm.token_files import (
    list_expired_runs,
    read_token_files,
    token_file_report,
    write_token_files,
)
from tests.llm.support import to_multiset, generate_text, row, table


def pack_token_ids(tokenizer, text, end_id=2):
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
    return struct.pack(f"<{len(ids)}I", *ids)


def test_token_files_contain_all_documents_in_id_order(spark, corpus):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    report = sorted(
        token_file_report(spark, corpus.folder).collect(), key=lambda doc: doc.start
    )
    contents = [
        (doc_id, pack_token_ids(tokenizer, text)) for doc_id, text, *_ in corpus.rows
    ]
    expected = [
        (doc_id, len(content) // 4, zlib.crc32(content)) for doc_id, content in contents
    ]
    assert to_multiset(
        [(doc.doc_id, doc.n_tokens, doc.ids_crc32) for doc in report]
    ) == to_multiset(expected)
    doc_ids = [doc.doc_id for doc in report]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0))
    assert [doc.start for doc in report] == [
        0,
        *(doc.start + doc.n_tokens for doc in report),
    ][:-1]


def test_reader_decompresses_only_requested_documents(spark, tmp_path):
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    output_dir = tmp_path / "token files"
    rows = [row(doc_id, generate_text(doc_id, 60)) for doc_id in range(80)]
    manifest_df = write_token_files(
        table(spark, rows),
        str(output_dir),
        tokenizer_path,
        end_id=70_000,
        file_tokens=500,
    )
    assert manifest_df.count() > 16
    # The frame of document 0 is deliberately corrupted.
    first_file = output_dir / manifest_df.filter("start = 0").first().file
    corrupted = bytearray(first_file.read_bytes())
    corrupted[40] ^= 0xFF
    first_file.write_bytes(corrupted)

    actual = {
        doc.doc_id: bytes(doc.ids)
        for doc in read_token_files(spark, str(output_dir), [1, 55, 999]).collect()
    }
    assert actual == {
        doc_id: pack_token_ids(
            Tokenizer.from_file(tokenizer_path), rows[doc_id][1], 70_000
        )
        for doc_id in (1, 55)
    }
    with pytest.raises(Exception, match="CorruptFileError"):
        read_token_files(spark, str(output_dir), [0]).collect()


def test_rewrite_keeps_previous_run_and_lists_it_as_expired(spark, tmp_path):
    def write_document(doc_id):
        docs_df = table(spark, [row(doc_id, "some text")])
        return (
            write_token_files(
                docs_df,
                str(tmp_path),
                get_tokenizer_path("byte_bpe_50k.json"),
                end_id=2,
            )
            .first()
            .file
        )

    previous_file = write_document(1)
    _ = write_document(2)
    assert list_expired_runs(spark, str(tmp_path)) == [
        str((tmp_path / previous_file).parent)
    ]
    assert [doc.doc_id for doc in read_token_files(spark, str(tmp_path)).collect()] == [
        2
    ]


def test_file_is_valid_zstandard_and_corruption_is_detected():
    sink = pa.BufferOutputStream()
    write_frames(sink, [(5, b"first"), (None, b""), (-1, b"third" * 99)], level=1)
    content = sink.getvalue().to_pybytes()
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(io.BytesIO(content), read_across_frames=True)
        .read()
    )
    assert decompressed == b"first" + b"third" * 99
    assert FrameReader(pa.BufferReader(content)).doc_ids.to_pylist() == [5, None, -1]
    with pytest.raises(CorruptFileError, match="checksum"):
        FrameReader(pa.BufferReader(content.replace(b"first", b"fIrst"))).content(0)
    for truncated in (b"", content[:-1], content[1:]):
        with pytest.raises(CorruptFileError):
            FrameReader(pa.BufferReader(truncated))
