import base64
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitboard.llm.bpe import (
    apply_edits,
    decode_documents,
    encode_documents,
    get_multilingual_rank_path,
    token_round_trip_report,
)
from pitboard.llm.prefix_codec import PrefixCodec
from pitboard.llm.word_memo import SPLIT_PATTERN, WordTokenCache
from tests.llm.support import (
    to_multiset,
    make_edge_case_rows,
    generate_text,
    sha256,
    table,
    words,
)

EDGE_CASE_TEXT = st.text(
    st.sampled_from("aab ste'l  \n\t\r\x0b\x1c\x85\xa0 　é日ж😀09.,!\x00"), max_size=60
)


@cache
def ranks():
    lines = Path(get_multilingual_rank_path()).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@cache
def library(pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks(), special_tokens={}
    )


@cache
def codec():
    return PrefixCodec(ranks(), SPLIT_PATTERN)


@cache
def memo():
    token_lengths = np.array([len(token) for token in sorted(ranks(), key=ranks().get)])
    return WordTokenCache(lambda texts: list(map(codec().encode, texts)), token_lengths)


def test_token_ids_match_tiktoken_and_round_trip(spark, corpus):
    encoded = [
        (doc_id, text or "", library().encode_ordinary(text or ""))
        for doc_id, text, *_ in corpus.rows
    ]
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in encoded
    ]
    assert to_multiset(token_round_trip_report(spark, corpus.folder)) == to_multiset(
        expected
    )


def test_encode_and_decode_with_custom_split_pattern(spark):
    rows = [row for row in make_edge_case_rows() if len(row[1] or "") < 2000]
    pattern = r"\S+\s*|\s+"
    encoded = encode_documents(
        table(spark, rows), get_multilingual_rank_path(), pattern
    )
    expected = [library(pattern).encode_ordinary(row[1] or "") for row in rows]
    assert [row.ids for row in encoded.collect()] == expected
    decoded = decode_documents(encoded, get_multilingual_rank_path()).collect()
    assert [bytes(row.decoded).decode() for row in decoded] == [
        row[1] or "" for row in rows
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXT, min_size=1, max_size=4))
@example(["ends in space\n\n", "opens with a word   ", "it's,.. so."])
def test_word_cache_preserves_token_ids(texts):
    ids, offsets = memo().encode(pa.array(texts))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == list(map(library().encode_ordinary, texts))


@pytest.mark.parametrize("seed", range(20))
def test_encoding_matches_tiktoken_with_shuffled_merge_ranks(seed):
    rng = random.Random(seed)
    tokens = sorted(
        {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(40)}
    )
    rng.shuffle(tokens)
    shuffled_ranks = {
        token: rank
        for rank, token in enumerate([bytes([byte]) for byte in range(256)] + tokens)
    }
    prefix_codec = PrefixCodec(shuffled_ranks, ".+")
    reference_codec = tiktoken.Encoding(
        "test", pat_str=".+", mergeable_ranks=shuffled_ranks, special_tokens={}
    )
    for length in range(1, 60):
        text = "".join(rng.choices("abc", k=length))
        assert prefix_codec.encode(text) == reference_codec.encode_ordinary(text)


def test_incremental_prefix_table_updates_match_full_recompute():
    rng = random.Random(3)
    data = generate_text(3, 400).encode()
    prefix_table = codec().last_tokens(data)
    assert codec().last_tokens(data, codec().last_tokens(data[:777])) == prefix_table
    assert codec().trace(prefix_table) == library("(?s).+").encode_ordinary(
        data.decode()
    )
    for _ in range(40):
        start = rng.randrange(len(data))
        end = min(start + rng.randrange(9), len(data))
        replacement = rng.choice([b"", b"e", b" the other"])
        assert codec().edit(
            data, prefix_table, start, end, replacement
        ) == codec().last_tokens(data[:start] + replacement + data[end:])


def test_edit_reuses_distant_prefix_table_entries():
    data = generate_text(4, 400).encode()
    table_with_sentinel = [*codec().last_tokens(data)[:-1], "untouched"]
    assert codec().edit(data, table_with_sentinel, 10, 12, b"x")[-1] == "untouched"


def test_document_edits_and_appends_match_full_reencoding(spark):
    rng = random.Random(5)
    rows = [(None, None, None, None, None)]
    expected = [[]]
    for doc_id in range(400):
        prefix, old, new, suffix = (
            "".join(rng.choices("the 's  \n\xa0é1", k=rng.randrange(9)))
            for _ in range(4)
        )
        byte_offsets = (
            (len(prefix.encode()), len((prefix + old).encode()))
            if old or suffix
            else (None, None)
        )
        rows.append(
            (
                doc_id,
                library().encode_ordinary(prefix + old + suffix),
                *byte_offsets,
                new,
            )
        )
        expected.append(library().encode_ordinary(prefix + new + suffix))
    edits = spark.createDataFrame(
        rows, "doc_id long, ids array<int>, start int, end int, replacement string"
    )
    assert [
        row.ids
        for row in apply_edits(
            edits.coalesce(1), get_multilingual_rank_path()
        ).collect()
    ] == expected


def test_stored_prefix_table_stays_valid_across_edits(spark):
    text = "start " + "".join(words(generate_text(8, 300))).translate(
        {ord(","): None, ord("."): None}
    )
    max_offset = 2**30
    docs = spark.createDataFrame(
        [(1, library().encode_ordinary(text))], "doc_id long, ids array<int>"
    ).coalesce(1)
    for start, end, replacement in [
        (None, None, "ing"),
        (6, 6, "the"),
        (0, 5, "an end"),
    ]:
        edit_columns = {
            "start": F.lit(start).cast("int"),
            "end": F.lit(end).cast("int"),
            "replacement": F.lit(replacement),
        }
        docs = apply_edits(docs.withColumns(edit_columns), get_multilingual_rank_path())
        text = text[:start] + replacement + text[max_offset if end is None else end :]
    edited = docs.first()
    assert (edited.last_tokens, edited.ids) == codec().revise("", [], text)
    assert edited.ids == library().encode_ordinary(text)


def test_revise_reuses_distant_prefix_table_entries_in_long_word():
    word = "thequickbrownfox" * 100
    table_with_sentinel = codec().revise("", [], word)[0]
    # Backtracking never visits a mid-token entry, so a sentinel there shows whether it was recomputed.
    sentinel_index = next(
        offset for offset in range(1200, 1300) if word[offset : offset + 3] == "own"
    )
    table_with_sentinel[sentinel_index] = "untouched"
    revised_table, ids = codec().revise(word, table_with_sentinel, "a" + word[1:])
    assert revised_table[
        sentinel_index
    ] == "untouched" and ids == library().encode_ordinary("a" + word[1:])
