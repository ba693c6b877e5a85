"""Tests for the duplicate window search within a single task, across multiple batches."""

import random
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest

from pitboard.llm import suffix_dedup
from pitboard.llm.induced_sort import sort_suffixes
from pitboard.llm.spill import Spill


def segment(text, copies=1):
    return {"digest": sha256(text).digest(), "text": text, "copies": copies}


def search(batches, folder, length=400, memory=1 << 24):
    buckets = map(pa.RecordBatch.from_pylist, batches)
    results = suffix_dedup.search_buckets(
        buckets, length, 1 << 28, folder.as_uri(), memory
    )
    return [
        match
        for ranges in results
        for match in zip(ranges["digest"].to_pylist(), ranges["begin"], ranges["end"])
    ]


def assert_search_matches_brute_force(batches, folder, length=400):
    windows = [
        (seg, pos, seg["text"][pos : pos + length])
        for batch in batches
        for seg in batch
        for pos in range(len(seg["text"]) - length + 1)
    ]
    window_counts = Counter(
        window for seg, _, window in windows for _ in range(seg["copies"])
    )
    actual = [
        (digest, pos)
        for digest, begin, end in search(batches, folder, length)
        for pos in range(begin, end)
    ]
    assert actual == [
        (seg["digest"], pos)
        for seg, pos, window in windows
        if window_counts[window] > 1
    ]


def test_window_between_overlapping_segments_does_not_match_itself(tmp_path):
    text = random.Random(0).randbytes(700)

    def make_segment_pair(start, stop):
        substring = text[start:stop]
        return [segment(substring), segment(substring[:400] + b"|" + substring[-400:])]

    assert_search_matches_brute_force(
        [
            make_segment_pair(0, 499) + make_segment_pair(150, 700),
            make_segment_pair(100, 549),
        ],
        tmp_path,
    )


def test_windows_do_not_cross_segment_boundaries(tmp_path):
    text = random.Random(1).randbytes(900)
    assert (
        search(
            [[segment(text[:450]), segment(text[450:]), segment(text[200:700])]],
            tmp_path,
        )
        == []
    )


@pytest.mark.parametrize("seed", range(20))
def test_edited_shifted_and_periodic_segments(seed, tmp_path):
    rng, batches = random.Random(seed), []
    for _ in range(4):
        original, texts = (rng.randbytes(rng.choice([1, 7, 45, 300, 900, 900])) * 900)[
            :900
        ], set()
        for _ in range(rng.choice([1, 2, 6])):
            text, start = bytearray(original), rng.randrange(100)
            text[rng.randrange(900)] ^= 1
            texts.add(
                bytes(text[start : start + rng.choice([400, 401, 443, 600, 799])])
            )
        batches.append([segment(text, rng.choice([1, 1, 2])) for text in sorted(texts)])
    assert_search_matches_brute_force(batches, tmp_path)


@pytest.mark.parametrize("length", [1, 2, 3, 9, 16, 17, 25, 70, 600])
def test_varying_window_lengths_with_small_alphabet(length, tmp_path):
    rng = random.Random(length)
    original = rng.choices(b"\0a", k=4 * length)
    texts = set()
    for _ in range(40):
        text = bytearray(original)
        for _ in range(4):
            text[rng.randrange(len(text))] = rng.choice(b"\0abc")
        texts.add(bytes(text[rng.randrange(length) :]))
    assert_search_matches_brute_force(
        [list(map(segment, sorted(texts)))], tmp_path, length
    )


def test_matches_require_common_prefix_in_suffix_array(tmp_path, monkeypatch):
    text = random.Random(2).randbytes(1200)
    batches = [
        [segment(text[:500], copies=9), segment(text[500:]), segment(text[600:])]
    ]
    assert len(search(batches, tmp_path)) == 3

    def sort_with_zero_lcp(*args):
        return ((suffixes, 0 * lcp) for suffixes, lcp in sort_suffixes(*args))

    monkeypatch.setattr(suffix_dedup, "sort_suffixes", sort_with_zero_lcp)
    assert search(batches, tmp_path) == []


def test_search_spills_when_shard_exceeds_memory_limit(tmp_path, monkeypatch):
    rng = random.Random(3)
    batches = []
    expected = []
    spills = []
    for _ in range(64):
        texts = [rng.randbytes(700) for _ in range(94)]
        texts[-1] = texts[0][150:600] + bytes([texts[0][600] ^ 1]) + texts[-1]
        batches.append(list(map(segment, texts)))
        expected += [
            (batches[-1][0]["digest"], 150, 201),
            (batches[-1][-1]["digest"], 0, 51),
        ]
    monkeypatch.setattr(
        suffix_dedup, "Spill", lambda *args: spills.append(Spill(*args)) or spills[-1]
    )

    assert search(batches, tmp_path, memory=1 << 20) == expected
    assert (
        len(spills) == 1
        and spills[0].spilled_bytes > 20 << 20
        and not list(tmp_path.iterdir())
    )
