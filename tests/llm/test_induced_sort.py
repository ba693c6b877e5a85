import os
import random
from contextlib import closing

import numpy as np
import pytest

from pitboard.llm.induced_sort import sort_suffixes
from pitboard.llm.spill import Spill
from tests.llm.support import generate_text


def assert_sort_matches_brute_force(text, folder, memory_bytes):
    with closing(Spill(folder.as_uri(), memory_bytes)) as spill:
        reversed_symbols = np.frombuffer(text, np.uint8)[::-1] + np.int16(1)
        batches = sort_suffixes(np.array_split(reversed_symbols, 3), spill)
        actual = [
            pair
            for suffixes, lcp in batches
            for pair in zip(suffixes.tolist(), lcp.tolist())
        ]
    sorted_suffixes = sorted((text[i:] for i in range(len(text))), reverse=True)
    assert actual == [
        (len(b), len(os.path.commonprefix([a, b])))
        for a, b in zip([b"", *sorted_suffixes], sorted_suffixes)
    ]
    assert not list(folder.iterdir())
    return spill.spilled_bytes


@pytest.mark.parametrize("memory_bytes", [20_000, 1 << 24])
@pytest.mark.parametrize(
    "text",
    [
        b"",
        b"a",
        b"ab",
        b"ba",
        b"mississippi",
        b"a" * 90,
        b"ab" * 70,
        b"aaab" * 30,
        bytes(range(256)),
        b"\xff\x00" * 9,
    ],
    ids=lambda text: text[:6].hex(),
)
def test_edge_case_texts(text, memory_bytes, tmp_path):
    assert_sort_matches_brute_force(text, tmp_path, memory_bytes)


@pytest.mark.parametrize("seed", range(12))
def test_random_texts_with_runs_and_repeats(seed, tmp_path):
    rng, text = random.Random(seed), b"b"
    while len(text) < 400:
        start = rng.randrange(len(text))
        text += rng.choice(
            [text[start : start + 60], bytes([rng.choice(b"abcd")]) * rng.randint(1, 5)]
        )
    assert_sort_matches_brute_force(
        text, tmp_path, rng.choice([20_000, 60_000, 1 << 24])
    )


def test_spills_when_tuples_exceed_memory_budget(tmp_path):
    text = (
        generate_text(1, 700) + generate_text(2, 100) + generate_text(1, 300)
    ).encode()
    assert assert_sort_matches_brute_force(text, tmp_path, 50_000) > 30 * 50_000
