"""All names, numbers and addresses in these tests are synthetic."""

import random
import re
from itertools import product

import numpy as np
import pytest

from pitboard.llm.crf import ChainModel, TokenSequences
from pitboard.llm.personal_data import detect_pii, summarise_pii, train_tagger
from tests.llm.support import to_multiset, generate_text, row, sha256, table

LABELLED_SCHEMA = "text string, spans array<struct<kind:string,start:int,end:int>>"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_spans(text):
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = re.findall("[0-9]", match[0])
            luhn_sum = sum(
                map(
                    int,
                    "".join(
                        str(int(digit) * (1 + i % 2))
                        for i, digit in enumerate(digits[::-1])
                    ),
                )
            )
            if {
                "email": True,
                "ip": kind == "ip" and max(map(int, match[0].split("."))) <= 255,
                "card": 13 <= len(digits) <= 19 and luhn_sum % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
            }[kind]:
                yield kind, *match.span()


def example(seed):
    rng = random.Random(seed)
    name = " ".join(rng.choices(["Ana", "Élodie", "Bo", "Kowalczyk"], k=2))
    number = rng.randrange(100, 999)
    kind, cue, value = rng.choice(
        [
            ("name", rng.choice(["Dr. ", "Mrs ", "Prof. "]), name),
            ("phone", "", f"({number}) 555-0{number}"),
            ("birth_date", "born ", f"1{number}-04-11"),
            (None, "", f"1{number}-04-11"),
            (None, "", name),
        ]
    )
    prefix = f"{generate_text(seed, rng.randint(1, 6))} {cue}"
    return f"{prefix}{value}, {generate_text(-seed, 4)}", (
        [(kind, len(prefix), len(prefix + value))] if kind else []
    )


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame(
        [*map(example, range(200)), (None, None), ("no spans", None)], LABELLED_SCHEMA
    ).coalesce(1)


@pytest.fixture(scope="module")
def tagger(labelled):
    return train_tagger(labelled)


def test_base_spans_match_reference_patterns(corpus, labelled):
    def build_expected_row(doc_id, text):
        spans = list(find_reference_spans(text))
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERNS)
        return (
            doc_id,
            *counts,
            sha256(",".join(":".join(map(str, span)) for span in spans)),
        )

    report = summarise_pii(corpus.docs, labelled)
    assert to_multiset(report.drop("spans")) == to_multiset(
        [build_expected_row(*r[:2]) for r in corpus.rows]
    )


def test_invalid_matches_are_not_retried_and_base_spans_are_preserved(spark, tagger):
    rng = random.Random(1)
    fragments = [
        "a",
        "_",
        "@",
        "@b.c",
        ".",
        "-",
        " ",
        "+1",
        "1.2",
        ".0255",
        "256",
        "4111 1111 1111 1111",
        "(040) 555",
        "😀",
    ]
    texts = ["".join(rng.choices(fragments, k=14)) for _ in range(1500)]
    actual = detect_pii(
        table(spark, [row(*doc) for doc in enumerate(texts)]), tagger
    ).collect()
    assert [list(map(tuple, r.base)) for r in actual] == [
        list(find_reference_spans(text)) for text in texts
    ]
    assert all(set(r.base) <= set(r.spans) for r in actual)
    assert {span.kind for r in actual for span in r.base} == PATTERNS.keys()


def test_tagger_accuracy_on_held_out_sentences(spark, tagger):
    examples = list(map(example, range(1000, 1200)))
    actual = detect_pii(
        table(spark, [row(0, text) for text, _ in examples]), tagger
    ).collect()
    assert (
        sum(
            list(map(tuple, r.spans)) == spans
            for r, (_, spans) in zip(actual, examples)
        )
        >= 196
    )


def test_redacts_pii_in_text_with_very_long_words(spark, tagger):
    long_words = f"{'a' * 300_000} {'7' * 300_000}.1.1.1"
    docs = table(
        spark, [row(1, f"ask Dr. Émile Roy, who is at roy@example.org\n{long_words}")]
    )
    actual = detect_pii(docs, tagger, redact=True).first()
    assert actual.redacted == f"ask Dr. [NAME], who is at [EMAIL]\n{long_words}"


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    model = ChainModel(
        tuple("abc"),
        {"x": 1, "y": 2},
        rng.normal(size=(5, 3, 3)),
        rng.normal(size=(3, 3)),
    )
    tokens = TokenSequences(
        rng.integers(2, size=15), np.array([0, 1, 6, 8, 12, 15]), [["x"], ["y"]]
    )

    def find_best_path(forms):
        features = [0, 0, *(forms + 1), 0, 0]
        scores = [
            sum(model.weights[offset, features[i + offset]] for offset in range(5))
            for i in range(len(forms))
        ]
        return max(
            product(range(3), repeat=len(forms)),
            key=lambda path: sum(map(np.take, scores, path))
            + sum(model.transitions[path[:-1], path[1:]].ravel()),
        )

    expected = [
        label
        for forms in np.split(tokens.forms, tokens.offsets[1:-1])
        for label in find_best_path(forms)
    ]
    assert model.decode(tokens).tolist() == expected


def test_training_requires_labelled_words(spark):
    with pytest.raises(ValueError, match="no labelled words"):
        train_tagger(spark.createDataFrame([], LABELLED_SCHEMA))
