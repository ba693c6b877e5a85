"""Helpers for building small test corpora. All text is synthetic."""

import hashlib
import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "doc key size kept count n_words bucket row stream taken start node ids spans _ a.b".split()

_SYLLABLES = "ka lo mi ren tu sa vel or ni pé ßa do".split()
_FUNCTION_WORDS = "the of and to in that".split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def generate_text(seed: int, length: int) -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(_FUNCTION_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))

    return "".join(
        generate_word() + rng.choices([" ", ", ", ".\n"], [30, 2, 1])[0]
        for _ in range(length)
    ).strip()


def row(
    doc_id: int | None,
    text: str | None,
    source: str | None = "web",
    lang: str | None = "en",
) -> tuple:
    return doc_id, text, lang, source, text and len(text) or None


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, and duplicate texts, rows and ids."""
    shared_text = generate_text(1, 150)
    return [
        row(1, shared_text),
        row(2, shared_text, "books"),
        row(2, shared_text, "books"),
        row(3, None),
        row(4, "", None, None),
        row(5, " \t\r\n\x0b\x0c "),
        row(6, generate_text(2, 30_000), "books"),
        row(7, generate_text(3, 80), None),
        row(7, generate_text(4, 90)),
        row(None, generate_text(5, 70), lang=None),
        row(None, shared_text),
        (None, None, None, None, None),
        row(-8, "one"),
        row(9, "Ünïcödé ж 日本語 😀\x00\x1c  it's  <|endoftext|>\n\n  x　  y\x85"),
        row(10, "x" * 20_000),
        row(2**62, f"{generate_text(6, 40)} {shared_text} {generate_text(7, 40)}"),
    ]


def table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMA).coalesce(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def to_multiset(rows: DataFrame | list) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
