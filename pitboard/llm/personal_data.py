"""Detect PII with regex patterns, plus a CRF tagger over word shapes for cases the patterns miss."""

import re
import string
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboard.llm.arrays import Words, changes, flatten_to_bytes, lengths_to_offsets
from pitboard.llm.corpus import read_documents, text_or_empty
from pitboard.llm.crf import ChainModel
from pitboard.llm.runtime import ColumnBatch, map_text_batches
from pitboard.llm.word_shapes import (
    extract_cue_words,
    featurize_words,
    get_frequent_words,
)

BASE_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind rejects starts inside a run of digits, which keeps the search linear on very long numbers.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_STRIP_CHARS = string.punctuation.replace("+", "").replace("(", "")
# BIO-style word labels: a begin or inside prefix followed by the span's kind, or empty outside any span.
_OPENS, _CONTINUES, _NO_KIND = "[", " ", ""
_SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"


class Span(NamedTuple):
    """A text span in code-point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


def train_tagger(
    labelled_df: DataFrame, max_examples: int = 5_000, max_characters: int = 2_000
) -> ChainModel:
    """Train the tagger on short ``text`` values labelled with ``spans`` of ``kind``, ``start`` and ``end``.

    Uses at most ``max_examples`` distinct rows, sampled by hash from those with 1 to ``max_characters``
    characters. Null spans are ignored. Features include word shapes and nearby words that are frequent in the sample.
    """
    eligible_df = (
        labelled_df.filter(F.length("text").between(1, max_characters))
        .select("text", "spans")
        .distinct()
    )
    examples = (
        eligible_df.orderBy(F.xxhash64("text", "spans")).limit(max_examples).collect()
    )
    texts = pa.array([example.text for example in examples], pa.string())
    words = Words.of(texts)
    if not len(words.starts):
        raise ValueError("there are no labelled words to learn from")
    (starts, ends), labels = (
        _get_code_point_offsets(texts, words, np.arange(len(words.starts))),
        [],
    )
    for example, start_idx, end_idx in zip(examples, words.offsets, words.offsets[1:]):
        spans, prev_span = [
            span for span in example.spans or () if span and None not in span
        ], None
        for start, end in zip(starts[start_idx:end_idx], ends[start_idx:end_idx]):
            span = next(
                (span for span in spans if span.start < end and start < span.end), None
            )
            labels.append(
                (_CONTINUES if span == prev_span else _OPENS) + span.kind
                if span
                else _NO_KIND
            )
            prev_span = span
    return ChainModel.fit(featurize_words(words, get_frequent_words(words)), labels)


def detect_pii(docs: DataFrame, tagger: ChainModel, redact: bool = False) -> DataFrame:
    """Return each row's ``doc_id``, regex spans (``base``), all ``spans`` and, optionally, the ``redacted`` text.

    The patterns match e-mail addresses, IPv4 addresses, card numbers that pass the Luhn check, and international
    phone numbers. The tagger adds spans that do not overlap those matches. Spans are sorted by kind, base kinds
    first, and then by start. Null or empty text has no spans. Rows are processed independently, so duplicates and
    null ids do not affect the result.
    """
    schema = (
        f"doc_id long, base {_SPANS_TYPE}, spans {_SPANS_TYPE}"
        + ", redacted string" * redact
    )
    texts_df = docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    return map_text_batches(
        texts_df,
        partial(_search, tagger=tagger, redact=redact),
        schema,
        slice_bytes=1 << 20,
    )


def summarise_pii(docs: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Train a tagger and return each document's counts by base kind, a digest of its base spans, and all spans."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("base", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", *(span[f] for f in Span._fields))
            ),
            ",",
        )

    digest = F.sha2(format_spans("base"), 256).alias("base_sha256")
    pii_df = detect_pii(docs, train_tagger(labelled_df))
    return pii_df.select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        digest,
        format_spans("spans").alias("spans"),
    )


def personal_data_report(
    spark: SparkSession, data_dir: str, labelled_df: DataFrame
) -> DataFrame:
    """Report the PII in every document in ``data_dir``, using the patterns and a tagger trained on ``labelled_df``."""
    return summarise_pii(read_documents(spark, data_dir), labelled_df)


def _search(batch: pa.RecordBatch, tagger: ChainModel, redact: bool) -> ColumnBatch:
    texts = batch["text"].to_pylist()
    tagged_by_row = _tag_texts(batch["text"], tagger)
    candidate_mask = pc.match_substring_regex(batch["text"], "[0-9@]").to_pylist()
    base_spans = [
        list(_match_patterns(text)) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_mask)
    ]
    spans = list(base_spans)
    for row, tagged_spans in tagged_by_row.items():
        spans[row] = _merge_spans(texts[row], base_spans[row], tagged_spans)
    redacted = list(map(_redact_spans, texts, spans)) if redact else None
    return {
        "doc_id": batch["doc_id"],
        "base": base_spans,
        "spans": spans,
        "redacted": redacted,
    }


def _match_patterns(text: str) -> Iterator[Span]:
    prev_end = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = domain.start()
        while start > prev_end and text[start - 1] in _EMAIL_LOCAL_PART_CHARS:
            start -= 1
        if start < domain.start():
            yield Span("email", start, prev_end := domain.end())
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_valid_ip),
        ("card", _CARD_PATTERN, _is_valid_card),
        ("phone", _PHONE_PATTERN, _is_valid_phone),
    ):
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _is_valid_ip(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_valid_card(found: str) -> bool:
    digits = [int(digit) for digit in reversed(found) if digit.isdigit()]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


def _is_valid_phone(found: str) -> bool:
    return 9 <= sum(map(str.isdigit, found)) <= 15


def _tag_texts(texts: pa.Array, tagger: ChainModel) -> dict[int, list[Span]]:
    words = Words.of(texts)
    tokens = featurize_words(words, extract_cue_words(tagger.features))
    labels = tagger.decode(tokens)
    kinds = [label[1:] for label in tagger.labels]
    kind_ids = np.unique(kinds, return_inverse=True)[1]
    is_span_start = np.char.startswith(tagger.labels, _OPENS)[labels] | changes(
        kind_ids[labels]
    )
    bounds = np.union1d(np.flatnonzero(is_span_start), tokens.offsets)
    is_entity = (np.array(tagger.labels) != _NO_KIND)[labels[bounds[:-1]]]
    first_words = bounds[:-1][is_entity]
    last_words = bounds[1:][is_entity] - 1
    spans_by_row = defaultdict(list)
    if len(first_words):
        starts = _get_code_point_offsets(texts, words, first_words)[0].tolist()
        ends = _get_code_point_offsets(texts, words, last_words)[1].tolist()
        for row, label, *offsets in zip(
            np.searchsorted(words.offsets, first_words, "right") - 1,
            labels[first_words],
            starts,
            ends,
        ):
            spans_by_row[row].append(Span(kinds[label], *offsets))
    return spans_by_row


def _get_code_point_offsets(
    texts: pa.Array, words: Words, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end code-point offsets of the selected words, relative to their own texts."""
    byte_to_char = lengths_to_offsets(words.data & 0xC0 != 0x80)
    text_starts = byte_to_char[
        flatten_to_bytes(texts)[1][
            np.searchsorted(words.offsets, word_indices, "right") - 1
        ]
    ]
    return (
        byte_to_char[words.starts[word_indices]] - text_starts,
        byte_to_char[words.ends[word_indices]] - text_starts,
    )


def _merge_spans(
    text: str, base_spans: list[Span], tagged_spans: list[Span]
) -> list[Span]:
    covered = np.zeros(len(text), bool)
    spans = list(base_spans)
    for span in base_spans:
        covered[span.start : span.end] = True
    for kind, start, end in tagged_spans:
        start = end - len(text[start:end].lstrip(_STRIP_CHARS))
        end = start + len(text[start:end].rstrip(_STRIP_CHARS))
        if start < end and not covered[start:end].any():
            spans.append(Span(kind, start, end))
    return sorted(
        spans, key=lambda span: ((*BASE_KINDS, span.kind).index(span.kind), span)
    )


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
