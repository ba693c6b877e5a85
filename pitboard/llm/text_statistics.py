"""Document-level text statistics, transformed to be roughly normally distributed within a given type of text.

Sizes are log-transformed, and proportions are converted to log odds with additive smoothing of 0.5.
This keeps all values finite, even for empty text.
"""

import string

import numpy as np
import pyarrow as pa

from pitboard.llm.arrays import (
    Words,
    changes,
    flatten_to_bytes,
    gram_hashes,
    hash_columns,
)

STATISTICS = (
    "words",
    "word_length",
    "short_words",
    "long_words",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "line_breaks",
    "repeated_words",
    "commonest_word",
    "repeated_phrases",
    "repeated_lines",
)

_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 24
_PHRASE_WORDS = 5
_PUNCTUATION_CHARS = ".,;:?'\"()-"
# Character classes to count, keyed by statistic name.
_CHAR_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "punctuation": _PUNCTUATION_CHARS,
    "symbols": "".join(set(string.punctuation) - set(_PUNCTUATION_CHARS)),
    "line_breaks": "\n",
}
_CHAR_CLASS_BY_BYTE = sum(
    class_id * np.isin(np.arange(256), list(chars.encode()))
    for class_id, chars in enumerate(_CHAR_CLASSES.values(), 1)
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and one column per entry in ``STATISTICS``."""
    (data, offsets), words = flatten_to_bytes(texts), Words.of(texts)
    n_bytes = np.diff(offsets)
    n_words = np.diff(words.offsets)
    word_lengths = words.ends - words.starts
    word_rows = np.repeat(np.arange(len(texts)), n_words)
    word_hashes = words.hashes()

    def count_per_text(
        rows: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(rows, weights, len(texts))

    byte_classes = _CHAR_CLASS_BY_BYTE.astype(np.uint8).take(data)
    match_idx = np.flatnonzero(byte_classes != 0)
    match_rows = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(match_idx, offsets))
    )
    match_classes = byte_classes[match_idx]
    columns = {
        name: _log_odds(count_per_text(match_rows[match_classes == class_id]), n_bytes)
        for class_id, name in enumerate(_CHAR_CLASSES, 1)
    }

    distinct_word_rows, word_counts = _count_hashes_per_row(
        word_rows, word_hashes, len(texts)
    )
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, distinct_word_rows, word_counts)

    phrase_hashes = gram_hashes(word_hashes, _PHRASE_WORDS)
    within_text = np.flatnonzero(
        word_rows[: len(phrase_hashes)] == word_rows[_PHRASE_WORDS - 1 :]
    )
    line_rows, line_hashes = _hash_lines(
        words, word_rows, word_hashes, match_idx[data[match_idx] == ord("\n")]
    )
    for name, rows, hashes in (
        ("phrases", word_rows[within_text], phrase_hashes[within_text]),
        ("lines", line_rows, line_hashes),
    ):
        total = count_per_text(rows)
        columns[f"repeated_{name}"] = _log_odds(
            total - count_per_text(_count_hashes_per_row(rows, hashes, len(texts))[0]),
            total,
        )

    columns |= {
        "words": np.log1p(n_words),
        "word_length": np.log(
            (count_per_text(word_rows, word_lengths) + 1) / (n_words + 1)
        ),
        "short_words": _log_odds(
            count_per_text(word_rows[word_lengths <= _SHORT_WORD_BYTES]), n_words
        ),
        "long_words": _log_odds(
            count_per_text(word_rows[word_lengths > _LONG_WORD_BYTES]), n_words
        ),
        "repeated_words": _log_odds(
            n_words - count_per_text(distinct_word_rows), n_words
        ),
        "commonest_word": _log_odds(top_word_counts, n_words),
    }
    return np.column_stack([columns[name] for name in STATISTICS])


def _log_odds(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    return np.log((count + 0.5) / (total - count + 0.5))


def _count_hashes_per_row(
    rows: np.ndarray, hashes: np.ndarray, row_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and occurrence count of each distinct (row, hash) pair."""
    row_bits = np.uint64(row_count.bit_length())
    keys, counts = np.unique(
        rows.view(np.uint64) << 64 - row_bits | hashes >> row_bits, return_counts=True
    )
    return (keys >> 64 - row_bits).view(np.int64), counts


def _hash_lines(
    words: Words,
    word_rows: np.ndarray,
    word_hashes: np.ndarray,
    newline_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index of each non-blank line and an order-sensitive hash of its words."""
    is_line_start = np.append(changes(word_rows), False)
    is_line_start[np.searchsorted(words.starts, newline_offsets)] = True
    line_starts = np.flatnonzero(is_line_start[:-1])
    pos_in_line = np.arange(len(word_rows)) - np.repeat(
        line_starts, np.diff(line_starts, append=len(word_rows))
    )
    return word_rows[line_starts], np.add.reduceat(
        hash_columns(word_hashes + pos_in_line.view(np.uint64)), line_starts
    )
