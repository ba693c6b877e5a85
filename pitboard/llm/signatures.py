"""Executor-side routines for ranked search: tokenisation, bit-sliced Bloom signatures, score bounds and scoring.

A document's signature is a Bloom filter of its terms. A term is inserted once for each frequency *level*
it reaches (at least 1, 2, 3, 5, 9, ...), so the filter gives an upper bound on term frequency as well as
approximate membership. Signatures of equal length form a block, stored by bit position: a *slice* holds
that bit for every document, so a lookup reads only the few slices that its term hashes to.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitboard.llm.arrays import (
    Words,
    binary_array,
    changes,
    flatten_to_bytes,
    lengths_to_offsets,
    hash_columns,
    spans,
)

BLOCK_DOCUMENTS = 2048

# Maximum term frequency for each level except the last, which is unbounded.
_LEVEL_UPPER_BOUNDS = np.array([0, 1, 2, 4, 8, 16, 32, 64])
_NUM_PROBES = 5
_MIN_SLICES = 1 << 10
_CELLS_AT_ONCE = 1 << 18
# Byte lookup table that lowercases ASCII letters and maps non-alphanumeric ASCII to a space.
_NORMALISATION_TABLE = np.frombuffer(
    bytes(b if b > 127 or bytes([b]).isalnum() else 32 for b in range(256)).lower(),
    np.uint8,
)


class TermCounts(NamedTuple):
    """A batch's vocabulary (``terms``), each text's ``length``, and sparse (``row``, ``term``, ``count``) entries."""

    terms: pa.Array
    length: np.ndarray
    row: np.ndarray
    term: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TermCounts":
        data, offsets = flatten_to_bytes(texts)
        words = Words.of(binary_array(_NORMALISATION_TABLE.take(data), offsets))
        encoded = binary_array(
            words.data[words.data != 32], lengths_to_offsets(words.ends - words.starts)
        ).dictionary_encode()
        doc_lengths = np.diff(words.offsets)
        row_term_keys = (
            np.repeat(np.arange(len(doc_lengths)) << 32, doc_lengths)
            | encoded.indices.to_numpy()
        )
        row_term_keys, term_freqs = np.unique(row_term_keys, return_counts=True)
        return cls(
            encoded.dictionary,
            doc_lengths,
            row_term_keys >> 32,
            row_term_keys & 0xFFFFFFFF,
            term_freqs,
        )


class BM25Scorer(NamedTuple):
    """Fixed-point BM25 scorer. ``documents`` and ``terms`` are the corpus's total document and token counts."""

    documents: int
    terms: int
    k1_tenths: int
    b_percent: int

    def damping(self, doc_lengths: np.ndarray) -> np.ndarray:
        """Return each document's length normalisation, ``k1 * (1 - b + b * length / avgdl)``, scaled by 1000."""
        relative_lengths = (
            doc_lengths.astype(object)
            * (self.b_percent * self.documents)
            // max(self.terms, 1)
        )
        return self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )

    @staticmethod
    def gain(term_freqs: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return the term frequency saturation factor in millionths. It is non-decreasing in term frequency."""
        return 10**9 * term_freqs // np.maximum(1000 * term_freqs + length_norms, 1)


class QueryBatch(NamedTuple):
    """A batch of queries, with each query's distinct terms stored in flat arrays delimited by ``offsets``.

    Each entry has a ``weight`` and a ``term`` index into the ``terms`` vocabulary.
    """

    terms: pa.Array
    term: np.ndarray
    weight: np.ndarray
    offsets: np.ndarray
    scoring: BM25Scorer

    def bounds(self, slices: np.ndarray, doc_lengths: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score of each query against each document in a block."""
        num_docs = len(doc_lengths)
        max_freqs = np.vstack(
            [np.minimum(_LEVEL_UPPER_BOUNDS[:, None], doc_lengths), doc_lengths]
        )
        gains = self.scoring.gain(
            max_freqs, self.scoring.damping(doc_lengths)
        ).T.ravel()
        hashes = _hash_terms(self.terms)[self.term]
        query_indices = np.repeat(
            np.arange(len(self.offsets) - 1), np.diff(self.offsets)
        )
        upper_bounds = np.zeros((len(self.offsets) - 1, num_docs), np.int64)
        chunk_size = _CELLS_AT_ONCE // num_docs
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(query_indices), chunk_size)
        ):
            term_bounds = gains.take(
                _count_matching_levels(slices, hashes[chunk], num_docs)
                + np.arange(num_docs) * len(max_freqs)
            )
            term_bounds *= self.weight[chunk, None]
            query_starts = np.flatnonzero(changes(query_indices[chunk]))
            upper_bounds[query_indices[chunk][query_starts]] += np.add.reduceat(
                term_bounds, query_starts
            )
        return upper_bounds

    def scores(
        self, texts: pa.Array, row_indices: np.ndarray, query_indices: np.ndarray
    ) -> np.ndarray:
        """Return the exact score of each (text, query) pair given by ``row_indices`` and ``query_indices``."""
        counts = TermCounts.of(texts)
        term_indices = (
            pc.index_in(counts.terms, self.terms).fill_null(-1).to_numpy()[counts.term]
        )
        row_term_keys = np.append(
            (counts.row << 32 | term_indices)[term_indices >= 0], len(texts) << 32
        )
        order = row_term_keys.argsort()
        row_term_keys, term_freqs = (
            row_term_keys[order],
            np.append(counts.count[term_indices >= 0], 0)[order],
        )
        length_norms = self.scoring.damping(counts.length)
        query_sizes = np.diff(self.offsets)[query_indices]

        def score_pairs(pairs: np.ndarray) -> np.ndarray:
            entries = spans(self.offsets[query_indices[pairs]], query_sizes[pairs])
            rows = np.repeat(row_indices[pairs], query_sizes[pairs])
            positions = np.searchsorted(
                row_term_keys, lookup_keys := rows << 32 | self.term[entries]
            )
            gains = self.scoring.gain(
                term_freqs[positions] * (row_term_keys[positions] == lookup_keys),
                length_norms[rows],
            )
            return np.add.reduceat(
                self.weight[entries] * gains,
                lengths_to_offsets(query_sizes[pairs])[:-1],
            )

        split_points = (
            np.flatnonzero(np.diff(np.cumsum(query_sizes) // _CELLS_AT_ONCE)) + 1
        )
        return np.concatenate(
            [
                score_pairs(pairs)
                for pairs in np.split(np.arange(len(row_indices)), split_points)
            ]
        )


def build_signature_blocks(
    counts: TermCounts, bits_per_key: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and bit slices of each block, skipping rows with no terms.

    Each signature is sized according to the number of keys in its document.
    """
    num_levels = np.searchsorted(_LEVEL_UPPER_BOUNDS, counts.count)
    key_rows = np.repeat(counts.row, num_levels)
    key_levels = spans(np.zeros_like(num_levels), num_levels)
    keys = _hash_term_levels(
        np.repeat(_hash_terms(counts.terms)[counts.term], num_levels), key_levels
    )
    key_counts = np.bincount(key_rows, minlength=len(counts.length))
    signature_sizes = 1 << np.ceil(
        np.log2(np.maximum(key_counts * bits_per_key, _MIN_SLICES))
    ).astype(np.int64)
    for num_slices in np.unique(signature_sizes[key_counts > 0]).tolist():
        same_size_rows = np.flatnonzero(
            (signature_sizes == num_slices) & (key_counts > 0)
        )
        for rows in np.split(
            same_size_rows, range(BLOCK_DOCUMENTS, len(same_size_rows), BLOCK_DOCUMENTS)
        ):
            bits = np.zeros((num_slices, len(rows)), bool)
            columns = np.repeat(np.arange(len(rows)), key_counts[rows])
            for probe in _iter_probe_positions(
                keys[spans(lengths_to_offsets(key_counts)[rows], key_counts[rows])],
                num_slices,
            ):
                bits.ravel()[probe * len(rows) + columns] = True
            yield rows, np.packbits(bits, axis=1)


def _count_matching_levels(
    slices: np.ndarray, hashes: np.ndarray, num_docs: int
) -> np.ndarray:
    """Count the consecutive frequency levels that pass the Bloom filter for each term and document."""
    level_counts = np.zeros((len(hashes), num_docs), np.uint8)
    active_terms = np.arange(len(hashes))
    match_bits = np.full((len(hashes), slices.shape[1]), 255, np.uint8)
    for level in range(len(_LEVEL_UPPER_BOUNDS)):
        for probe in _iter_probe_positions(
            _hash_term_levels(hashes[active_terms], np.full(len(active_terms), level)),
            len(slices),
        ):
            match_bits &= slices[probe]
        has_match = match_bits.any(axis=1)
        active_terms = active_terms[has_match]
        match_bits = match_bits[has_match]
        level_counts[active_terms] += np.unpackbits(match_bits, axis=1, count=num_docs)
    return level_counts


def _hash_terms(terms: pa.Array) -> np.ndarray:
    data, offsets = flatten_to_bytes(terms)
    return Words(data, offsets[:-1], offsets[1:], np.arange(len(offsets))).hashes()


def _hash_term_levels(hashes: np.ndarray, levels: np.ndarray) -> np.ndarray:
    return hash_columns(hashes + levels.view(np.uint64))


def _iter_probe_positions(keys: np.ndarray, num_slices: int) -> Iterator[np.ndarray]:
    """Yield the keys' slice indices for each probe, using double hashing. ``num_slices`` must be a power of two."""
    base_hashes = keys.view(np.int64)
    strides = (keys >> np.uint64(32) | np.uint64(1)).view(np.int64)
    return (
        base_hashes + probe * strides & num_slices - 1 for probe in range(_NUM_PROBES)
    )
