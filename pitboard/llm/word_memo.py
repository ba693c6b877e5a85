"""Tokenise batches of text word by word, using a per-worker cache of each word's token ids."""

from collections.abc import Callable
from itertools import chain
from string import ascii_letters

import numpy as np
import pyarrow as pa

from pitboard.llm.arrays import (
    binary_array,
    flatten_to_bytes,
    is_space,
    lengths_to_offsets,
    pack_uint64_words,
    pieces,
    hash_columns,
    spans,
)

# The pre-tokenisation regex used by common byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Encoder = Callable[[list[str]], list[list[int]]]

_SLOT_BITS = 21
_MAX_WORD_BYTES = 23
_MAX_WORD_IDS = 11
_WORDS_PER_TEXT = 32
# Bytes that cannot start a UTF-8 whitespace character.
_IS_WORD_START = (np.arange(256) > 32) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))


def find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over all byte offsets, including the end, marking the last whitespace byte before each word."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_space(data[:-1]) & _IS_WORD_START.take(data[1:])
    return is_boundary


def encode_whole(texts: pa.Array, encode: Encoder) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts without caching, returning the concatenated token ids and each text's offset into them."""
    data, offsets = flatten_to_bytes(texts)
    return _encode_texts(pieces(data, offsets[:-1], offsets[1:]), encode)


def _encode_texts(texts: list[bytes], encode: Encoder) -> tuple[np.ndarray, np.ndarray]:
    token_ids = encode([text.decode(errors="replace") for text in texts])
    return np.fromiter(chain.from_iterable(token_ids), np.int32), lengths_to_offsets(
        np.fromiter(map(len, token_ids), np.int64)
    )


class WordTokenCache:
    """A fixed-size, direct-mapped cache for an encoder that splits on ``SPLIT_PATTERN``.

    The pattern always starts a new match at the last whitespace character before a word, and at a comma or
    full stop after a letter, so splitting there does not change the token ids. Each slot stores the word's exact
    bytes, so hash collisions cannot cause false hits. ``token_bytes`` maps each token id to its length in bytes.
    """

    def __init__(self, encode: Encoder, token_bytes: np.ndarray) -> None:
        self._encode = encode
        self._token_bytes = token_bytes
        id_dtype = np.min_scalar_type(len(token_bytes))
        slot_dtype = np.dtype(
            [("word", "u8", 3), ("count", id_dtype), ("ids", id_dtype, _MAX_WORD_IDS)]
        )
        self._slots = np.zeros(1 << _SLOT_BITS, slot_dtype)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts using the cache, returning the same result as ``encode_whole``."""
        data, offsets = flatten_to_bytes(texts)
        split_offsets = _find_split_offsets(data, offsets)
        starts = split_offsets[:-1]
        lengths = np.diff(split_offsets)
        key_parts = pack_uint64_words(
            data, starts, np.minimum(lengths, _MAX_WORD_BYTES), 3
        )
        key_parts[2] |= np.minimum(lengths, _MAX_WORD_BYTES + 1).astype(
            np.uint64
        ) << np.uint64(56)
        slot_idx = (hash_columns(*key_parts) >> np.uint64(64 - _SLOT_BITS)).astype(
            np.int64
        )
        cached = self._slots.take(slot_idx)
        misses = np.flatnonzero(
            np.logical_or.reduce(
                [cached["word"][:, i] != key_parts[i] for i in range(3)]
            )
        )

        uncached_words = (
            binary_array(data, split_offsets).take(misses).dictionary_encode()
        )
        dict_idx, (
            new_ids,
            new_offsets,
        ) = uncached_words.indices.to_numpy(), self._encode_words(
            uncached_words.dictionary
        )
        id_buffer = np.concatenate(
            [cached["ids"].ravel(), new_ids.astype(cached["ids"].dtype)]
        )
        id_starts = np.arange(len(cached)) * _MAX_WORD_IDS
        counts = cached["count"].astype(np.int64)
        id_starts[misses], counts[misses] = (
            cached["ids"].size + new_offsets[dict_idx],
            np.diff(new_offsets)[dict_idx],
        )

        cacheable = misses[
            (lengths[misses] <= _MAX_WORD_BYTES) & (counts[misses] <= _MAX_WORD_IDS)
        ]
        new_entries = np.zeros(len(cacheable), self._slots.dtype)
        new_entries["word"], new_entries["count"] = (
            np.column_stack([part[cacheable] for part in key_parts]),
            counts[cacheable],
        )
        new_entries["ids"] = id_buffer.take(
            id_starts[cacheable, None] + np.arange(_MAX_WORD_IDS), mode="clip"
        )
        self._slots.put(slot_idx[cacheable], new_entries)
        return (
            id_buffer.take(spans(id_starts, counts)).astype(np.int32),
            lengths_to_offsets(counts)[np.searchsorted(split_offsets, offsets)],
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words, concatenating those that start at a word boundary to reduce the encoder's per-text overhead."""
        data, offsets = flatten_to_bytes(words)
        joins_previous = find_word_boundaries(data)[offsets[:-1]] & (
            np.diff(offsets) > 1
        )
        joins_previous[::_WORDS_PER_TEXT] = False
        token_ids, _ = encode_whole(
            binary_array(data, offsets[np.append(~joins_previous, True)]), self._encode
        )
        token_byte_offsets = lengths_to_offsets(self._token_bytes[token_ids])
        # Invalid UTF-8 is encoded as replacement characters, so word boundaries cannot be recovered from token lengths.
        if token_byte_offsets[-1] != len(data):
            return encode_whole(words, self._encode)
        return token_ids, np.searchsorted(token_byte_offsets, offsets)


def _find_split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_split = find_word_boundaries(data)
    # Trailing whitespace is not a word boundary, even if the next text starts with a word.
    is_split[offsets[offsets > 0] - 1] = False
    punctuation_offsets = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    is_split[punctuation_offsets[_IS_LETTER.take(data[punctuation_offsets - 1])]] = True
    is_split[offsets] = True
    return np.flatnonzero(is_split)
