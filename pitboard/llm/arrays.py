"""Vectorised building blocks for the work on a batch of texts inside a task."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# The odd 64-bit number nearest to 2^64 over the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive pieces starts, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indices of the given ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first does."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings without nulls, end to end, and the offsets of the strings in them."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Values cut into consecutive lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def is_space(data: np.ndarray) -> np.ndarray:
    """Whether each byte is ASCII white space."""
    return (data == 32) | (data - np.uint8(9) < 5)


def pack_uint64_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, count: int
) -> list[np.ndarray]:
    """The first ``count`` times eight bytes of some byte ranges as 64-bit numbers, filled up with zeros."""
    padded = np.concatenate([data, np.zeros(8 * count, np.uint8)])
    eights = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    return [
        eights[starts + skip] & _LOW_BYTE_MASKS.take(lengths - skip, mode="clip")
        for skip in range(0, 8 * count, 8)
    ]


def hash_columns(*columns: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of some integer columns."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes ^= column.astype(np.uint64, copy=False)
        for shift in (32, 29):
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(shift)
    return hashes


class Words(NamedTuple):
    """The words of some texts: their places in ``data``, and the ``offsets`` of the texts among the words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split at ASCII white space."""
        data, offsets = flatten_to_bytes(texts)
        solid = np.concatenate([[False], ~is_space(data), [False]])
        opens = solid[1:] & ~solid[:-1]
        closes = solid[:-1] & ~solid[1:]
        opens[offsets], closes[offsets] = solid[offsets + 1], solid[offsets]
        starts = np.flatnonzero(opens)
        return cls(
            data, starts, np.flatnonzero(closes), np.searchsorted(starts, offsets)
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every task."""
        lengths = self.ends - self.starts
        hashes = hash_columns(
            *pack_uint64_words(self.data, self.starts, lengths, 2), lengths
        )
        long = np.flatnonzero(lengths > 16)
        hashes[long] = [
            xxh3_64_intdigest(word)
            for word in pieces(self.data, self.starts[long], self.ends[long])
        ]
        return hashes

    def codes(self) -> np.ndarray:
        """A number for each word, equal exactly for equal words of this batch."""
        if not len(self.starts):
            return np.zeros(0, np.int32)
        with_gaps = binary_array(
            self.data, np.column_stack([self.starts, self.ends]).ravel()
        )
        return (
            with_gaps.take(np.arange(0, len(with_gaps), 2))
            .dictionary_encode()
            .indices.to_numpy()
        )


def pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """Byte ranges as Python objects."""
    whole = data.tobytes()
    return [whole[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def gram_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every ``length`` consecutive values. Each step doubles what a hash covers."""
    hashes = values.astype(np.uint64) * _HASH_MULTIPLIER
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        mixed = hashes[:-step] >> np.uint64(29)
        mixed ^= hashes[:-step]
        mixed *= _HASH_MULTIPLIER + np.uint64(2 * covered)
        mixed += hashes[step:]
        hashes, covered = mixed, covered + step
    return hashes


def sliding_window_min(values: np.ndarray, length: int) -> np.ndarray:
    """The least of every ``length`` consecutive values."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def range_minima(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least value in each of some ranges, both ends included."""
    minima = values[first]
    levels = (np.frexp(last - first + 1)[1] - 1).astype(np.int8)
    for level in range(1, levels.max(initial=0) + 1):
        half = 1 << level - 1
        asked = np.flatnonzero(levels == level)
        values = np.minimum(values[:-half], values[half:])
        minima[asked] = np.minimum(
            values[first[asked]], values[last[asked] - (2 * half - 1)]
        )
    return minima


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """The stable order of 64-bit keys that are not negative. Sorting values is several times faster than indices."""
    bits = len(keys).bit_length()
    if keys.max(initial=0) >> 63 - bits:
        return np.argsort(keys, kind="stable")
    packed = keys << bits
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= (1 << bits) - 1
    return packed
