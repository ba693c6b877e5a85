"""Split bytes into content-defined phrases, so that only suffixes starting at a phrase boundary need sorting.

Each position maps to an *anchor* (minimizer): the position of the smallest hash among the next few. Anchors depend
only on nearby bytes, so equal windows have anchors at the same offsets. The text between two anchors is a phrase,
which the suffix sorter treats as one symbol. A window's *core* is the run of whole phrases from its first anchor,
and covers most of it. Adjacent suffix array entries whose common prefix spans a core form an equivalence class.
Two windows are equal if and only if they share a class and match in the few bytes on either side of the core.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pitboard.llm.arrays import (
    binary_array,
    changes,
    gram_hashes,
    sliding_window_min,
    spans,
    stable_argsort,
)

_BLOCK_BYTES = 1 << 15
_BLOCK_ROWS = 1 << 10
_POSITION_MASK = np.uint64((1 << 32) - 1)


class Phrasing(NamedTuple):
    """Minimizer settings for ``length``-byte windows: an anchor is the smallest of ``reach`` hashes of ``gram`` bytes."""

    length: int
    reach: int
    gram: int

    @classmethod
    def for_windows(cls, length: int) -> "Phrasing":
        reach = min(max(length // 8, 1), 64)
        return cls(length, reach, min(reach, 8))

    @property
    def core(self) -> int:
        """Minimum core length in bytes, chosen so that its last anchor depends only on bytes inside the window."""
        return max(self.length - 3 * self.reach - self.gram + 3, 0)

    def anchors(self, data: np.ndarray) -> np.ndarray:
        """Return one row per anchor: its position and the first position that maps to it."""
        anchor_blocks = []
        overlap = self.reach + self.gram - 2
        for start in range(0, len(data) - overlap, _BLOCK_BYTES):
            hashes = (
                gram_hashes(data[start : start + _BLOCK_BYTES + overlap], self.gram)
                & ~_POSITION_MASK
            )
            hashes |= np.arange(start, start + len(hashes), dtype=np.uint64)
            minimizers = sliding_window_min(hashes, self.reach)
            run_starts = np.flatnonzero(changes(minimizers))
            anchor_blocks.append(
                np.column_stack(
                    [
                        (minimizers[run_starts] & _POSITION_MASK).view(np.int64),
                        start + run_starts,
                    ]
                )
            )
        anchors = np.concatenate(anchor_blocks)
        return anchors[changes(anchors[:, 0])]

    def classes(
        self, places: np.ndarray, suffix_array: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Return each anchor's equivalence class, given the suffix array and its LCP array (measured in phrases)."""
        core_phrases = np.searchsorted(places, places + self.core) - np.arange(
            len(places)
        )
        classes = np.empty(len(places), np.int64)
        classes[suffix_array] = np.cumsum(lcp < core_phrases[suffix_array])
        return classes

    def repeated(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        anchors: np.ndarray,
        classes: np.ndarray,
    ) -> np.ndarray:
        """Filter ``starts``, which must be ascending, to those whose window duplicates that of another start."""
        anchor_ids = np.repeat(
            np.arange(len(anchors)), np.diff(anchors[:, 1], append=len(data))
        )[starts]
        shares_class = (
            np.bincount(
                classes[anchor_ids[changes(anchor_ids)]], minlength=classes.max() + 1
            )[classes]
            > 1
        )
        starts = starts[shares_class[anchor_ids]]
        anchor_ids = anchor_ids[shares_class[anchor_ids]]
        unique_anchor_ids = anchor_ids[changes(anchor_ids)]
        inverse_indices = np.cumsum(changes(anchor_ids)) - 1
        positions = anchors[unique_anchor_ids, 0]
        context_length = self.length - self.core

        # A window that starts n bytes before its anchor has n fewer bytes after its core.
        padded = np.pad(data, self.length)
        left_lengths = positions[inverse_indices] - starts
        classes = classes[unique_anchor_ids]
        left_contexts = sliding_window_view(padded, self.reach)[
            positions + self.length - self.reach, ::-1
        ]
        left_groups = _group_by_prefix(
            classes, left_contexts, inverse_indices, left_lengths
        )
        right_contexts = sliding_window_view(padded, context_length)[
            positions + self.length + self.core
        ]
        keys = (
            left_groups * len(unique_anchor_ids)
            + _group_by_prefix(
                classes, right_contexts, inverse_indices, context_length - left_lengths
            )
        ) * self.reach + left_lengths
        order = stable_argsort(keys)
        is_group_start = changes(keys[order])
        is_duplicate = np.empty(len(keys), bool)
        is_duplicate[order] = ~(is_group_start & np.roll(is_group_start, -1))
        return starts[is_duplicate]


def assign_phrase_ids(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Dictionary-encode the phrases starting at ``places``, giving each distinct phrase a zero-based id."""
    return (
        binary_array(data, np.append(places, len(data)))
        .dictionary_encode()
        .indices.to_numpy()
    )


def window_starts(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return the start offsets of all windows that lie entirely within a single text."""
    return spans(offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0))


def _group_by_prefix(
    classes: np.ndarray,
    contexts: np.ndarray,
    query_rows: np.ndarray,
    prefix_lengths: np.ndarray,
) -> np.ndarray:
    """Return a group id per queried row, shared by rows with the same class and the same prefix of the given length."""
    rows = np.ascontiguousarray(
        np.hstack([classes.view(np.uint8).reshape(-1, 8), contexts])
    )
    order = rows.view(f"S{rows.shape[1]}").ravel().argsort()
    lcp = np.zeros(len(rows), np.int64)
    ranks = np.empty(len(rows), np.int64)
    ranks[order] = np.arange(len(rows))
    for start in range(0, len(rows), _BLOCK_ROWS):
        block = rows[order[start : start + _BLOCK_ROWS + 1]]
        mismatches = block[1:] != block[:-1]
        lcp[start + 1 : start + len(block)] = (
            np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), rows.shape[1])
            - 8
        )

    # Process one prefix length at a time: periodic text has an anchor every few bytes, so a full table would be huge.
    group_ids = np.empty(len(query_rows), np.int64)
    length_order = stable_argsort(prefix_lengths)
    for batch in np.split(
        length_order, np.flatnonzero(changes(prefix_lengths[length_order]))
    )[1:]:
        group_ids[batch] = np.cumsum(lcp < prefix_lengths[batch[0]])[
            ranks[query_rows[batch]]
        ]
    return group_ids
