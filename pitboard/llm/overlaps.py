"""Compute pairwise intersection sizes between two blocks of sets in one vectorised scan of their posting lists."""

import numpy as np
import pyarrow as pa

from pitboard.llm.arrays import changes, lengths_to_offsets, spans

# A posting list covering more than this fraction of a tile's pairs is cheaper to count by matrix product than pair by pair.
_DENSITY_THRESHOLD = 1 / 1024
_CELLS_AT_ONCE = 1 << 21


def find_tile_edges(tile: pa.Table, percent: int) -> pa.Table:
    """Return every ``node`` and ``neighbour`` pair whose ``jaccard`` similarity is at least ``percent`` / 100.

    The tile has ``node``, ``shingles`` and ``block`` columns. Two blocks are compared with each other, a single one with itself.
    """
    blocks = tile["block"].to_numpy()
    left = tile.filter(blocks == blocks.min())
    right = tile.filter(blocks == blocks.max())
    left_sets = left["shingles"].combine_chunks()
    right_sets = right["shingles"].combine_chunks()
    intersection = compute_intersection_sizes(left_sets, right_sets)
    union = (
        left_sets.value_lengths().to_numpy()[:, None]
        + right_sets.value_lengths().to_numpy()
        - intersection
    )
    is_similar = 100 * intersection >= percent * union
    left_idx, right_idx = np.nonzero(
        np.triu(is_similar, 1) if len(left) == len(tile) else is_similar
    )
    jaccard = intersection[left_idx, right_idx] / union[left_idx, right_idx]
    return pa.table(
        {
            "node": left["node"].take(left_idx),
            "neighbour": right["node"].take(right_idx),
            "jaccard": jaccard,
        }
    )


def compute_intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the matrix of intersection sizes between each left set and each right set."""
    values = np.concatenate([side.flatten().to_numpy() for side in (left, right)])
    set_ids = np.concatenate(
        [side.value_parent_indices().to_numpy() for side in (left, right)]
    )
    order = values.argsort()
    list_ids = np.cumsum(changes(values[order])) - 1
    is_left = order < len(left.flatten())
    left_postings, right_postings = (
        _PostingLists(set_ids[order[mask]], list_ids[mask], len(values))
        for mask in (is_left, ~is_left)
    )
    pair_counts = left_postings.sizes * right_postings.sizes
    intersection = np.zeros((len(left), len(right)), np.int64)
    is_dense = pair_counts > max(
        intersection.size * _DENSITY_THRESHOLD, len(left) + len(right)
    )

    dense_ids = np.flatnonzero(is_dense)
    batch_size = _CELLS_AT_ONCE // max(intersection.shape) + 1
    for batch_ids in (
        dense_ids[start : start + batch_size]
        for start in range(0, len(dense_ids), batch_size)
    ):
        intersection += (
            left_postings.matrix(batch_ids, len(left)).T
            @ right_postings.matrix(batch_ids, len(right))
        ).astype(np.int64)

    sparse_ids = np.flatnonzero((pair_counts > 0) & ~is_dense)
    for batch_ids in np.split(
        sparse_ids,
        np.flatnonzero(np.diff(np.cumsum(pair_counts[sparse_ids]) // _CELLS_AT_ONCE))
        + 1,
    ):
        probe_ids = np.repeat(batch_ids, left_postings.sizes[batch_ids])
        flat_indices = np.repeat(
            left_postings.members(batch_ids) * len(right),
            right_postings.sizes[probe_ids],
        ) + right_postings.members(probe_ids)
        intersection += np.bincount(flat_indices, minlength=intersection.size).reshape(
            intersection.shape
        )
    return intersection


class _PostingLists:
    """Inverted index for one side of the comparison: set ids grouped by posting list."""

    def __init__(
        self, owners: np.ndarray, list_ids: np.ndarray, list_count: int
    ) -> None:
        self.sizes = np.bincount(list_ids, minlength=list_count)
        self._owners, self._offsets = owners, lengths_to_offsets(self.sizes)

    def members(self, list_ids: np.ndarray) -> np.ndarray:
        return self._owners[spans(self._offsets[list_ids], self.sizes[list_ids])]

    def matrix(self, list_ids: np.ndarray, set_count: int) -> np.ndarray:
        incidence = np.zeros((len(list_ids), set_count), np.float32)
        incidence[
            np.repeat(np.arange(len(list_ids)), self.sizes[list_ids]),
            self.members(list_ids),
        ] = 1
        return incidence


def build_spanning_forest(links: pa.Table) -> pa.Table:
    """Reduce the edges to at most one per node, pointing to the smallest node in its connected component."""
    nodes, endpoints = np.unique(
        [links["node"].to_numpy(), links["neighbour"].to_numpy()], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_child = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[is_child], "neighbour": nodes[roots[is_child]]})
