"""External-memory induced suffix sorting, with longest common prefix (LCP) computation.

This follows the idea of Bingmann, Fischer and Osipov (ALENEX 2013), a page of tuples at a time. A suffix
is S-type if it is smaller than the next shorter one, and L-type if it is larger. Seeds are the leftmost
S-type (LMS) suffixes, whose next longer suffix is L-type. Their order induces that of the L-type suffixes,
which in turn induces that of the S-type ones. Inducing from unsorted seeds assigns names to the LMS
substrings between them; recursively sorting the reduced text of those names sorts the seeds.

A suffix is identified by its length. It is queued at the head of a chain of the longer suffixes that it
will induce, which avoids random access to the text. Its ``kind`` is the primary sort key, and packs its
first symbol, its S/L type and the run length of that symbol.
"""

from collections.abc import Iterable, Iterator
from math import inf

import numpy as np

from pitboard.llm.arrays import (
    changes,
    lengths_to_offsets,
    range_minima,
    spans,
    stable_argsort,
)
from pitboard.llm.spill import BucketQueue, PagedTable, Spill, concat_pages

MAX_SYMBOLS = (1 << 30) - 1

# For a chain head, ``common`` is the LCP with the previous head in the same queue.
_TUPLE_DTYPE = np.dtype([("kind", "i8"), ("suffix", "i4"), ("common", "i4")])
_FOLLOWER = -1
_NEXT_SEED = -2
_ALIKE = 1 << 30
_UNLIMITED = (1 << 31) - 1
_SEED_DTYPE = np.dtype([("suffix", "i4"), ("name", "i4")])
_NEIGHBOURS_DTYPE = np.dtype(
    [(field, "i4") for field in ("rank", "seed", "one", "other", "unshared", "common")]
)
_RUN_MASK = (1 << 32) - 1
_SAMPLES_PER_PAGE = 16

# A batch of chains, the indices of their suffixes in sorted order, and each suffix's LCP with its predecessor.
SweepStep = tuple[np.ndarray, np.ndarray, np.ndarray]


def sort_suffixes(
    reversed_chunks: Iterable[np.ndarray], spill: Spill
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of suffix lengths in descending suffix order, with each suffix's LCP with its predecessor.

    The text has at most ``MAX_SYMBOLS`` positive symbols and is passed in chunks, from last symbol to first.
    Beyond the spill budget, memory holds a few pages, a few numbers per page, and the longest chain.
    """
    chains = PagedTable(spill)
    first_suffixes = []
    samples = []
    rng = np.random.default_rng(0)
    page_size = spill.page_records
    for page in _split_into_chains(
        chunk[i : i + page_size]
        for chunk in reversed_chunks
        for i in range(0, len(chunk), page_size)
    ):
        chains.append(page)
        first_suffixes.append(page["suffix"][0])
        samples.append(
            page["kind"][
                rng.integers(
                    len(page), size=-(-len(page) * _SAMPLES_PER_PAGE // page_size)
                )
            ]
        )
    if chains.offsets[-1] == 1:
        return
    sample = np.concatenate(samples)
    seeds, name_lcps = _name_seeds(
        _induce_suffix_order(chains, sample, spill, complete=False),
        first_suffixes,
        spill,
    )
    reduced_text = (page["name"][page["suffix"] > 0] for page in seeds)
    mismatches = _find_seed_mismatches(
        sort_suffixes(reduced_text, spill), seeds, name_lcps
    )
    for tuples, indices, lcp in _induce_suffix_order(
        _sort_chains_by_seed(mismatches, chains, seeds.offsets, spill), sample, spill
    ):
        yield tuples["suffix"][indices], lcp


def _is_s_type(kinds: np.ndarray) -> np.ndarray:
    return kinds.astype(np.int32) < 0


def _decode_run_length(kinds: np.ndarray) -> np.ndarray:
    low_bits = kinds.astype(np.int32)
    return low_bits ^ (low_bits >> 31)


def _lcp_between_kinds(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCP of suffixes with two different kinds."""
    return np.minimum(_decode_run_length(left), _decode_run_length(right)) * (
        (left ^ right) >> 32 == 0
    )


def _get_chain_offsets(tuples: np.ndarray) -> np.ndarray:
    """Return the start offset of each chain, followed by the end offset of the last one."""
    return np.flatnonzero(np.append(tuples["common"] >= 0, True))


def _copy_chains(
    tuples: np.ndarray, starts: np.ndarray, lengths: np.ndarray, head_lcp: np.ndarray
) -> np.ndarray:
    copies = tuples.take(spans(starts, lengths))
    copies["common"][lengths_to_offsets(lengths)[:-1]] = head_lcp
    return copies


def _split_into_chains(pages: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Split the text into chains, each running from one seed to the next. The empty suffix is the first seed."""
    tuples = np.array([(_RUN_MASK - 1, 0, _ALIKE)], _TUPLE_DTYPE)
    for symbols in pages:
        last_kind, last_suffix, _ = tuples[-1]
        symbols = np.concatenate([[last_kind >> 32], symbols])
        starts = np.flatnonzero(changes(symbols))
        lengths = np.diff(starts, append=len(symbols))
        is_s_type = np.append(_is_s_type(last_kind), np.diff(symbols[starts]) < 0)
        starts[0] = 1 - _decode_run_length(last_kind)
        run_lengths = np.arange(1, len(symbols) + 1) - np.repeat(starts, lengths)
        new_tuples = np.empty(len(symbols), _TUPLE_DTYPE)
        new_tuples["kind"] = symbols << 32 | run_lengths ^ np.repeat(
            is_s_type * _RUN_MASK, lengths
        )
        new_tuples["suffix"], new_tuples["common"] = (
            last_suffix + np.arange(len(symbols)),
            _FOLLOWER,
        )
        tuples = concat_pages([tuples, new_tuples[1:]])

        is_s_type = _is_s_type(tuples["kind"])
        seeds = np.flatnonzero(is_s_type[:-1] & ~is_s_type[1:])
        tuples["common"][seeds] = _NEXT_SEED
        if len(seeds) > 1:
            yield _copy_chains(tuples, seeds[:-1], np.diff(seeds) + 1, _ALIKE)
        tuples = tuples[seeds[-1] :]
    tuples["common"][0] = _ALIKE
    yield tuples


def _induce_suffix_order(
    seeds: Iterable[np.ndarray], sample: np.ndarray, spill: Spill, complete: bool = True
) -> Iterator[SweepStep]:
    """Run an ascending sweep for L-type suffixes, then a descending sweep for all suffixes.

    Inverting the kinds lets both sweeps share one implementation. Unless ``complete`` is set, L-type
    suffixes that induce no S-type suffix are omitted.
    """
    stack, tail_lcp = [], 0
    for tuples, indices, lcp in _sweep(seeds, sample, spill):
        # The last L-type suffix of a chain becomes the head of the S-type suffixes that follow it.
        is_s_type = _is_s_type(tuples["kind"])
        is_induced = tuples["common"] < 0
        is_induced_s = is_s_type & is_induced
        ends = _get_chain_offsets(tuples)[1:]
        lengths = (is_induced & complete).astype(np.int64)
        last_l_indices = np.flatnonzero(~is_s_type[:-1] & is_induced_s[1:])
        lengths[last_l_indices] = ends[is_induced_s[ends - 1]] - last_l_indices
        selected = np.flatnonzero(lengths[indices] > 0)
        lcp, tail_lcp = _compute_subset_lcp(lcp, selected, tail_lcp)
        starts = indices[selected][::-1]
        stack.append(
            spill.put(_copy_chains(tuples, starts, lengths[starts], lcp[::-1]))
        )

    def iter_descending_chains() -> Iterator[np.ndarray]:
        lcp = [0]
        for page in reversed(stack):
            tuples = concat_pages([spill.take(page)])
            heads = _get_chain_offsets(tuples)[:-1]
            lcp = np.append(lcp[-1], tuples["common"][heads])
            tuples["kind"], tuples["common"][heads] = ~tuples["kind"], lcp[:-1]
            yield tuples

    return _sweep(iter_descending_chains(), ~sample, spill)


def _compute_subset_lcp(
    lcp: np.ndarray, selected: np.ndarray, tail_lcp: int
) -> tuple[np.ndarray, int]:
    """Return the LCPs between a step's selected suffixes, and the minimum LCP since the last selected one."""
    minima = np.minimum.reduceat(
        np.concatenate([[tail_lcp], lcp, [_UNLIMITED]]), np.append(0, selected + 2)
    )
    return minima[:-1], minima[-1]


def _sweep(
    seeds: Iterable[np.ndarray], sample: np.ndarray, spill: Spill
) -> Iterator[SweepStep]:
    """Yield the seeds and all L-type suffixes of their chains in ascending order.

    Each bucket covers either a range of kinds that fills about a page, or a single kind whose chains arrive sorted.
    """
    splitters = np.sort(sample)[_SAMPLES_PER_PAGE::_SAMPLES_PER_PAGE]
    limits = np.append(
        np.union1d(splitters, splitters[~changes(splitters)] + 1),
        np.iinfo(np.int64).max,
    )
    queue = BucketQueue(spill)
    for tuples in seeds:
        offsets = _get_chain_offsets(tuples)
        queue.push(
            np.repeat(
                np.searchsorted(limits, tuples["kind"][offsets[:-1]], "right"),
                np.diff(offsets),
            ),
            tuples,
        )

    min_lcp_since_push = np.zeros(len(limits), np.int32)
    previous = np.int64(0)
    for bucket, (floor, limit) in enumerate(
        zip([np.iinfo(np.int64).min, *limits.tolist()], limits.tolist())
    ):
        for tuples in queue.pop(
            bucket, spill.page_records if limit - floor == 1 else inf
        ):
            kinds = tuples["kind"].copy()
            is_head = tuples["common"] >= 0
            is_l_type = ~_is_s_type(kinds)
            is_active = is_head | is_l_type & (kinds < limit)
            nodes = np.flatnonzero(is_active)
            heads = np.flatnonzero(is_head)
            sort_fn = _sort_single_kind if limit - floor == 1 else _sort_page
            order, lcp = sort_fn(
                kinds[nodes], is_head[nodes], tuples["common"][heads], floor, previous
            )
            indices = nodes[order]
            previous = kinds[indices[-1]]

            outgoing = np.flatnonzero(
                np.append((is_l_type & ~is_active)[1:], False)[indices]
            )
            targets = np.searchsorted(limits, kinds[indices[outgoing] + 1], "right")
            target_order = stable_argsort(targets)
            outgoing = outgoing[target_order]
            targets = targets[target_order]
            is_first = changes(targets)
            is_last = np.roll(is_first, -1)
            head_lcp = range_minima(
                lcp, np.where(is_first, 0, np.roll(outgoing, 1) + 1), outgoing
            )
            head_lcp[is_first] = np.minimum(
                head_lcp[is_first], min_lcp_since_push[targets[is_first]]
            )
            tail_minima = np.minimum.accumulate(
                np.append(lcp, np.int32(_UNLIMITED))[::-1]
            )[::-1]
            min_lcp_since_push = np.minimum(min_lcp_since_push, tail_minima[0])
            min_lcp_since_push[targets[is_last]] = tail_minima[outgoing[is_last] + 1]
            starts = indices[outgoing]
            lengths = (
                np.append(heads, len(tuples))[
                    np.cumsum(is_head, dtype=np.int32)[starts]
                ]
                - starts
            )
            queue.push(
                np.repeat(targets, lengths),
                _copy_chains(tuples, starts, lengths, head_lcp),
            )
            yield tuples, indices, lcp


def _sort_single_kind(
    kinds: np.ndarray,
    is_head: np.ndarray,
    carried: np.ndarray,
    kind: int,
    previous: np.int64,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the order and LCPs of suffixes of a single kind, which are already sorted.

    An induced suffix's LCP is one greater than that of its chain head, given in ``carried``.
    """
    order = np.flatnonzero(kinds == kind)
    lcp = carried + ~is_head[order[0]]
    if previous != kind:
        lcp[0] = _lcp_between_kinds(previous, np.int64(kind))
    return order, lcp


def _sort_page(
    kinds: np.ndarray,
    is_head: np.ndarray,
    carried: np.ndarray,
    floor: int,
    previous: np.int64,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by the sequence of kinds back to their chain heads, breaking ties by head arrival order.

    Suffixes with a kind below ``floor`` have already been processed and are omitted.
    """
    size = len(kinds)
    run_lengths = _decode_run_length(kinds)
    symbols = kinds >> 32
    run_bits = int(run_lengths.max()).bit_length() + 1
    order = stable_argsort(
        symbols - symbols.min() << run_bits | kinds & (1 << run_bits) - 1
    )
    ranks = np.empty(size, np.int64)
    slots = np.arange(size)
    nodes = order
    step = 1
    is_group_start = changes(kinds[order]) | is_head[order]
    while not is_group_start.all():
        ranks[nodes] = np.maximum.accumulate(slots * is_group_start)
        slots = slots[~(is_group_start & np.append(is_group_start[1:], True))]
        nodes = order[slots]
        keys = ranks[nodes] * size + ranks[nodes - step]
        refined_order = stable_argsort(keys)
        order[slots] = nodes = nodes[refined_order]
        is_group_start = changes(keys[refined_order])
        step = 2 * step
    order = order[np.count_nonzero(kinds < floor) :]

    chain_ids = np.cumsum(is_head) - 1
    depths = np.arange(size) - np.flatnonzero(is_head)[chain_ids]
    strides = np.minimum(run_lengths, depths)
    left_pos = order[:-1].copy()
    right_pos = order[1:].copy()
    active = np.flatnonzero(~changes(kinds[order])[1:] & ~is_head[left_pos])
    while len(active):
        left = left_pos[active]
        stride = strides[left]
        left_pos[active], right_pos[active] = left, right = (
            left - stride,
            right_pos[active] - stride,
        )
        active = active[(kinds[left] == kinds[right]) & ~is_head[left]]
    left = np.append(previous, kinds[left_pos])
    right = np.append(kinds[order[0]], kinds[right_pos])
    lcp = _lcp_between_kinds(left, right)
    ties = np.flatnonzero(left[1:] == right[1:])
    lcp[ties + 1] = range_minima(
        carried, chain_ids[left_pos[ties]] + 1, chain_ids[right_pos[ties]]
    )
    lcp[1:] += order[1:] - right_pos
    if left[0] == right[0]:
        lcp[0] = depths[order[0]] + carried[0]
    return order, lcp


def _name_seeds(
    steps: Iterable[SweepStep], first_suffixes: list[int], spill: Spill
) -> tuple[PagedTable, PagedTable]:
    """Return the seeds with their names, paged like the chains, and each name's LCP with the previous name.

    Names are assigned in descending LMS substring order, so the descending suffix order of the reduced
    text is the ascending order of the seeds.
    """
    queue = BucketQueue(spill)
    seeds = PagedTable(spill)
    name_lcps = PagedTable(spill)
    tail_lcp = 0
    queue.push(np.zeros(1, np.int64), np.zeros(1, _SEED_DTYPE))
    name_lcps.append(np.zeros(1, np.int32))
    for tuples, indices, lcp in steps:
        selected = np.flatnonzero(tuples["common"][indices] == _NEXT_SEED)
        lcp, tail_lcp = _compute_subset_lcp(lcp, selected, tail_lcp)
        named_seeds = np.empty(len(selected), _SEED_DTYPE)
        is_new = lcp < _ALIKE
        named_seeds["suffix"], named_seeds["name"] = (
            tuples["suffix"][indices[selected]],
            name_lcps.offsets[-1] - 1 + is_new.cumsum(),
        )
        queue.push(
            np.searchsorted(first_suffixes, named_seeds["suffix"], "right") - 1,
            named_seeds,
        )
        if is_new.any():
            name_lcps.append(lcp[is_new].astype(np.int32))
    for page_id in range(len(first_suffixes)):
        for named_seeds in queue.pop(page_id):
            seeds.append(
                named_seeds.take(stable_argsort(named_seeds["suffix"].astype(np.int64)))
            )
    return seeds, name_lcps


def _find_seed_mismatches(
    order: Iterable[tuple[np.ndarray, np.ndarray]],
    seeds: PagedTable,
    name_lcps: PagedTable,
) -> Iterator[np.ndarray]:
    """Find the first name mismatch of adjacent seeds: the suffix there (``unshared``) and its LCP (``common``)."""

    def pair_seeds() -> Iterator[np.ndarray]:
        yield (pairs := np.zeros(1, _NEIGHBOURS_DTYPE))
        for seed_ids, lcp in order:
            last_rank = pairs["rank"][-1]
            previous_ids = np.append(pairs["seed"][-1], seed_ids[:-1])
            pairs = np.empty(len(seed_ids), _NEIGHBOURS_DTYPE)
            pairs["rank"], pairs["seed"] = (
                last_rank + 1 + np.arange(len(seed_ids)),
                seed_ids,
            )
            pairs["one"], pairs["other"], pairs["common"] = (
                previous_ids - lcp,
                seed_ids - lcp,
                _UNLIMITED,
            )
            yield pairs

    def lookup_names(
        requests: Iterable[np.ndarray], field: str
    ) -> Iterator[np.ndarray]:
        for page, offset, pairs in seeds.visit(requests, field):
            matches = page.take(pairs[field] - offset)
            pairs[field], pairs["unshared"] = matches["name"], matches["suffix"]
            yield pairs

    def reduce_inner_pages(requests: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        page_minima = np.array([page.min() for page in name_lcps])
        for pairs in requests:
            high = np.maximum(pairs["one"], pairs["other"])
            pairs["one"], pairs["other"] = (
                np.minimum(pairs["one"] + pairs["other"] - high + 1, high),
                high,
            )
            start, stop = (
                np.searchsorted(name_lcps.offsets, pairs[end], "right")
                for end in ("one", "other")
            )
            wide_ranges = np.flatnonzero(stop - start > 1)
            pairs["common"][wide_ranges] = range_minima(
                page_minima, start[wide_ranges], stop[wide_ranges] - 2
            )
            yield pairs

    def reduce_boundary_page(
        requests: Iterable[np.ndarray], field: str
    ) -> Iterator[np.ndarray]:
        for page, offset, pairs in name_lcps.visit(requests, field):
            first, last = (
                np.clip(pairs[end] - np.int64(offset), 0, len(page) - 1)
                for end in ("one", "other")
            )
            pairs["common"] = np.minimum(
                pairs["common"], range_minima(page, first, last)
            )
            yield pairs

    return reduce_boundary_page(
        reduce_boundary_page(
            reduce_inner_pages(
                lookup_names(lookup_names(pair_seeds(), "one"), "other")
            ),
            "one",
        ),
        "other",
    )


def _sort_chains_by_seed(
    mismatches: Iterable[np.ndarray],
    chains: PagedTable,
    seed_offsets: list[int],
    spill: Spill,
) -> Iterator[np.ndarray]:
    """Yield the chains sorted by seed, with each head holding its LCP with the previous head."""
    chain_queue = BucketQueue(spill)
    rank_queue = BucketQueue(spill)
    bucket_size = spill.page_records // 4
    for tuples, offset, pairs in chains.visit(mismatches, "seed", seed_offsets):
        pairs = pairs.take(stable_argsort(pairs["rank"].astype(np.int64)))
        chain_offsets = _get_chain_offsets(tuples)
        starts = chain_offsets[pairs["seed"] - offset]
        lengths = np.diff(chain_offsets)[pairs["seed"] - offset]
        lcp = tuples["suffix"][starts] - pairs["unshared"] + pairs["common"]
        chain_queue.push(
            np.repeat(pairs["rank"] // bucket_size, lengths),
            _copy_chains(tuples, starts, lengths, lcp),
        )
        rank_queue.push(pairs["rank"] // bucket_size, pairs["rank"].astype(np.int64))
    for bucket in range(seed_offsets[-1] // bucket_size + 1):
        for tuples, ranks in zip(chain_queue.pop(bucket), rank_queue.pop(bucket)):
            order = stable_argsort(ranks)
            chain_offsets = _get_chain_offsets(tuples)
            yield _copy_chains(
                tuples,
                chain_offsets[order],
                np.diff(chain_offsets)[order],
                tuples["common"][chain_offsets[order]],
            )
