"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorised across buckets.

Most suffixes differ early, so multikey quicksort orders them by their first few 64-bit words.
Groups that remain tied have long common prefixes that quicksort would read repeatedly, so they are
sorted with blind tries instead. Both phases process all groups together using array operations.
"""

import numpy as np

from frostline.llm.arrays import sliding_uint64_view, mark_run_starts

SHALLOW_DEPTH = 16


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at ``starts`` by their first ``depth`` bytes.

    Suffixes are compared only within a run of equal ``buckets``. ``data`` must extend 8 bytes past
    every such prefix. Returns the sort order as indices into ``starts``, and a mask of the sorted
    positions whose prefix differs from the previous one, i.e. where the LCP is below ``depth``.
    """
    order = np.arange(len(starts))
    is_group_start = mark_run_starts(buckets)
    words = sliding_uint64_view(data, ">")
    shallow_depth = min(SHALLOW_DEPTH, depth // 8 * 8)
    if shallow_depth:
        _multikey_quicksort(words, starts, order, is_group_start, shallow_depth)
    _blind_trie_sort(data, words, starts, order, is_group_start, shallow_depth, depth)
    return order, is_group_start


def _mark_ties(is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask of the elements in groups of two or more."""
    return ~(is_group_start & np.roll(is_group_start, -1))


def _multikey_quicksort(
    words: np.ndarray,
    starts: np.ndarray,
    order: np.ndarray,
    is_group_start: np.ndarray,
    shallow_depth: int,
) -> None:
    """Sort each group in place by three-way partitioning on a pivot's next 8 bytes. Only the
    partition equal to the pivot advances to the following bytes, stopping at ``shallow_depth``.
    """
    positions = np.flatnonzero(_mark_ties(is_group_start))
    known_lcp = np.zeros(len(positions), np.int8)
    rng = np.random.default_rng(0)
    while len(positions):
        members = order[positions]
        group_starts = np.flatnonzero(is_group_start[positions])
        sizes = np.diff(group_starts, append=len(positions))
        keys = words[starts[members] + known_lcp].astype(np.uint64)
        pivots = np.repeat(
            keys[group_starts + (rng.random(len(group_starts)) * sizes).astype(int)],
            sizes,
        )
        comparison = (keys > pivots).view(np.int8) - (keys < pivots).view(np.int8)
        partition_ids = np.repeat(3 * group_starts, sizes) + comparison
        permutation = np.argsort(partition_ids, kind="stable")
        order[positions] = members[permutation]
        is_group_start[positions] = is_boundary = mark_run_starts(
            partition_ids[permutation]
        )
        known_lcp += (comparison[permutation] == 0).view(np.int8) * np.int8(8)
        is_active = _mark_ties(is_boundary) & (known_lcp < shallow_depth)
        positions = positions[is_active]
        known_lcp = known_lcp[is_active]


def _blind_trie_sort(
    data: np.ndarray,
    words: np.ndarray,
    starts: np.ndarray,
    order: np.ndarray,
    is_group_start: np.ndarray,
    shallow_depth: int,
    depth: int,
) -> None:
    """Sort each group in place by building its blind trie top-down.

    A node stores no string, only the depth at which its suffixes diverge. Suffixes branch on the
    byte at that depth, skipping the bytes in between. A node whose suffixes never diverge is a leaf.
    """
    positions = np.flatnonzero(_mark_ties(is_group_start))
    known_lcp = np.full(len(positions), shallow_depth)
    while len(positions):
        members = order[positions]
        group_starts = np.flatnonzero(is_group_start[positions])
        sizes = np.diff(group_starts, append=len(positions))
        offsets = starts[members]
        lcp = _common_prefix_lengths(
            words, offsets, np.repeat(offsets[group_starts], sizes), known_lcp, depth
        )
        branch_depth = np.repeat(np.minimum.reduceat(lcp, group_starts), sizes)
        edge_ids = np.repeat(256 * group_starts, sizes) + np.where(
            branch_depth < depth, data[offsets + branch_depth], 0
        )
        permutation = np.argsort(edge_ids, kind="stable")
        order[positions] = members[permutation]
        is_group_start[positions] = is_boundary = mark_run_starts(edge_ids[permutation])
        is_active = _mark_ties(is_boundary) & (branch_depth + 1 < depth)
        positions = positions[is_active]
        known_lcp = branch_depth[is_active] + 1


def _common_prefix_lengths(
    words: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    known_lcp: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Return each suffix pair's LCP, capped at ``depth``, given that ``known_lcp`` bytes match."""
    lcp = np.where(left == right, depth, known_lcp)
    pending = np.flatnonzero(lcp < depth)
    while len(pending):
        pending_lcp = lcp[pending]
        differences = (
            words[left[pending] + pending_lcp] ^ words[right[pending] + pending_lcp]
        )
        matched_bytes = 8 - np.searchsorted(_BYTE_WEIGHTS, differences, side="right")
        lcp[pending] = pending_lcp = np.minimum(pending_lcp + matched_bytes, depth)
        pending = pending[(matched_bytes == 8) & (pending_lcp < depth)]
    return lcp


_BYTE_WEIGHTS = np.array([256**exponent for exponent in range(8)], np.uint64)
