"""Task-local sorting routines: suffix and LCP arrays for a shard's bytes, and merging of a bucket's sorted runs."""

import numpy as np

from shoptrail.llm.hashing import sliding_uint64
from shoptrail.llm.ragged import run_start_mask

_INITIAL_DEPTH = 7
_LANE_LENGTH = 64
_PAIR_BYTES = 4


def build_suffix_array(data: np.ndarray, limit: float = np.inf) -> np.ndarray:
    """Return the offsets of all suffixes in lexicographic order, using prefix doubling (Larsson and Sadakane, 2007).

    Suffixes that share their first ``depth`` bytes form a group and are ranked by the group's position. Sorting a
    group by the rank ``depth`` bytes ahead doubles the depth. Singleton groups are final and are not revisited.
    Suffixes that share ``limit`` bytes may be left in any order, which skips most iterations on long repeats.
    """
    size = len(data)
    # The key is a seven-byte prefix plus its length, so a suffix that ends sorts before one that continues with zeros.
    keys = sliding_uint64(data)[:size].byteswap() & ~np.uint64(0xFF)
    keys |= np.minimum(np.arange(size, 0, -1), _INITIAL_DEPTH).astype(np.uint64)
    unsorted = suffixes = np.arange(size)
    order = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int32)
    depth = _INITIAL_DEPTH
    while len(unsorted):
        key_order = np.argsort(keys)
        order[unsorted] = suffixes = suffixes[key_order]
        if depth >= limit:
            break
        is_group_start = run_start_mask(keys[key_order])
        rank[suffixes] = groups = np.maximum.accumulate(unsorted * is_group_start) + 1
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        unsorted = unsorted[tied]
        suffixes = suffixes[tied]
        keys = groups[tied] << 32 | rank[np.minimum(suffixes + depth, size)]
        depth *= 2
    return order


def build_lcp_array(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix in ``order`` and its predecessor, up to ``limit``.

    As in Kasai et al. (2001), suffixes are visited in text order and each comparison resumes at the previous LCP
    minus one. It restarts from zero after an LCP reaches ``limit``, so ``order`` only needs to be sorted to that depth.
    The scan is vectorized across segments of the text and compares eight bytes at a time.
    """
    size = len(data)
    words = sliding_uint64(data)
    predecessors = np.full(size, size, np.int32)
    predecessors[order[1:]] = order[:-1]
    lcp = np.zeros(size, np.min_scalar_type(limit))
    prev_lcp = np.zeros(size // _LANE_LENGTH + 1, np.int64)
    for step in range(min(_LANE_LENGTH, size)):
        starts = np.arange(step, size, _LANE_LENGTH)
        pred_starts = predecessors[step::_LANE_LENGTH].astype(np.int64)
        max_length = np.minimum(size - np.maximum(starts, pred_starts), limit)
        length = np.clip(
            np.where(prev_lcp < limit, prev_lcp - 1, 0)[: len(starts)], 0, max_length
        )
        active = np.flatnonzero(length < max_length)
        while len(active):
            diff_bits = (
                words[starts[active] + length[active]]
                ^ words[pred_starts[active] + length[active]]
            )
            length[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            active = active[(diff_bits == 0) & (length[active] < max_length[active])]
        lcp[step::_LANE_LENGTH] = prev_lcp = np.minimum(length, max_length)
    return lcp[order]


def merge_runs(strings: np.ndarray, run_ids: np.ndarray) -> np.ndarray:
    """Merge sorted runs of distinct strings and return the index of each string's first occurrence.

    ``strings`` has one row of bytes per string, and ``run_ids`` gives each string's run, ascending from 0. Runs are
    merged pairwise, locating each string of one run in the other by binary search. Prefixing the strings with their
    pair id lets a single search handle all pairs in a merge pass.
    """
    first_idx = indices = np.arange(len(strings))
    width = strings.shape[1]
    entries = np.empty(len(strings), [("pair", ">u4"), ("string", f"S{width}")])
    entries["string"] = strings.view(f"S{width}")[:, 0]
    while run_ids.any():
        is_left, run_ids = run_ids & 1 == 0, run_ids >> 1
        entries["pair"] = run_ids
        keys = entries.view(f"S{_PAIR_BYTES + width}")
        left = np.flatnonzero(is_left)
        right = np.flatnonzero(~is_left)
        right_keys = keys.take(right)
        insert_positions = np.searchsorted(keys.take(left), right_keys)
        nearest = left.take(insert_positions, mode="clip")
        found = keys.take(nearest) == right_keys
        first_idx[indices[right[found]]] = indices[nearest[found]]
        merged = np.insert(left, insert_positions[~found], right[~found])
        entries = keys.take(merged).view(entries.dtype)
        indices = indices[merged]
        run_ids = run_ids[merged]
    while not np.array_equal(resolved_idx := first_idx[first_idx], first_idx):
        first_idx = resolved_idx
    return first_idx
