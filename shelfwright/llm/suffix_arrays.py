"""Suffix arrays, longest common prefix (LCP) arrays and sorted-run merging, computed per shard inside Spark tasks."""

import numpy as np

from shelfwright.llm.arrays import run_offsets
from shelfwright.llm.texts import uint64_windows

_LANE_BYTES = 64


def build_suffix_array(raw: bytes) -> np.ndarray:
    """Return all suffix positions in lexicographic order (Larsson and Sadakane, "Faster suffix sorting", 2007).

    Uses prefix doubling. Suffixes that share their first `depth` bytes form a group, ranked by its last slot in the
    array. Each iteration sorts every group by the ranks `depth` bytes ahead, which doubles the depth. A suffix in a
    singleton group is already in its final slot and is skipped in later iterations.
    """
    size = len(raw)
    index_bits = size.bit_length()
    suffix_array = np.arange(size)
    # The empty suffix has rank 0, so it sorts first.
    ranks = np.zeros(size + 1, np.int64)

    # Initial keys pack the prefix bytes with the prefix length, so the end of a suffix sorts before a zero byte.
    depth = (60 - index_bits) // 8
    keys = (uint64_windows(raw).byteswap() >> 64 - 8 * depth).astype(
        np.int64
    ) << 3 | np.minimum(size - suffix_array, depth)
    slots = suffix_array.copy()
    suffixes = suffix_array.copy()
    key_bits = 8 * depth + 3
    while len(slots):
        if key_bits + index_bits <= 63:
            packed = np.sort(keys << index_bits | suffixes)
            keys = packed >> index_bits
            suffixes = packed & (1 << index_bits) - 1
        else:
            order = np.argsort(keys)
            keys = keys.take(order)
            suffixes = suffixes.take(order)
        group_offsets = run_offsets(keys)
        group_sizes = np.diff(group_offsets)
        suffix_array[slots] = suffixes
        ranks[suffixes] = new_ranks = np.repeat(
            slots.take(group_offsets[1:] - 1) + 1, group_sizes
        )

        unsorted = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
        slots = slots.take(unsorted)
        suffixes = suffixes.take(unsorted)
        keys = new_ranks.take(unsorted) << index_bits | ranks.take(suffixes + depth)
        key_bits = 2 * index_bits
        depth *= 2
    return suffix_array


def build_lcp_array(raw: bytes, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length in bytes of each suffix and its predecessor in the suffix array (Kasai et al., 2001).

    In text order, the LCP decreases by at most one per position, so each comparison resumes where the previous one
    stopped. For vectorization, the text is split into short lanes processed in lockstep, comparing 8 bytes at a time.
    """
    size = len(raw)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    words64 = np.append(uint64_windows(raw), np.uint64(0))
    permuted_lcp = np.zeros(size, np.int64)

    lane_lcp = np.zeros(-(-size // _LANE_BYTES), np.int64)
    for step in range(_LANE_BYTES):
        positions = np.arange(step, size, _LANE_BYTES)
        prev_positions = predecessors[step::_LANE_BYTES]
        lane_lcp = lane_lcp[: len(positions)]
        max_lcp = size - np.maximum(positions, prev_positions)
        active = np.flatnonzero(lane_lcp < max_lcp)
        while len(active):
            matched = lane_lcp.take(active)
            diff_bits = words64.take(positions.take(active) + matched) ^ words64.take(
                prev_positions[active] + matched
            )
            lane_lcp[active] = matched = matched + (
                np.bitwise_count(~diff_bits & diff_bits - 1) >> 3
            )
            active = active[(diff_bits == 0) & (matched < max_lcp.take(active))]
        permuted_lcp[step::_LANE_BYTES] = lane_lcp = np.minimum(lane_lcp, max_lcp)
        lane_lcp = np.maximum(lane_lcp - 1, 0)
    return permuted_lcp.take(suffix_array)


def find_duplicates_across_runs(strings: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of strings found in multiple runs. Each run, delimited by `offsets`, must be sorted and unique.

    Runs are merged pairwise until one remains, using binary search to find each string's insertion point.
    """
    is_duplicate = np.zeros(len(strings), bool)
    runs = [run for run in np.split(np.arange(len(strings)), offsets[1:-1]) if len(run)]
    while len(runs) > 1:
        merged = runs[-1:] if len(runs) % 2 else []
        for left, right in zip(runs[0::2], runs[1::2]):
            left_strings = strings[left]
            right_strings = strings[right]
            insertion_points = np.searchsorted(left_strings, right_strings)
            is_match = left_strings.take(insertion_points, mode="clip") == right_strings
            is_duplicate[right[is_match]] = is_duplicate[
                left[insertion_points[is_match]]
            ] = True
            merged.append(
                np.insert(left, insertion_points[~is_match], right[~is_match])
            )
        runs = merged
    return is_duplicate
