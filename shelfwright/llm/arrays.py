"""Vectorized helpers for ragged arrays and hashes. These run inside Spark tasks."""

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio: an odd multiplier that spreads consecutive values evenly.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for values in columns:
        is_boundary[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    values = np.sort(values)
    offsets = run_offsets(values)
    return values[offsets[:-1]], np.diff(offsets)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty segments."""
    non_empty = offsets[:-1] < offsets[1:]
    sums = np.zeros(len(non_empty), np.result_type(values, np.int64))
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of `window_size` values."""
    span = 1
    while span < window_size:
        shift = min(span, window_size - span)
        values = np.minimum(values[:-shift], values[shift:])
        span += shift
    return values


def ngram_hashes(hashes: np.ndarray, n: int, step: int = 1) -> np.ndarray:
    """Hash each n-gram of `hashes`, with the elements of an n-gram spaced `step` positions apart."""
    num_ngrams = max(len(hashes) - (n - 1) * step, 0)
    ngrams = hashes[:num_ngrams].copy()
    for shift in range(step, n * step, step):
        ngrams *= GOLDEN_GAMMA
        ngrams += hashes[shift : shift + num_ngrams]
    return mix64(ngrams)


def split_runs(
    starts: np.ndarray, sizes: np.ndarray, max_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split non-empty runs into chunks of at most `max_size` and return each chunk's run index, start and size."""
    chunk_counts = -(-sizes // max_size)
    run_ids = np.repeat(np.arange(len(sizes)), chunk_counts)
    chunk_offsets = concat_ranges(0, chunk_counts) * max_size
    return (
        run_ids,
        starts[run_ids] + chunk_offsets,
        np.minimum(sizes[run_ids] - chunk_offsets, max_size),
    )


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the union-find sets of each pair in place. `roots` maps each element to the smallest one in its set."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_list_array(
    row_indices: np.ndarray, num_rows: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Group structs by `row_indices` into an Arrow array of `num_rows` lists, preserving order within each list."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return to_list_array(
        structs.take(np.argsort(row_indices, kind="stable")),
        sizes_to_offsets(np.bincount(row_indices, minlength=num_rows)),
    )


def flatten_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow column of numeric lists into values and offsets. Null lists are treated as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(), sizes_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


class KeyHashTable:
    """A static linear-probing hash table of distinct non-negative 63-bit keys, with vectorized lookups."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.append(np.asarray(keys, np.int64), -1)
        self.bits = max(14, (8 * len(keys)).bit_length())
        self.slots = np.full((1 << self.bits) + len(self.keys), -1, np.int32)
        pending = np.arange(len(keys))
        probe_slots = self._home(self.keys[:-1])
        while len(pending):
            is_free = self.slots[probe_slots] < 0
            self.slots[probe_slots[is_free]] = pending[is_free]
            collided = self.slots[probe_slots] != pending
            pending = pending[collided]
            probe_slots = probe_slots[collided] + 1

    def __len__(self) -> int:
        return len(self.keys) - 1

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index in the array the table was built from, or -1 if not found."""
        probe_slots = self._home(keys)
        indices = self.slots.take(probe_slots).astype(np.int64)
        pending = np.flatnonzero((indices >= 0) & (self.keys.take(indices) != keys))
        while len(pending):
            probe_slots[pending] += 1
            indices[pending] = candidates = self.slots.take(probe_slots[pending])
            pending = pending[
                (candidates >= 0) & (self.keys.take(candidates) != keys[pending])
            ]
        return indices

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN_GAMMA >> 64 - self.bits).view(np.int64)
