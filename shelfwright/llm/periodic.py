"""Detect periodic repetitions, such as loops in generated text, using block convolution.

A run is a maximal span in which words one period apart are identical, and whose length is at least twice its smallest
period. Everything but its last period recurs one period later, so that part contains a whole aligned block of any size
up to half a period. For each power-of-two block size:

1. Split the text into blocks of that size, and use an exact convolution to find each block's occurrences in the window
   two to four block sizes after it. A block is skipped only if one of its words does not recur within that distance.
2. Treat the distance to each occurrence as a candidate period. Merge adjacent blocks with the same distance into a
   seed, and extend it word by word in both directions.

The algorithm uses no hashing, covers every period, and takes O(n log(n)**2) time in the worst case for n words.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfwright.llm.arrays import (
    to_list_array,
    offsets_to_segment_ids,
    run_offsets,
    to_struct_list_array,
)
from shelfwright.llm.convolution import occurrences
from shelfwright.llm.tasks import ID_COLUMNS, Columns, annotate
from shelfwright.llm.texts import NON_SPACE, TextBuffer, TokenizedWords

MIN_LENGTH = 12

_RUNS_SCHEMA = (
    "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>"
)
# Windows are transformed in batches of about this many values, to fit in the CPU cache.
_BATCH_VALUES = 1 << 15

Runs = tuple[np.ndarray, np.ndarray, np.ndarray]


def find_runs(
    docs: DataFrame, min_length: int = MIN_LENGTH, keep: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Add `n_words` and `runs`, which lists the `(start, length, period)` of every run of at least `min_length` words.

    Words are split on ASCII whitespace, case-sensitive and indexed from 0. Runs may overlap and nest, and are sorted by
    start and then by period. A null or blank text has no words and no runs. Rows are processed independently, in one
    pass without a shuffle; a very long text needs a few hundred bytes of memory per word.
    """
    return _annotate_runs(docs, min_length, keep, collapse=False)


def collapse_runs(
    docs: DataFrame, min_length: int = MIN_LENGTH, keep: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Add the columns of `find_runs` and `collapsed`, the text with repetitions removed.

    A word is removed if it lies in any run after that run's first period. The remaining words are joined by single
    spaces, so a null or blank text yields ''.
    """
    return _annotate_runs(docs, min_length, keep, collapse=True)


def _annotate_runs(
    docs: DataFrame, min_length: int, keep: Sequence[str], collapse: bool
) -> DataFrame:
    if min_length < 2:
        raise ValueError("A run must have at least two words.")

    def annotate_batch(column: pa.Array) -> Columns:
        words = TokenizedWords(TextBuffer(column), NON_SPACE, fold_case=False)
        row_ids = offsets_to_segment_ids(words.offsets)
        start, length, period = find_maximal_runs(
            words.strings().dictionary_encode().indices.to_numpy(), row_ids, min_length
        )
        row = row_ids[start]
        runs = to_struct_list_array(
            row,
            len(column),
            start=start - words.offsets[row],
            length=length,
            period=period,
        )
        return [
            words.counts,
            runs,
            *(
                [_remove_word_ranges(words, start + period, start + length)]
                if collapse
                else []
            ),
        ]

    return annotate(
        docs,
        annotate_batch,
        f"{_RUNS_SCHEMA}, collapsed string" if collapse else _RUNS_SCHEMA,
        keep,
    )


def _remove_word_ranges(
    words: TokenizedWords, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove the words in the given ranges and join each text's remaining words with spaces."""
    n_bins = len(words.starts) + 1
    coverage = np.cumsum(
        np.bincount(starts, minlength=n_bins) - np.bincount(ends, minlength=n_bins)
    )
    retained_idx = np.flatnonzero(coverage[:-1] == 0)
    words_by_text = to_list_array(
        words.strings(retained_idx), np.searchsorted(retained_idx, words.offsets)
    )
    return pc.binary_join(words_by_text, pa.scalar(" ", pa.large_string()))


def find_maximal_runs(
    symbols: np.ndarray, row_ids: np.ndarray, min_length: int
) -> Runs:
    """Return the starts, lengths and smallest periods of all runs in concatenated texts.

    `row_ids` maps each symbol to its text.
    """
    symbol_ids, gaps = _encode_symbols(symbols, row_ids)
    runs = [np.zeros((3, 0), np.int64)]
    for size, periods in _iter_block_scales(
        min_length, int(np.bincount(row_ids).max(initial=0)) // 2
    ):
        max_gaps = gaps[: len(gaps) // size * size].reshape(-1, size).max(1)
        blocks = np.flatnonzero(max_gaps < periods.stop) * size
        start, end, period = _extend_seeds(
            symbol_ids,
            blocks,
            size,
            periods,
            _find_block_recurrences(symbol_ids, blocks, size, periods),
        )
        length = end - start + period
        runs.append(
            np.stack([start - 1, length, period])[
                :, length >= np.maximum(min_length, 2 * period)
            ]
        )

    # Deduplicate: a run is also detected at multiples of its smallest period, with the same boundaries.
    start, length, period = runs = np.concatenate(runs, axis=1)
    order = np.lexsort((period, length, start))
    start, _, period = runs = runs[
        :, order[run_offsets(start[order], length[order])[:-1]]
    ]
    return tuple(runs[:, np.lexsort((period, start))])


def _encode_symbols(
    symbols: np.ndarray, row_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each symbol's ID (the position of its first occurrence in its text) and the distance to its next one.

    Both arrays are padded with a sentinel at each end. Sentinels match nothing, and symbols from different texts never
    match.
    """
    sorted_keys = np.sort(
        symbols.astype(np.int64) << 32 | np.arange(1, len(symbols) + 1)
    )
    positions = sorted_keys & 0xFFFFFFFF
    group_offsets = run_offsets(sorted_keys >> 32, row_ids[positions - 1])
    symbol_ids = np.arange(len(symbols) + 2, dtype=np.uint32)
    gaps = np.full(len(symbols) + 2, len(symbols), np.int32)
    symbol_ids[positions] = np.repeat(
        positions[group_offsets[:-1]], np.diff(group_offsets)
    )
    gaps[positions[:-1]] = np.diff(positions)
    gaps[positions[group_offsets[1:] - 1]] = len(symbols)
    return symbol_ids, gaps


def _iter_block_scales(min_length: int, max_period: int) -> Iterator[tuple[int, range]]:
    """Yield each block size with the periods for which a run's recurring part is guaranteed to contain a block."""
    # The recurring part is at least half the minimum run length, and any 2 * size - 1 words contain an aligned block.
    size = 1 << ((min_length + 3) // 4).bit_length() - 1
    min_period = 1
    while min_period <= max_period:
        yield size, range(min_period, min(4 * size - 1, max_period + 1))
        size, min_period = 2 * size, 4 * size - 1


def _find_block_recurrences(
    names: np.ndarray, block_starts: np.ndarray, size: int, periods: range
) -> np.ndarray:
    """Return a boolean matrix indicating whether each block (column) recurs at each period (row)."""
    width = 1 << (size + len(periods) - 2).bit_length()
    offsets = np.arange(width)[:, None]
    batch_size = max(_BATCH_VALUES // width, 1)
    hits = np.empty((len(periods), len(block_starts)), bool)
    for i in range(0, len(block_starts), batch_size):
        starts = block_starts[i : i + batch_size]
        patterns = names.take(starts + offsets[:size]).astype(np.uint64)
        windows = names.take(starts + periods.start + offsets, mode="clip").astype(
            np.uint64
        )
        hits[:, i : i + batch_size] = occurrences(patterns, windows)[: len(periods)]
    return hits


def _extend_seeds(
    names: np.ndarray,
    block_starts: np.ndarray,
    size: int,
    periods: range,
    hits: np.ndarray,
) -> Runs:
    """Extend matching blocks into maximal recurring spans and return their starts, ends and recurrence distances."""
    contiguous = np.pad(
        hits[:, 1:] & hits[:, :-1] & (np.diff(block_starts) == size), [(0, 0), (1, 1)]
    )
    (period_idx, first), (_, last) = np.nonzero(hits & ~contiguous[:, :-1]), np.nonzero(
        hits & ~contiguous[:, 1:]
    )
    start = block_starts[first]
    end = block_starts[last] + size
    distance = period_idx + periods.start
    left_extension = _extension_lengths(
        names[::-1].copy(), len(names) - start, -distance, size
    )
    return (
        start - left_extension,
        end + _extension_lengths(names, end, distance, size),
        distance,
    )


def _extension_lengths(
    names: np.ndarray, ends: np.ndarray, distances: np.ndarray, size: int
) -> np.ndarray:
    """Count the matching words after each seed's last block and its recurrence. The count is less than `size`.

    A block that is itself periodic may have many occurrences. Those that overlap by at least half lie in one periodic
    span, so it is enough to measure once how far the period continues after the block and after its last occurrence.
    """
    order = np.lexsort((distances, ends))
    source = ends[order]
    target = (ends + distances)[order]
    group_offsets = run_offsets(
        source, np.cumsum(np.diff(target, prepend=0) > size // 2)
    )
    periodic_groups = np.flatnonzero(np.diff(group_offsets) > 1)
    first = group_offsets[periodic_groups]
    last = group_offsets[periodic_groups + 1] - 1
    period = target[first + 1] - target[first]

    block_extension, span_end = np.zeros((2, len(group_offsets) - 1), np.int64)
    block_extension[periodic_groups] = _common_prefix_lengths(
        names, source[first], source[first] - period, size
    )
    span_end[periodic_groups] = target[last] + _common_prefix_lengths(
        names, target[last], target[last] - period, size
    )
    group_ids = offsets_to_segment_ids(group_offsets)
    lower_bound = np.clip(span_end[group_ids] - target, 0, block_extension[group_ids])

    extension = np.empty_like(lower_bound)
    extension[order] = lower_bound + _common_prefix_lengths(
        names, source + lower_bound, target + lower_bound, size
    )
    return extension


def _common_prefix_lengths(
    names: np.ndarray, here: np.ndarray, there: np.ndarray, limit: int
) -> np.ndarray:
    """Return the common prefix length for each pair of positions, scanning in doubling steps until `limit` is reached."""
    lengths, active, n_compared = np.zeros(len(here), np.int64), np.arange(len(here)), 0
    while len(active) and n_compared < limit:
        offsets = np.arange(n_compared, 2 * n_compared + 1)
        left, right = (
            names.take(starts[active, None] + offsets, mode="clip")
            for starts in (here, there)
        )
        mismatches = left != right
        has_mismatch = mismatches.any(1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(1), len(offsets))
        active, n_compared = active[~has_mismatch], 2 * n_compared + 1
    return lengths
