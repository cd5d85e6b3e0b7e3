"""Contiguous byte buffers and word tokenization for blocks of texts. Runs inside Spark tasks."""

from collections.abc import Iterator
from copy import copy
from typing import Self

import numpy as np
import pyarrow as pa

from shelfwright.llm.arrays import GOLDEN_GAMMA, mix64, sizes_to_offsets, concat_ranges

# Terminates each text in a buffer. This byte never occurs in valid UTF-8.
TEXT_TERMINATOR = b"\xff"

# Translation tables that map word bytes to 1. NON_SPACE matches anything except ASCII whitespace; ALPHANUMERIC
# matches ASCII letters, digits and non-ASCII characters.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(255)) + b"\0"
ALPHANUMERIC = (
    bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(255)) + b"\0"
)

# Chunk size for operations that allocate several values per byte, to bound memory regardless of text length.
STRIDE_BYTES = 1 << 15

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def uint64_windows(raw: bytes) -> np.ndarray:
    """Return the eight-byte sliding window at each position as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(len(raw), "<u8", raw + bytes(8), strides=(1,))


def to_binary_array(raw: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow array of the buffer slices between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(raw),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class TextBuffer:
    """UTF-8 buffer for a non-null column. Text `i` starts at `offsets[i]` in `raw`, followed by `TEXT_TERMINATOR`."""

    def __init__(self, column: pa.Array):
        encoded = column.cast(pa.large_binary()).to_pylist()
        self.raw = TEXT_TERMINATOR.join([*encoded, b""])
        self.sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        self.offsets = sizes_to_offsets(self.sizes + 1)

    def __len__(self) -> int:
        return len(self.sizes)

    def rewritten(self, raw: bytes) -> Self:
        """Return a copy with the same offsets and its bytes replaced by `raw`."""
        texts = copy(self)
        texts.raw = raw
        return texts

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of the text that contains each buffer position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def code_points_at(self, positions: np.ndarray) -> np.ndarray:
        """Convert buffer positions to code point offsets within their texts."""
        continuations = np.flatnonzero(np.frombuffer(self.raw, np.uint8) >> 6 == 2)
        starts = self.offsets[self.rows_at(positions)]
        return (
            positions
            - starts
            - np.searchsorted(continuations, positions)
            + np.searchsorted(continuations, starts)
        )

    def strides(self, overlap: int) -> Iterator[tuple[int, bytes]]:
        """Yield `(start, chunk)` for each chunk of the buffer, extended by the next `overlap` bytes."""
        for start in range(0, len(self.raw), STRIDE_BYTES):
            yield start, self.raw[start : start + STRIDE_BYTES + overlap]


class TokenizedWords:
    """A block of texts split into words. Text `i` spans word indices `offsets[i]` to `offsets[i + 1]`.

    If `fold_case` is set, ASCII letters are lowercased.
    """

    def __init__(
        self, texts: TextBuffer, word_byte_table: bytes, fold_case: bool = True
    ):
        self._raw = texts.raw.lower() if fold_case else texts.raw
        in_word = np.frombuffer(b"\0" + self._raw.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self._words_and_gaps = to_binary_array(
            self._raw, boundaries if len(boundaries) else np.zeros(1)
        )
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.offsets)

    def strings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at `indices`, or all words by default."""
        indices = np.arange(len(self.starts)) if indices is None else indices
        return self._words_and_gaps.take(2 * indices).view(pa.large_string())

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a little-endian uint64."""
        return (
            uint64_windows(self._raw)[self.starts]
            & _LOW_BYTE_MASKS[np.minimum(self.ends - self.starts, 8)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        sizes = self.ends - self.starts
        hashes = mix64(self.heads()) + sizes.view(np.uint64) * GOLDEN_GAMMA
        long_words = np.flatnonzero(sizes > 8)
        tail_counts = (sizes[long_words] - 1) // 8
        word_ids = np.repeat(long_words, tail_counts)
        offsets = concat_ranges(1, tail_counts) * 8
        chunks = (
            uint64_windows(self._raw)[self.starts[word_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word_ids] - offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(chunks + offsets.view(np.uint64) * GOLDEN_GAMMA),
            sizes_to_offsets(tail_counts)[:-1],
        )
        return mix64(hashes)
