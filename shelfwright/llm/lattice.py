"""Lattice of all segmentations of words into the pieces of a subword vocabulary, built inside Spark tasks."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from shelfwright.llm.arrays import (
    KeyHashTable,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from shelfwright.llm.texts import TEXT_TERMINATOR, TextBuffer

# Word parts longer than four times this size are processed in strides of this size.
STRIDE_BYTES = 256
# Edges are materialized for about this many input bytes at a time.
SECTION_BYTES = 1 << 16

_STRIDES_PER_BATCH = 64
# Finite substitute for log(0). Unlike -inf, it can be subtracted from itself without producing NaN.
_LOG_ZERO = -1e30


@dataclass(frozen=True)
class PieceVocabulary:
    """Subword pieces with their probabilities, indexed by a trie over their reversed bytes.

    Transition `i` in `steps` has the key `node << 8 | byte` and leads to node `i + 1`. `spelled[i]` is the id of the
    piece at that node, or -1 if there is none. The root is node 0. `adjacent[a, b]` is true if byte `b` follows `a` in
    any piece, and `longest` is the maximum piece length in bytes.
    """

    probabilities: np.ndarray
    steps: KeyHashTable
    spelled: np.ndarray
    adjacent: np.ndarray
    longest: int

    @classmethod
    def weighted(cls, weights: dict[bytes, float]) -> Self:
        """Build a vocabulary by normalizing positive weights.

        Missing single bytes are appended with the minimum weight, so that every word can be segmented.
        """
        min_weight = min(weights.values(), default=1.0)
        weights = weights | {
            bytes([byte]): min_weight
            for byte in range(256)
            if bytes([byte]) not in weights
        }
        transitions: dict[int, int] = {}
        terminals = []
        adjacent = np.zeros((256, 256), bool)
        for piece in weights:
            node = 0
            for byte in reversed(piece):
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            terminals.append(node - 1)
            for pair in pairwise(piece):
                adjacent[pair] = True
        piece_ids = np.full(len(transitions), -1)
        piece_ids[terminals] = np.arange(len(terminals))
        values = np.array(list(weights.values()))
        return cls(
            values / values.sum(),
            KeyHashTable(np.array(list(transitions))),
            piece_ids,
            adjacent,
            max(map(len, weights)),
        )


class Lattice:
    """Segmentation lattice with a node at every byte boundary of each word and an edge for every matching piece.

    Each word is prefixed with a space. All paths converge at boundaries that no piece spans, so the word is split there
    into independent parts whose probabilities multiply. Edges are built for one section of parts at a time, or for a
    few strides of a long part, so memory use stays a small multiple of the text size regardless of word length.
    """

    def __init__(
        self, words: pa.Array, vocab: PieceVocabulary, stride: int = STRIDE_BYTES
    ):
        self._data, self._parts = _split_words_into_parts(words, vocab.adjacent)
        self._pieces = vocab
        self._stride = max(stride, vocab.longest)

    def log_likelihoods(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's probability, marginalized over all its segmentations."""
        part_log_probs = [
            section.log_likelihoods(log_weights) for _, section in self._sections()
        ]
        return segment_sums(np.concatenate(part_log_probs), self._parts)

    def expected_uses(self, log_weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, given the word frequencies in `counts`."""
        part_counts = np.repeat(counts, np.diff(self._parts))
        return sum(
            section.expected_uses(log_weights, part_counts[parts])
            for parts, section in self._sections()
        )

    def _sections(self) -> Iterator[tuple[slice, "_Parts | _LongPart"]]:
        boundaries = np.flatnonzero(self._data == ord(TEXT_TERMINATOR))
        is_long = np.diff(boundaries) > 4 * self._stride
        for start, end in pairwise(
            run_offsets(
                np.where(is_long, -boundaries[1:], boundaries[:-1] // SECTION_BYTES)
            )
        ):
            data = self._data[boundaries[start] : boundaries[end] + 1]
            section = (
                _LongPart(data, self._pieces, self._stride)
                if is_long[start]
                else _Parts(data, self._pieces)
            )
            yield slice(start, end), section


class _Parts:
    """Lattice edges for the terminator-delimited parts in `data`. No edge ends in a part's first `context` bytes.

    Edges are sorted by their target's offset within its part, so each step of the recurrence advances all parts by one
    byte. Node values may have a second axis to vectorize several recurrences.
    """

    def __init__(self, data: np.ndarray, vocab: PieceVocabulary, context: int = 0):
        # Node `i` is the boundary after `data[i]`. A part's first node follows the previous part's terminator.
        boundaries = np.flatnonzero(data == ord(TEXT_TERMINATOR))
        sizes = np.diff(boundaries) - 1 - context
        self._lasts = boundaries[1:] - 1
        self.nodes = len(data)

        by_depth = np.sort(
            concat_ranges(0, sizes) << 32
            | concat_ranges(boundaries[:-1] + 1 + context, sizes)
        )
        self._targets = by_depth & 0xFFFFFFFF
        self._steps = run_offsets(by_depth >> 32)

        matches = []
        in_degrees = np.zeros(len(by_depth), np.int64)
        active = np.arange(len(by_depth))
        positions = self._targets
        trie_nodes = np.zeros(len(by_depth), np.int64)
        while len(active):
            transitions = vocab.steps.find(trie_nodes << 8 | data.take(positions))
            valid = np.flatnonzero(
                (transitions >= 0) & (data.take(positions) != ord(TEXT_TERMINATOR))
            )
            active = active.take(valid)
            positions = positions.take(valid) - 1
            trie_nodes = transitions.take(valid) + 1
            piece_ids = vocab.spelled.take(trie_nodes - 1)
            terminals = np.flatnonzero(piece_ids >= 0)
            targets = active.take(terminals)
            matches.append(
                (
                    targets,
                    in_degrees.take(targets),
                    positions.take(terminals),
                    piece_ids.take(terminals),
                )
            )
            in_degrees[targets] += 1

        self._degrees = in_degrees
        self._edges = sizes_to_offsets(in_degrees)
        self.sources, self._pieces = np.empty((2, self._edges[-1]), np.int64)
        for targets, ranks, sources, piece_ids in matches:
            edges = self._edges.take(targets) + ranks
            self.sources[edges], self._pieces[edges] = sources, piece_ids

    def log_likelihoods(self, log_weights: np.ndarray) -> np.ndarray:
        return self.forward(log_weights, np.zeros(self.nodes))[self._lasts]

    def expected_uses(self, log_weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
        exit_counts = np.zeros(self.nodes)
        exit_counts[self._lasts] = counts
        return self.backward(
            log_weights, self.forward(log_weights, np.zeros(self.nodes)), exit_counts
        )

    def forward(self, log_weights: np.ndarray, log_alpha: np.ndarray) -> np.ndarray:
        """Fill `log_alpha` in place with forward log probabilities, given those of nodes with no incoming edges."""
        weights = self._weights(log_weights, log_alpha)
        for start, end in pairwise(self._steps):
            edges = slice(self._edges[start], self._edges[end])
            scores = log_alpha.take(self.sources[edges], 0) + weights[edges]
            log_alpha[self._targets[start:end]] = np.logaddexp.reduceat(
                scores, self._edges[start:end] - edges.start
            )
        return log_alpha

    def backward(
        self, log_weights: np.ndarray, log_alpha: np.ndarray, node_counts: np.ndarray
    ) -> np.ndarray:
        """Run the backward pass and return the expected count of each piece.

        `node_counts` initially holds the number of paths that exit at each node, and is updated in place.
        """
        edge_counts = log_alpha.take(self.sources, 0) + self._weights(
            log_weights, log_alpha
        )
        edge_counts = np.exp(
            edge_counts - log_alpha.take(self._targets, 0).repeat(self._degrees, 0)
        )
        for end, start in pairwise(self._steps[::-1]):
            edges = slice(self._edges[start], self._edges[end])
            edge_counts[edges] *= node_counts.take(self._targets[start:end], 0).repeat(
                self._degrees[start:end], 0
            )
            node_counts[self.sources[edges]] += edge_counts[edges]
        return np.bincount(
            self._pieces,
            edge_counts.reshape(len(edge_counts), -1).sum(1),
            len(log_weights),
        )

    def _weights(self, log_weights: np.ndarray, log_alpha: np.ndarray) -> np.ndarray:
        return log_weights.take(self._pieces).reshape(-1, *[1] * (log_alpha.ndim - 1))


class _LongPart:
    """A long unsplittable part, such as a run of one character, processed as a head followed by equal-sized strides.

    The recurrence depends on the text before a stride only through its state: the values of the last `vocab.longest`
    nodes.
    """

    def __init__(self, data: np.ndarray, vocab: PieceVocabulary, stride: int):
        raw, self._pieces = data[1:-1], vocab
        remainder = (len(raw) - vocab.longest) % stride
        self._head = _Parts(
            np.pad(
                raw[: remainder + vocab.longest],
                1,
                constant_values=ord(TEXT_TERMINATOR),
            ),
            vocab,
        )
        self._state = slice(-vocab.longest - 1, -1)
        strides = sliding_window_view(raw[remainder:], vocab.longest + stride)[::stride]
        self._batches = np.split(
            strides, range(_STRIDES_PER_BATCH, len(strides), _STRIDES_PER_BATCH)
        )

    def log_likelihoods(self, log_weights: np.ndarray) -> np.ndarray:
        return self._forward(log_weights)[1][-1][-1:]

    def expected_uses(self, log_weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
        head_log_alpha, states = self._forward(log_weights)
        piece_counts = np.zeros(len(log_weights))
        exit_counts = np.append(np.zeros(self._pieces.longest - 1), counts)
        for batch, state in reversed(list(zip(self._batches, states))):
            batch_counts, exit_counts = _StrideBatch(
                batch, self._pieces, log_weights
            ).backward(state, exit_counts)
            piece_counts += batch_counts
        node_counts = np.zeros(self._head.nodes)
        node_counts[self._state] = exit_counts
        return piece_counts + self._head.backward(
            log_weights, head_log_alpha, node_counts
        )

    def _forward(self, log_weights: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the head's forward log probabilities, and the states after the head and each batch of strides."""
        head_log_alpha = self._head.forward(log_weights, np.zeros(self._head.nodes))
        states = [head_log_alpha[self._state]]
        for batch in self._batches:
            states.append(
                _StrideBatch(batch, self._pieces, log_weights).states(states[-1])[-1]
            )
        return head_log_alpha, states


class _StrideBatch:
    """A batch of consecutive strides, one per row, each prefixed with the context bytes of its input state.

    The forward pass is vectorized over all distinct strides and every state node at which a path can enter. This yields
    a transition matrix per stride that maps its input state to its output state.
    """

    def __init__(
        self, rows: np.ndarray, vocab: PieceVocabulary, log_weights: np.ndarray
    ):
        stride_ids: dict[bytes, int] = {}
        self._which = [
            stride_ids.setdefault(row.tobytes(), len(stride_ids)) for row in rows
        ]
        self._parts = _Parts(
            np.frombuffer(TEXT_TERMINATOR.join([b"", *stride_ids, b""]), np.uint8),
            vocab,
            vocab.longest,
        )
        self._log_weights = log_weights
        self._longest = vocab.longest
        self._width = rows.shape[1] + 1

        first_entry = (self._parts.sources % self._width).min()
        self._entries = vocab.longest + 1 - first_entry
        self._forward = np.full((self._parts.nodes, self._entries), _LOG_ZERO)
        self._by_stride(self._forward)[:, first_entry : vocab.longest + 1] = np.where(
            np.eye(self._entries), 0, _LOG_ZERO
        )
        self._matrices = self._by_stride(
            self._parts.forward(log_weights, self._forward)
        )[:, -vocab.longest :]

    def states(self, initial_state: np.ndarray) -> list[np.ndarray]:
        """Return the state before each stride, followed by the final state."""
        states = [initial_state]
        for stride_id in self._which:
            states.append(
                np.logaddexp.reduce(
                    self._matrices[stride_id] + states[-1][-self._entries :], axis=1
                )
            )
        return states

    def backward(
        self, initial_state: np.ndarray, exit_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the expected piece counts and the initial state's exit counts, given those of the final state."""
        node_counts = np.zeros_like(self._forward)
        for stride_id, (in_state, out_state) in reversed(
            list(zip(self._which, pairwise(self.states(initial_state))))
        ):
            path_counts = exit_counts[:, None] * np.exp(
                self._matrices[stride_id]
                + in_state[-self._entries :]
                - out_state[:, None]
            )
            self._by_stride(node_counts)[stride_id, -self._longest :] += path_counts
            exit_counts = np.append(
                np.zeros(self._longest - self._entries), path_counts.sum(0)
            )
        return (
            self._parts.backward(self._log_weights, self._forward, node_counts),
            exit_counts,
        )

    def _by_stride(self, values: np.ndarray) -> np.ndarray:
        return values[:-1].reshape(-1, self._width, self._entries)


def _split_words_into_parts(
    words: pa.Array, adjacent: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte buffer of terminator-delimited parts, and each word's offset into the sequence of parts."""
    data = np.frombuffer(
        (TEXT_TERMINATOR + TextBuffer(words).raw).replace(
            TEXT_TERMINATOR, TEXT_TERMINATOR + b" "
        ),
        np.uint8,
    )[:-1]
    is_terminator = data == ord(TEXT_TERMINATOR)
    split_points = 1 + np.flatnonzero(
        ~(adjacent[data[:-1], data[1:]] | is_terminator[:-1] | is_terminator[1:])
    )
    return np.insert(data, split_points, ord(TEXT_TERMINATOR)), np.arange(
        len(words) + 1
    ) + np.searchsorted(split_points, np.flatnonzero(is_terminator))
