"""Streaming, constant-memory encoder and decoder for byte-level BPE. Both run inside Spark tasks.

The encoder reads arbitrarily split chunks of UTF-8, with `TEXT_TERMINATOR` after each text. It emits a token as soon as
later input cannot change it: at the end of a word, or once its distance from the end of the input reaches the merge
list's lookahead (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).
"""

import codecs
import heapq
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import pre_tokenizers

from shelfwright.llm.arrays import KeyHashTable, sizes_to_offsets, concat_ranges
from shelfwright.llm.texts import TEXT_TERMINATOR, to_binary_array

# Words up to this size are merged in vectorised rounds, one merge per word per round. Longer words use a heap.
SHORT_WORD_BYTES = 96

_LETTER, _NUMBER, _SPACE, _OTHER, _SPECIAL, _UNSEEN = range(6)
_CONTRACTION = re.compile(rb"'(?:[stmd]|re|ve|ll)")


def compute_lookahead(merges: Sequence[tuple[bytes, bytes]]) -> int:
    """Return the maximum number of trailing bytes of a partial word whose tokens can change with more input.

    Consider applying the merges in order to a word and to an extension of it, tracking the frontier up to which their
    tokens agree. A merge `(a, b)` shifts the frontier left by `len(a)`, and only if `b` starts there. After that, the
    token at the frontier is `a`, or `a` extended by merges on its right. The lookahead is the longest chain of shifts.
    """
    rank_by_token = {left + right: rank for rank, (left, right) in enumerate(merges)}
    shifts: dict[bytes, int] = {}
    for rank, (left, right) in enumerate(merges):
        if (
            rank_by_token[left + right] != rank
            or max(rank_by_token.get(left, -1), rank_by_token.get(right, -1)) > rank
        ):
            raise ValueError(
                "Each token must be made by one merge, which comes before those that use it."
            )
        prior_shift = shifts.get(right, 0)
        while right in rank_by_token:
            right = merges[rank_by_token[right]][0]
            prior_shift = max(prior_shift, shifts.get(right, 0))
        shifts[left] = max(shifts.get(left, 0), prior_shift + len(left))
    return max(shifts.values(), default=0)


class Vocabulary:
    """BPE vocabulary: tokens by id, merges by rank, and special tokens, which take precedence when matching.

    `end_id` is the highest id plus one and marks the end of a text in the encoder's output.
    """

    def __init__(
        self,
        ids: dict[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: dict[bytes, int],
    ):
        id_to_token = {
            token_id: token
            for token, token_id in [*ids.items(), *special_tokens.items()]
        }
        self.end_id = max(id_to_token) + 1
        self.specials = special_tokens | {TEXT_TERMINATOR: self.end_id}
        self.tokens = pa.array(
            [id_to_token.get(token_id, b"") for token_id in range(self.end_id)],
            pa.large_binary(),
        )
        self.sizes = np.append(
            pc.binary_length(self.tokens).to_numpy(), len(TEXT_TERMINATOR)
        )
        self.byte_ids = np.array([ids[bytes([byte])] for byte in range(256)])
        self.pairs = KeyHashTable(
            np.array([ids[left] << 32 | ids[right] for left, right in merges])
        )
        self.merged = np.array([ids[left + right] for left, right in merges], np.int64)
        self.lookahead = max(compute_lookahead(merges), *map(len, self.specials))


class Encoder:
    """Encodes a byte stream into token ids, buffering at most the lookahead plus one token between chunks."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._splitter = _WordSplitter(list(vocabulary.specials))
        self._ranks: dict[int, int] = {}
        self.held = b""

    def feed(self, chunk: bytes) -> np.ndarray:
        """Consume a chunk and return the token ids that are now final. `TEXT_TERMINATOR` flushes the buffer."""
        resolved_bytes, starts = self._splitter.feed(chunk)
        raw = self.held + resolved_bytes
        if not resolved_bytes:
            return np.empty(0, np.int32)
        starts = np.append(0, starts + len(self.held)) if self.held else starts
        ids = self._encode_words(to_binary_array(raw, np.append(starts, len(raw))))

        lookahead = self._vocabulary.lookahead
        num_unstable_bytes = (
            0
            if raw.endswith(TEXT_TERMINATOR)
            else min(len(raw) - starts[-1], lookahead)
        )
        suffix_sizes = sizes_to_offsets(self._vocabulary.sizes[ids[::-1][:lookahead]])
        num_pending_tokens = np.searchsorted(suffix_sizes, num_unstable_bytes)
        self.held = raw[len(raw) - suffix_sizes[num_pending_tokens] :]
        return ids[: len(ids) - num_pending_tokens]

    def _encode_words(self, words: pa.Array) -> np.ndarray:
        """Encode words, merging each distinct word once. `token_ids` stores each token at its first byte's offset."""
        vocabulary = self._vocabulary
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary
        offsets = np.frombuffer(distinct.buffers()[1], np.int64, len(distinct) + 1)
        symbols = vocabulary.byte_ids.take(
            np.frombuffer(distinct.buffers()[2], np.uint8, offsets[-1])
        )
        starts, sizes = offsets[:-1], np.diff(offsets)
        token_ids = np.full(len(symbols), -1, np.int32)

        special_idx = (
            pc.index_in(distinct, pa.array(vocabulary.specials, distinct.type))
            .fill_null(-1)
            .to_numpy()
        )
        token_ids[starts[special_idx >= 0]] = np.array(
            list(vocabulary.specials.values())
        )[special_idx[special_idx >= 0]]
        is_short = (special_idx < 0) & (sizes <= SHORT_WORD_BYTES)
        self._merge_short(
            symbols,
            concat_ranges(starts[is_short], sizes[is_short]),
            sizes[is_short],
            token_ids,
        )
        for word_idx in np.flatnonzero((special_idx < 0) & ~is_short):
            span = slice(offsets[word_idx], offsets[word_idx + 1])
            token_ids[span] = self._merge_long(symbols[span].tolist())

        positions = np.flatnonzero(token_ids >= 0)
        token_offsets = np.searchsorted(positions, offsets)
        indices = encoded.indices.to_numpy().astype(np.int64)
        return token_ids.take(positions).take(
            concat_ranges(
                token_offsets.take(indices), np.diff(token_offsets).take(indices)
            )
        )

    def _merge_short(
        self,
        symbols: np.ndarray,
        positions: np.ndarray,
        sizes: np.ndarray,
        token_ids: np.ndarray,
    ) -> None:
        """Apply each word's leftmost lowest-rank merge per round, writing finished words to `token_ids`."""
        merged_ids = self._vocabulary.merged
        no_merge_rank = len(self._vocabulary.merged)

        def get_ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            pair_ranks = self._vocabulary.pairs.find(
                symbols.take(left) << 32 | symbols.take(right)
            )
            return np.where(pair_ranks < 0, no_merge_rank, pair_ranks)

        ranks = get_ranks(positions, np.roll(positions, -1))
        while len(sizes):
            offsets = sizes_to_offsets(sizes)
            ranks[offsets[1:] - 1] = no_merge_rank
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            has_merge = best >> 32 < no_merge_rank
            is_active = np.repeat(has_merge, sizes)
            finished = positions[~is_active]
            token_ids[finished] = symbols.take(finished)

            merge_idx = best[has_merge] & 0xFFFFFFFF
            merge_positions = positions.take(merge_idx)
            symbols[merge_positions] = merged_ids.take(ranks.take(merge_idx))
            ranks[merge_idx - 1] = get_ranks(
                positions.take(merge_idx - 1), merge_positions
            )
            ranks[merge_idx] = get_ranks(
                merge_positions, positions.take(merge_idx + 2, mode="clip")
            )
            is_active[merge_idx + 1] = False
            remaining = np.flatnonzero(is_active)
            positions = positions.take(remaining)
            ranks = ranks.take(remaining)
            sizes = sizes[has_merge] - 1

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Apply merges to one word using a heap and a linked list. Symbols consumed by a merge are set to -1."""
        if not self._ranks:
            self._ranks = {
                pair: rank
                for rank, pair in enumerate(self._vocabulary.pairs.keys[:-1].tolist())
            }
        size, heap = len(symbols), []
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))

        def get_rank(i: int) -> int | None:
            return (
                self._ranks.get(symbols[i] << 32 | symbols[next_pos[i]])
                if i >= 0 and next_pos[i] < size
                else None
            )

        def push_candidate(i: int) -> None:
            if (rank := get_rank(i)) is not None:
                heapq.heappush(heap, rank << 32 | i)

        for i in range(size):
            push_candidate(i)
        while heap:
            rank, i = divmod(heapq.heappop(heap), 1 << 32)
            if get_rank(i) == rank:
                symbols[i], symbols[next_pos[i]] = (
                    int(self._vocabulary.merged[rank]),
                    -1,
                )
                next_pos[i] = next_pos[next_pos[i]]
                prev_pos[next_pos[i]] = i
                push_candidate(prev_pos[i])
                push_candidate(i)
        return symbols


class Decoder:
    """Decodes a stream of token ids into text, buffering at most three bytes of an incomplete UTF-8 sequence."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokens = vocabulary.tokens
        self._utf8 = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: np.ndarray, final: bool = False) -> str:
        """Return the characters completed by `ids`. Unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
        tokens = self._tokens.take(ids[(ids >= 0) & (ids < len(self._tokens))])
        _, offsets, data = tokens.buffers()
        size = np.frombuffer(offsets, np.int64)[len(tokens)]
        return self._utf8.decode(data[:size].to_pybytes() if size else b"", final)


class _WordSplitter:
    """Streaming pre-tokenizer that finds word boundaries in bytes. Merges never cross a word boundary.

    A word is a special token, an English contraction, a run of whitespace, or a run of letters, of numbers or of other
    characters with an optional leading space. A boundary depends only on a few bytes on either side, so that context
    window is the only state needed.
    """

    def __init__(self, special_tokens: list[bytes]):
        self._specials = special_tokens
        self._margin = 8 + max(map(len, special_tokens))
        self._context = TEXT_TERMINATOR
        self._waiting = b""
        self._probe = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._ascii_kinds = bytes(
            self._kind_of(byte) if byte < 128 else _OTHER for byte in range(256)
        )
        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)

    def feed(self, chunk: bytes) -> tuple[bytes, np.ndarray]:
        """Consume a chunk and return the bytes whose boundaries are now final, with their word start offsets."""
        raw = self._context + self._waiting + chunk
        start = len(self._context)
        end = max(start, len(raw) - self._margin, raw.rfind(TEXT_TERMINATOR) + 1)
        self._context, self._waiting = raw[max(0, end - self._margin) : end], raw[end:]
        return raw[start:end], np.flatnonzero(self._starts(raw + bytes(4))[start:end])

    def _starts(self, raw: bytes) -> np.ndarray:
        data = np.frombuffer(raw, np.uint8)
        categories = self._kinds_by_byte(raw)
        special_spans = [
            match.span()
            for token in self._specials
            for match in re.finditer(re.escape(token), raw)
        ]
        for start, end in special_spans:
            categories[start:end] = _SPECIAL
        is_start = np.append(True, categories[1:] != categories[:-1])
        is_start[[start for start, _ in special_spans]] = True

        # Split off the last whitespace character before other text, and attach it to that text if it is a plain space.
        last_spaces = np.flatnonzero(
            (categories[:-1] == _SPACE) & is_start[1:] & (categories[1:] != _SPECIAL)
        )
        is_start[last_spaces + 1] = data.take(last_spaces) != ord(" ")
        for _ in range(2):
            last_spaces -= data.take(last_spaces) >> 6 == 2
        is_start[last_spaces] = True

        for match in _CONTRACTION.finditer(raw):
            start, end = match.span()
            if is_start[start] and _SPECIAL not in categories[start:end].tolist():
                is_start[start + 1], is_start[end] = False, True
        return is_start

    def _kinds_by_byte(self, raw: bytes) -> np.ndarray:
        data = np.frombuffer(raw, np.uint8)
        categories = np.frombuffer(raw.translate(self._ascii_kinds), np.uint8).copy()
        lead_positions = np.flatnonzero(data >= 0xC0)
        for size, marker in ((2, 0b110), (3, 0b1110), (4, 0b11110)):
            positions = lead_positions[data.take(lead_positions) >> 7 - size == marker]
            code_points = data.take(positions).astype(np.int64) & 0x7F >> size
            for offset in range(1, size):
                code_points = code_points << 6 | data.take(positions + offset) & 0x3F
            for code_point in set(
                code_points[self._kinds.take(code_points) == _UNSEEN].tolist()
            ):
                self._kinds[code_point] = self._kind_of(code_point)
            categories[positions[:, None] + np.arange(size)] = self._kinds.take(
                code_points
            )[:, None]
        return categories

    def _kind_of(self, code_point: int) -> int:
        """Classify a code point with `tokenizers`, whose Unicode version defines the format and is not Python's."""
        for category, example in ((_LETTER, "a"), (_NUMBER, "1"), (_SPACE, "\t")):
            if len(self._probe(example + chr(code_point))) == 1:
                return category
        return _OTHER
