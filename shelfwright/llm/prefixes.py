"""Shingle sets, prefix-filter signatures and the exact Jaccard similarity join of one tile. Runs inside Spark tasks.

Tokens are sorted by ascending document frequency and partitioned into cells. Cells of rare tokens are indexed by
single token, and cells of frequent tokens by all combinations of 2 or 3 tokens, which are far more selective (Wang,
Xiao, Qin, Wang, Zhang and Ishikawa, "Local similarity search for unstructured text", 2016).

Two sets that share no combination from a cell of arity k have at most k - 1 of its tokens in common. Each signature
therefore has a miss count: the number of tokens another set must lack if this is their first shared signature. The
prefix includes every signature whose miss count the threshold allows, so the filter has no false negatives.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from shelfwright.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_list_array,
    ngram_hashes,
    mix64,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from shelfwright.llm.texts import NON_SPACE, TextBuffer, TokenizedWords

# A token's tier is the log2 of its document frequency. These are the minimum tiers at which tokens are indexed as
# pairs and as triples, respectively.
COMBINED_FROM_TIERS = (5, 10)
# Approximate cap on a set's tokens per cell. Tiers are hash-partitioned into cells to limit the combination count.
CELL_TOKENS = 6
# A tile's bitmap width, as a multiple of its average set size.
BITS_PER_TOKEN = 2

# Number of pairs per bitmap filter batch, sized to fit in the CPU cache.
_BOUND_PAIRS = 1 << 15


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit word shingle hashes as a flat array, with per-text offsets."""
    words = TokenizedWords(TextBuffer(texts), NON_SPACE)
    # Zero-pad each text so that one with fewer than `size` words yields a single shingle of all its words.
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], size - 1), 0)
    ngrams = ngram_hashes(padded, size)
    starts = words.offsets[:-1] + (size - 1) * np.arange(len(texts))
    counts = np.where(words.counts > 0, np.maximum(words.counts - size + 1, 1), 0)
    tokens = np.concatenate(
        [np.sort(ngrams[start : start + count]) for start, count in zip(starts, counts)]
    )
    distinct_idx = run_offsets(
        tokens, offsets_to_segment_ids(sizes_to_offsets(counts))
    )[:-1]
    return tokens.take(distinct_idx), np.searchsorted(
        distinct_idx, sizes_to_offsets(counts)
    )


def prefix_signatures(
    tokens: np.ndarray, tiers: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix signatures of a sorted set and the maximum match size (`reach`) of each.

    The maximum match size is the largest set size that can meet the threshold if that is the first shared signature.
    """
    size = len(tokens)
    min_match_size = -(-size * threshold.numerator // threshold.denominator)
    max_misses = size - min_match_size
    arities = 1 + np.searchsorted(COMBINED_FROM_TIERS, tiers, "right")

    # A pair matches at the partitioning level of its smaller set, so cover every level that set could have.
    parts, needs_fallback = [], False
    for level in range(
        (min_match_size // CELL_TOKENS).bit_length(),
        (size // CELL_TOKENS).bit_length() + 1,
    ):
        *part, coverage = _compute_cell_signatures(
            tokens, tiers, arities, level, max_misses
        )
        parts.append(part)
        needs_fallback |= coverage <= max_misses
    # Similar sets always share a combination unless both have cells that are too sparse. In that case, both also emit
    # a single-token prefix.
    if needs_fallback:
        parts.append(
            _compute_cell_signatures(tokens, tiers, np.ones(size, int), 0, max_misses)[
                :2
            ]
        )

    signatures, misses = map(np.concatenate, zip(*parts))
    order = np.lexsort((misses, signatures))
    first_idx = order[run_offsets(signatures[order])[:-1]]
    max_sizes = (size - misses[first_idx]) * (
        threshold.numerator + threshold.denominator
    ) // threshold.numerator - size
    return signatures[first_idx].view(np.int64), max_sizes


def _compute_cell_signatures(
    tokens: np.ndarray,
    tiers: np.ndarray,
    arities: np.ndarray,
    level: int,
    max_misses: int,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the signatures within `max_misses`, their miss counts, and an upper bound on any miss count."""
    order = np.argsort(tiers, kind="stable")
    tokens = tokens[order]
    tiers = tiers[order]
    arities = arities[order]
    cell_offsets = run_offsets(tiers, tokens >> 1 >> 63 - level)
    pos_in_cell = concat_ranges(0, np.diff(cell_offsets))
    combination_ends = np.flatnonzero(pos_in_cell >= arities - 1)

    # Build each combination backwards from its last token. Tier 0 tokens are unique to one text and emit no signature.
    idx = combination_ends[: max_misses + 1]
    misses = np.flatnonzero(tiers[idx] > 0)
    idx = idx[tiers[idx] > 0]
    partial_hashes, parts = tokens[idx], []
    for arity in range(1, len(COMBINED_FROM_TIERS) + 2):
        is_complete = arities[idx] == arity
        parts.append((partial_hashes[is_complete], misses[is_complete]))
        fanout = np.where(is_complete, 0, pos_in_cell[idx])
        idx = concat_ranges(idx - fanout, fanout)
        misses = np.repeat(misses, fanout)
        partial_hashes = mix64(
            np.repeat(partial_hashes, fanout) * GOLDEN_GAMMA + tokens[idx]
        )
    return *map(np.concatenate, zip(*parts)), len(combination_ends)


class Tile:
    """Similarity join over the sets of one or two blocks. With two, only cross-block pairs are compared.

    Pages generated from the same template nearly all share signatures, so pairs first go through a bitmap filter. Each
    set has a parity (XOR) bitmap of its tokens, and the Hamming distance between two bitmaps is a lower bound on the
    size of the sets' symmetric difference (Sandes, Teodoro and Melo, 2017). The bound is computed for all pairs as a
    matrix, and only the pairs that pass are verified.
    """

    def __init__(self, table: pa.Table, threshold: Fraction):
        self._threshold = threshold
        self._blocks = table["block"].to_numpy()
        self._room = table["room"].to_numpy()
        tokens, self._offsets = flatten_list_array(table["tokens"])
        self._sizes, set_ids = np.diff(self._offsets), offsets_to_segment_ids(
            self._offsets
        )
        self._tokens = pa.array(tokens).dictionary_encode().indices.to_numpy()
        token_counts = np.bincount(self._tokens)
        self._present = np.zeros(len(token_counts), np.int32)

        # A token unique to one set is always a difference and a token in every set never is, so neither needs a bit.
        self._unshared = segment_sums(
            (token_counts == 1)[self._tokens].astype(np.int64), self._offsets
        )
        needs_bit = (token_counts > 1) & (token_counts < len(self._sizes))
        token_idx = np.flatnonzero(needs_bit[self._tokens])
        n_words = (
            min(
                np.count_nonzero(needs_bit),
                BITS_PER_TOKEN * len(tokens) // len(self._sizes),
            )
            // 64
            + 1
        )
        bit_idx = (np.cumsum(needs_bit) % (64 * n_words))[self._tokens[token_idx]]
        self._bitmaps = np.zeros((n_words, len(self._sizes)), np.uint64)
        flat_idx = (bit_idx >> 6) * len(self._sizes) + set_ids[token_idx]
        np.bitwise_xor.at(
            self._bitmaps.ravel(),
            flat_idx,
            np.uint64(1) << (bit_idx & 63).astype(np.uint64),
        )

    def merged(self, components: np.ndarray) -> np.ndarray:
        """Merge the connected components of similar sets and return each set's component label.

        The hub, the set that tolerates the most differences (largest `room`), is probed first. After that, only sets
        outside its component are probed, since every missing edge involves one of them. Near-duplicates therefore
        cost one comparison each.
        """
        components, unvisited, hub = (
            components.copy(),
            np.ones(len(components), bool),
            np.argmax(self._room),
        )

        def merge_neighbors(probes: np.ndarray) -> None:
            for probe, candidate_mask in self._plausible(probes):
                if probe == hub or components[probe] != components[hub]:
                    unvisited[probe] = False
                    neighbors = self._similar(
                        probe,
                        candidate_mask & unvisited & (components != components[probe]),
                    )
                    components[np.isin(components, components[neighbors])] = components[
                        probe
                    ]

        merge_neighbors(np.array([hub]))
        merge_neighbors(np.flatnonzero(components != components[hub]))
        return components

    def link_counts(self, weights: np.ndarray) -> np.ndarray:
        """Return, for each set, the total weight of the sets similar to it."""
        counts = np.zeros(len(weights), np.int64)
        set_ids = np.arange(len(weights))
        for probe, candidate_mask in self._plausible(set_ids):
            neighbors = self._similar(probe, candidate_mask & (set_ids > probe))
            counts[neighbors] += weights[probe]
            counts[probe] += weights[neighbors].sum()
        return counts

    def _plausible(self, probes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each probe with a mask of the sets that pass the bitmap filter, skipping probes that have none."""
        diff_factor, size_factor = (
            self._threshold.denominator + np.array([1, -1]) * self._threshold.numerator
        )
        for block in np.unique(self._blocks[probes]):
            rows, in_other_block = (
                probes[self._blocks[probes] == block],
                self._blocks != block,
            )
            targets = (
                np.flatnonzero(in_other_block)
                if in_other_block.any()
                else np.arange(len(in_other_block))
            )
            batch_size = max(_BOUND_PAIRS // len(targets), 1)
            for batch in (
                rows[start : start + batch_size, None]
                for start in range(0, len(rows), batch_size)
            ):
                min_diff = self._unshared[batch] + self._unshared[targets]
                for word in self._bitmaps:
                    min_diff += np.bitwise_count(word[batch] ^ word[targets])
                min_diff = np.maximum(
                    min_diff, abs(self._sizes[batch] - self._sizes[targets])
                )
                passes = np.zeros((len(batch), len(in_other_block)), bool)
                passes[:, targets] = (
                    min_diff * diff_factor
                    <= (self._sizes[batch] + self._sizes[targets]) * size_factor
                )
                passes[np.arange(len(batch)), batch[:, 0]] = False
                yield from (
                    (batch[i, 0], passes[i]) for i in np.flatnonzero(passes.any(1))
                )

    def _similar(self, probe: int, candidate_mask: np.ndarray) -> np.ndarray:
        """Return the indices of the candidates whose exact Jaccard similarity to the probe meets the threshold."""
        candidates = np.flatnonzero(candidate_mask)
        sizes = self._sizes
        tokens = self._tokens[self._offsets[probe] : self._offsets[probe + 1]]
        self._present[tokens] = 1
        in_probe = self._present[
            self._tokens[concat_ranges(self._offsets[candidates], sizes[candidates])]
        ]
        self._present[tokens] = 0
        intersection = np.add.reduceat(
            in_probe, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        union = sizes[probe] + sizes[candidates] - intersection
        return candidates[
            intersection * self._threshold.denominator
            >= union * self._threshold.numerator
        ]
