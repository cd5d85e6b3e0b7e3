"""Fingerprint documents with closed syncmers (Edgar, "Syncmers are more sensitive than minimizers", 2021).

A k-mer, here k bytes of UTF-8, is a closed syncmer if its first or last s-mer has the minimum hash. Selection depends
only on the k-mer itself, so an edit never moves the surrounding anchors. About 2 in `k - s + 1` k-mers are selected,
and they are never more than `k - s` bytes apart.

A fingerprint is a Base64 string with one five-byte record per anchor: a 32-bit k-mer hash and the gap from the previous
anchor. In repetitive text nearly every k-mer can be a syncmer, so a run that repeats earlier records is compressed to
a single back-reference record with a gap of 0. Short texts have few or no anchors, so their fingerprints also include
fine-grained anchors from much shorter k-mers, after a "." separator.

Computing and comparing fingerprints each take a single pass with no shuffle.
"""

from base64 import b64decode, b64encode
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.arrays import (
    GOLDEN_GAMMA,
    split_runs,
    mix64,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
    sliding_min,
    to_struct_list_array,
)
from shelfwright.llm.tasks import ID_COLUMNS, Columns, annotate, sanitize_text
from shelfwright.llm.texts import TextBuffer, uint64_windows

KMER_BYTES = 32
SMER_BYTES = 8
# Texts of up to SHORT_KMERS * k bytes are short and also get fine-grained anchors, using the (k, s) in FINE_SIZES.
SHORT_KMERS = 6
FINE_SIZES = (5, 2)

_RECORD_DTYPE = np.dtype([("hash", "<u4"), ("gap", "u1")])
_BLOCK_BYTES = 1 << 18
# Maximum run length and back-reference distance, in records. A run record packs both into its hash field.
_RUN_LIMIT = 0xFFFF


def add_fingerprints(
    docs: DataFrame,
    columns: Mapping[str, str] | None = None,
    k: int = KMER_BYTES,
    s: int = SMER_BYTES,
    keep: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Add a `fingerprint` column for `text`, or one per entry of `columns`, which maps output names to text columns.

    Equal texts have equal fingerprints. An empty text has an empty fingerprint, and a text too short to have a syncmer
    gets one anchor that hashes the whole text. With the defaults, a long text's fingerprint is just over half its size.
    """
    if not (1 <= s <= 8 and s < k <= 255 + s):
        raise ValueError("An s-mer must have 1 to 8 bytes, and a k-mer 1 to 255 more.")
    columns = columns or {"fingerprint": "text"}

    def compute_fingerprints(*texts: pa.Array) -> Columns:
        return [_encode_with_fine_anchors(column, k, s) for column in texts]

    schema = ", ".join(f"{name} string" for name in columns)
    return annotate(
        docs,
        compute_fingerprints,
        schema,
        keep,
        [sanitize_text(text) for text in columns.values()],
        _BLOCK_BYTES,
    )


def add_similarity(
    pairs: DataFrame,
    columns: Mapping[str, tuple[str, str]],
    keep: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Add similarity scores from 0 to 1. `columns` maps each output name to a pair of fingerprint columns.

    The score is the fraction of anchors in both texts that match. An anchor matches if the other text contains it and
    a neighbouring anchor at the same distance, so a moved passage still matches but a stock phrase rarely does.
    Equal fingerprints score 1, even when empty. A null fingerprint is treated as empty.

    A common substring of `3 * k - 2 * s` bytes always matches. Two short texts are compared by their fine-grained
    anchors, for which this threshold is 11 bytes; texts that share less may score 0.
    """
    input_columns = list(
        dict.fromkeys(name for pair in columns.values() for name in pair)
    )

    def score_pairs(*fingerprints: pa.Array) -> Columns:
        parsed = dict(zip(input_columns, map(_parse_fingerprints, fingerprints)))
        scores = []
        for (left, fine_left), (right, fine_right) in (
            map(parsed.get, pair) for pair in columns.values()
        ):
            both_short = np.diff(fine_left.offsets) * np.diff(fine_right.offsets) > 0
            scores.append(
                np.where(
                    both_short,
                    _compute_similarity(fine_left, fine_right),
                    _compute_similarity(left, right),
                )
            )
        return scores

    schema = ", ".join(f"{name} double" for name in columns)
    return annotate(
        pairs,
        score_pairs,
        schema,
        keep,
        [F.col(name) for name in input_columns],
        _BLOCK_BYTES,
    )


def explode_anchors(
    fingerprints: DataFrame, keep: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Explode `fingerprint` into `(anchor, position)` rows for indexing or joining. Positions are byte offsets."""

    def decode_anchors(column: pa.Array) -> Columns:
        anchors, _ = _parse_fingerprints(column)
        rows = offsets_to_segment_ids(anchors.offsets)
        cumulative_gaps = sizes_to_offsets(anchors.gaps)
        positions = cumulative_gaps[1:] - cumulative_gaps[anchors.offsets[rows]]
        return [
            to_struct_list_array(
                rows, len(column), anchor=anchors.hashes, position=positions
            )
        ]

    schema = "anchors array<struct<anchor: bigint, position: bigint>>"
    with_anchors = annotate(
        fingerprints, decode_anchors, schema, keep, [F.col("fingerprint")]
    )
    return with_anchors.select("*", F.inline("anchors")).drop("anchors")


def _encode_with_fine_anchors(column: pa.Array, k: int, s: int) -> list[bytes]:
    texts = TextBuffer(column)
    fingerprints = _encode_fingerprints(texts, k, s)
    short_rows = np.flatnonzero((texts.sizes > 0) & (texts.sizes <= SHORT_KMERS * k))
    if len(short_rows):
        for row, fine in zip(
            short_rows,
            _encode_fingerprints(TextBuffer(column.take(short_rows)), *FINE_SIZES),
        ):
            fingerprints[row] += b"." + fine
    return fingerprints


def _encode_fingerprints(texts: TextBuffer, k: int, s: int) -> list[bytes]:
    syncmers = [
        _find_closed_syncmers(stride, start, k, s)
        for start, stride in texts.strides(k - 1)
    ]
    positions, hashes = map(np.concatenate, zip(*syncmers))
    rows = offsets_to_segment_ids(np.searchsorted(positions, texts.offsets))
    positions -= texts.offsets[rows]
    in_bounds = positions + k <= texts.sizes[rows]
    positions = positions[in_bounds]
    rows = rows[in_bounds]

    records = np.empty(len(rows), _RECORD_DTYPE)
    records["hash"] = hashes[in_bounds]
    records["gap"] = np.where(
        np.diff(rows, prepend=-1), positions, np.diff(positions, prepend=0)
    )
    encoded = []
    for row, (start, end) in enumerate(
        pairwise(np.searchsorted(rows, np.arange(len(texts) + 1)))
    ):
        row_records = records[start:end]
        if start == end and texts.sizes[row]:
            text_hash = xxhash.xxh32_intdigest(
                texts.raw[texts.offsets[row] : texts.offsets[row + 1] - 1]
            )
            row_records = np.array([(text_hash, 0)], _RECORD_DTYPE)
        # Run-length encoding is only worthwhile when a text has over 25% more anchors than expected.
        is_dense = len(row_records) * (k - s + 1) > 2.5 * texts.sizes[row]
        encoded.append(
            b64encode(
                (_run_length_encode(row_records) if is_dense else row_records).tobytes()
            )
        )
    return encoded


def _run_length_encode(records: np.ndarray) -> np.ndarray:
    """Replace each run of records whose previous occurrences have the same lag with one back-reference record."""
    values = records["hash"].astype(np.int64) << 8 | records["gap"]
    order = np.argsort(values, kind="stable")
    lags = np.zeros(len(values), np.int64)
    lags[order[1:]] = np.diff(order) * (np.diff(values[order]) == 0)
    runs = run_offsets(lags)
    compressible = np.flatnonzero(
        (np.diff(runs) > 1) & (lags[runs[:-1]] > 0) & (lags[runs[:-1]] <= _RUN_LIMIT)
    )
    _, starts, sizes = split_runs(
        runs[compressible], np.diff(runs)[compressible], _RUN_LIMIT
    )
    packed = records.copy()
    packed["hash"][starts], packed["gap"][starts] = sizes << 16 | lags[starts], 0
    return np.delete(packed, concat_ranges(starts + 1, sizes - 1))


def _run_length_decode(
    records: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records and offsets with all runs expanded. A fingerprint's first record is never a run."""
    is_run = np.append(records["gap"] == 0, False)
    is_run[offsets] = False
    if not is_run.any():
        return records, offsets
    sizes = np.where(is_run[:-1], records["hash"] >> 16, 1)
    sources = np.arange(sizes.sum(dtype=np.int64)) - np.repeat(
        (records["hash"] & _RUN_LIMIT) * is_run[:-1], sizes
    )
    while not np.array_equal(resolved := sources[sources], sources):
        sources = resolved
    return np.repeat(records, sizes)[sources], sizes_to_offsets(sizes)[offsets]


def _find_closed_syncmers(
    raw: bytes, start: int, k: int, s: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions, offset by `start`, and hashes of the closed syncmers in a buffer."""
    words64 = uint64_windows(raw).copy()
    smer_hashes = (
        (words64[: max(len(raw) - s + 1, 0)] & (1 << 8 * s) - 1) * GOLDEN_GAMMA >> 32
    ).astype(np.uint32)
    min_hashes = sliding_min(smer_hashes, k - s + 1)
    positions = np.flatnonzero(
        (min_hashes == smer_hashes[: len(min_hashes)])
        | (min_hashes == smer_hashes[k - s :])
    )
    hashes = np.zeros(len(positions), np.uint64)
    for shift in range(0, k, 8):
        hashes = mix64(
            hashes
            + (words64.take(positions + shift) & (1 << 8 * min(8, k - shift)) - 1)
        )
    return start + positions, hashes.astype(np.uint32)


@dataclass(frozen=True)
class _AnchorIndex:
    """The anchors of a block of fingerprints, with an inverted index of their links.

    A link is a pair of consecutive anchors and the gap between them; a text's only anchor is a link by itself.
    `links` holds the sorted distinct keys, each packing a row index and a link hash. `firsts` holds the index of each
    occurrence's first anchor, grouped by link and in text order within each group. `runs` holds the group offsets.
    """

    offsets: np.ndarray
    hashes: np.ndarray
    gaps: np.ndarray
    links: np.ndarray
    runs: np.ndarray
    firsts: np.ndarray

    def covered(self, link_indices: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Count the anchors per row covered by the first `counts` occurrences of the links at `link_indices`."""
        first_anchors = self.firsts[concat_ranges(self.runs[link_indices], counts)]
        has_next = np.repeat(np.diff(self.offsets) > 1, np.diff(self.offsets))
        is_covered = np.zeros(len(self.hashes), np.int64)
        is_covered[first_anchors] = is_covered[
            first_anchors + has_next[first_anchors]
        ] = 1
        return segment_sums(is_covered, self.offsets)


def _parse_fingerprints(column: pa.Array) -> tuple[_AnchorIndex, _AnchorIndex]:
    """Parse a block of fingerprints into indexes of their regular and fine-grained anchors."""
    regular, _, fine = zip(
        *(
            (text or b"").partition(b".")
            for text in column.cast(pa.large_binary()).to_pylist()
        )
    )
    return _build_anchor_index(regular), _build_anchor_index(fine)


def _build_anchor_index(encoded: Sequence[bytes]) -> _AnchorIndex:
    decoded = list(map(b64decode, encoded))
    offsets = sizes_to_offsets([len(raw) // _RECORD_DTYPE.itemsize for raw in decoded])
    records, offsets = _run_length_decode(
        np.frombuffer(b"".join(decoded), _RECORD_DTYPE), offsets
    )
    hashes = records["hash"].astype(np.uint64)
    gaps = records["gap"].astype(np.uint64)
    rows = offsets_to_segment_ids(offsets)

    has_next = np.diff(rows, append=-1) == 0
    first_anchors = np.flatnonzero(has_next | (np.diff(offsets) == 1)[rows])
    link_hashes = mix64(
        hashes * GOLDEN_GAMMA + np.roll(hashes << 8 | gaps, -1) * has_next
    )
    links = (rows << 48 | (link_hashes >> 16).view(np.int64))[first_anchors]
    order = np.argsort(links, kind="stable")
    runs = run_offsets(links[order])
    return _AnchorIndex(
        offsets,
        hashes.view(np.int64),
        gaps,
        links[order[runs[:-1]]],
        runs,
        first_anchors[order],
    )


def _compute_similarity(left: _AnchorIndex, right: _AnchorIndex) -> np.ndarray:
    insertion_points = np.searchsorted(right.links, left.links)
    left_matches = np.flatnonzero(
        np.append(right.links, -1)[insertion_points] == left.links
    )
    right_matches = insertion_points[left_matches]
    counts = np.minimum(
        np.diff(left.runs)[left_matches], np.diff(right.runs)[right_matches]
    )
    total = np.diff(left.offsets) + np.diff(right.offsets)
    return np.where(
        total > 0,
        (left.covered(left_matches, counts) + right.covered(right_matches, counts))
        / total.clip(min=1),
        1.0,
    )
