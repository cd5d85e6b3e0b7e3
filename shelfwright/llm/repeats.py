"""Exact substring deduplication: remove every repeated passage in a corpus using suffix arrays (Lee et al.,
"Deduplicating training data makes language models better", 2022).

A window is a substring of `length` bytes. Merging the suffix arrays of arbitrary shards would require comparing all
pairs of shards, so the data is sharded by content instead:

1. A window's anchor is the minimum hash of its shorter k-grams (its minimizer), so equal windows have equal anchors. A
   piece is a run of windows with the same anchor. Pieces with a unique anchor have no repeated windows and are skipped.
2. Pieces are deduplicated, then partitioned by anchor into evenly sized shards.
3. Each shard builds its suffix array and LCP array. Adjacent suffixes that share `length` bytes are repeats.
4. The pieces of a skewed anchor, such as one at the edge of boilerplate, are salted across many shards. Those shards
   emit their windows in suffix order, and the sorted runs are merged by binary search.

Anchor and window hashes only route the work. A window is removed only if it matches another byte for byte, or if its
whole text or piece has the same cryptographic digest as another.

Full texts are shuffled once, to group exact duplicates. They are stored in buckets matching that shuffle, so later
joins shuffle only the pieces and spans.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.arrays import (
    GOLDEN_GAMMA,
    split_runs,
    flatten_list_array,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    sliding_min,
    count_values,
)
from shelfwright.llm.steps import CheckpointWorkspace, merge_spans
from shelfwright.llm.suffix_arrays import (
    build_lcp_array,
    find_duplicates_across_runs,
    build_suffix_array,
)
from shelfwright.llm.tasks import (
    ID_COLUMNS,
    Columns,
    annotate,
    passthrough_columns,
    map_blocks,
    map_groups,
    pack_by_key,
    text_digest,
    sanitize_text,
)
from shelfwright.llm.texts import STRIDE_BYTES, TextBuffer, uint64_windows
from shelfwright.primitives.frames import lookup_join

REPEAT_BYTES = 200
SHARD_BYTES = 1 << 19

_SPAN_SCHEMA = "node bigint, start bigint, end bigint"
# Merging needs far less memory per byte than suffix sorting, so each merge group holds this many shards' worth of bytes.
_MERGE_SHARDS = 16
# Suffix sorting costs far more per byte than Spark assumes when sizing shuffle partitions, so target smaller tasks.
_TASK_BYTES = 8 * SHARD_BYTES


def find_repeats(
    docs: DataFrame,
    length: int = REPEAT_BYTES,
    shard_bytes: int = SHARD_BYTES,
    keep: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Add `spans`, the maximal byte ranges `(start, end)` covered by windows that also occur elsewhere.

    The other occurrence may be in the same text, even overlapping, or in a duplicate row. All occurrences are marked,
    including the first. Windows never cross text boundaries, so a text shorter than `length` has no spans.
    `shard_bytes` affects performance only.
    """
    return _unpack_columns(
        _rows_with_spans(docs, length, shard_bytes, _pack_columns(keep, "spans")),
        "spans",
    )


def remove_repeats(
    docs: DataFrame,
    length: int = REPEAT_BYTES,
    shard_bytes: int = SHARD_BYTES,
    keep: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Add `spans`, as in `find_repeats`, and `kept`, the bytes outside them. A span may split a multibyte character."""

    def remove_spans(spans: pa.Array, texts: pa.Array) -> Columns:
        cleaned = texts.cast(pa.binary()).to_pylist()
        for row, row_spans in enumerate(spans.to_pylist()):
            bounds = [
                0,
                *(
                    bound
                    for span in row_spans
                    for bound in (span["start"], span["end"])
                ),
                None,
            ]
            cleaned[row] = b"".join(
                cleaned[row][start:end]
                for start, end in zip(bounds[0::2], bounds[1::2])
            )
        return [spans, cleaned]

    spans_df = _rows_with_spans(
        docs, length, shard_bytes, _pack_columns(keep, "spans", "kept")
    )
    schema = "spans array<struct<start: bigint, end: bigint>>, kept binary"
    return _unpack_columns(
        annotate(
            spans_df, remove_spans, schema, ["row"], [F.col("spans"), F.col("text")]
        ),
        "spans",
        "kept",
    )


def _pack_columns(keep: Sequence[str], *output_columns: str) -> Column:
    """Pack the `keep` columns into a `row` struct, with a placeholder field since Parquet cannot store empty structs."""
    return F.struct(
        F.lit(True).alias("_row"), *passthrough_columns(keep, ["_row", *output_columns])
    ).alias("row")


def _unpack_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    return df.select("row.*", *output_columns).drop("_row")


def _rows_with_spans(
    docs: DataFrame, length: int, shard_bytes: int, row_struct: Column
) -> DataFrame:
    """Return `(row, spans, text)` for each document. `text` is empty for exact duplicates that are removed in full."""
    if length < 8:
        raise ValueError("A repeat must be at least 8 bytes long.")
    rows = docs.select(
        row_struct, text_digest().alias("digest"), sanitize_text().alias("text")
    )
    agg_exprs = ["count(*) AS copies", "first(row) AS row", "first(text) AS text"]
    distinct = (
        rows.groupBy("digest")
        .agg(*map(F.expr, agg_exprs))
        .withColumn("node", F.monotonically_increasing_id())
    )
    with CheckpointWorkspace(docs.sparkSession) as workspace:
        texts = workspace.publish_bucketed(distinct, "digest")
        spans = workspace.publish(
            _find_repeated_spans(texts, length, shard_bytes, workspace)
        )

    # Only unique texts use the bucketed join, because a large group of duplicates would skew its bucket.
    unique = (
        texts.filter("copies = 1")
        .join(spans.hint("merge"), "digest", "left")
        .select("row", "spans", "text")
    )
    is_short = f"octet_length(text) < {length}"
    duplicate_spans = texts.filter("copies > 1").selectExpr(
        "digest",
        f"if({is_short}, NULL, array(struct(0L AS start, bigint(octet_length(text)) AS end))) AS spans",
        f"if({is_short}, text, '') AS rest",
    )
    duplicates = lookup_join(
        rows.drop("text"), duplicate_spans, "digest", "inner"
    ).selectExpr("row", "spans", "rest AS text")
    return unique.unionByName(duplicates).withColumn(
        "spans", F.expr("coalesce(spans, array())")
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, shard_bytes: int, workspace: CheckpointWorkspace
) -> DataFrame:
    """Return `(digest, spans)` for each distinct text with a window that repeats in the same or another text."""
    anchors = workspace.store(
        _compute_anchors(texts.filter(F.octet_length("text") >= length), length)
    )
    pieces = workspace.store(
        _extract_pieces(texts, workspace.store(_find_shared_anchors(anchors)), length)
    )
    by_content = pieces.groupBy("anchor", "content").agg(
        F.expr("count(*) AS copies"), F.expr("first(struct(node, start, bytes)) AS one")
    )
    distinct = workspace.store(
        by_content.select("anchor", "content", "copies", "one.*")
    )
    duplicates = lookup_join(
        pieces, distinct.filter("copies > 1").select("content"), "content", "left_semi"
    )
    spans = _compare_pieces(distinct, length, shard_bytes, workspace).union(
        duplicates.select("node", "start", "end")
    )
    return merge_spans(spans, "node").join(texts, "node").select("digest", "spans")


def _compute_anchors(texts: DataFrame, length: int) -> DataFrame:
    """Return `(node, start, windows, anchor, periodic)` for each piece.

    A piece has at most as many windows as a single k-gram occurrence can anchor. It can contain the same window twice
    only if it is `periodic`, meaning that its k-gram recurs nearby.
    """
    gram_bytes = 8 << max(length // 24, 1).bit_length() - 1
    width = length - gram_bytes + 1

    def find_pieces(nodes: pa.Array, column: pa.Array) -> Columns:
        block = TextBuffer(column)
        stride_runs = [
            _anchor_runs(stride, start, gram_bytes, width)
            for start, stride in block.strides(length + width)
        ]
        starts, anchors, periodic_anchors = map(np.concatenate, zip(*stride_runs))
        merged_runs = run_offsets(anchors)[:-1]
        starts = starts[merged_runs]
        anchors = anchors[merged_runs]

        # Split runs at text boundaries and trim them to the windows that fit within their text.
        bounds = count_values(np.append(starts, block.offsets[:-1]))[0]
        rows = block.rows_at(bounds)
        ends = np.minimum(
            np.append(bounds[1:], len(block.raw)), block.offsets[rows + 1] - length
        )
        run_ids, start, window_counts = split_runs(
            bounds - block.offsets[rows], (ends - bounds).clip(min=0), width
        )
        anchors = anchors[np.searchsorted(starts, bounds[run_ids], "right") - 1]
        return [
            nodes.take(rows[run_ids]),
            start,
            window_counts,
            anchors.view(np.int64),
            np.isin(anchors, periodic_anchors),
        ]

    schema = "node bigint, start bigint, windows int, anchor bigint, periodic boolean"
    return map_blocks(texts.select("node", "text"), find_pieces, schema)


def _anchor_runs(
    raw: bytes, start: int, gram_bytes: int, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and anchor of each run of windows in a stride, plus the anchors selected twice in a row."""
    hashes = mix64(uint64_windows(raw)[: max(len(raw) - 7, 0)].copy())
    hashed_bytes = 8
    while hashed_bytes < gram_bytes:
        hashes = (
            hashes[:-hashed_bytes] * (GOLDEN_GAMMA + 2 * hashed_bytes)
            + hashes[hashed_bytes:]
        )
        hashed_bytes *= 2
    anchors = sliding_min(hashes, width)
    run_starts = run_offsets(anchors[:STRIDE_BYTES])[:-1]
    # A k-gram anchors some window if its hash equals the maximum anchor of the windows that contain it.
    max_anchors = ~sliding_min(~np.pad(anchors, width - 1), width)[: len(hashes)]
    selected = hashes[hashes == max_anchors]
    return (
        start + run_starts,
        anchors[run_starts],
        selected[1:][selected[1:] == selected[:-1]],
    )


def _find_shared_anchors(anchors: DataFrame) -> DataFrame:
    """Return each text's list of candidate `pieces`, those that may contain a repeat."""
    shared = (
        anchors.groupBy("anchor")
        .agg(F.expr("sum(1 + int(periodic)) AS uses"))
        .filter("uses > 1")
    )
    candidates = lookup_join(anchors, shared.select("anchor"), "anchor", "left_semi")
    return candidates.groupBy("node").agg(
        F.expr("sort_array(collect_list(struct(start, windows, anchor))) AS pieces")
    )


def _extract_pieces(texts: DataFrame, candidates: DataFrame, length: int) -> DataFrame:
    """Return `(node, start, end, anchor, bytes, content)` per candidate piece; `content` is a digest of the bytes."""

    def slice_pieces(nodes: pa.Array, pieces: pa.Array, column: pa.Array) -> Columns:
        start, window_counts, anchor = pieces.flatten().flatten()
        rows = np.repeat(np.arange(len(pieces)), pieces.value_lengths())
        raw_texts = column.cast(pa.binary()).to_pylist()
        end = start.to_numpy() + window_counts.to_numpy() + length - 1
        slices = [
            raw_texts[row][lo:hi]
            for row, lo, hi in zip(rows.tolist(), start.to_pylist(), end.tolist())
        ]
        return [nodes.take(rows), start, end, anchor, slices]

    with_digest = candidates.join(texts.select("node", "digest"), "node").hint("merge")
    with_text = with_digest.join(texts.select("digest", "text"), "digest").select(
        "node", "pieces", "text"
    )
    pieces = map_blocks(
        with_text, slice_pieces, f"{_SPAN_SCHEMA}, anchor bigint, bytes binary"
    )
    return pieces.withColumn("content", F.expr("unhex(left(sha2(bytes, 256), 32))"))


def _compare_pieces(
    pieces: DataFrame, length: int, shard_bytes: int, workspace: CheckpointWorkspace
) -> DataFrame:
    """Return `(node, start, end)` for the windows that occur more than once among the distinct pieces."""
    anchor_sizes = workspace.store(
        pieces.groupBy("anchor")
        .agg(
            F.expr("sum(octet_length(bytes)) AS load"),
            F.expr("min(copies) AS fewest_copies"),
        )
        .filter("fewest_copies = 1")
        .selectExpr(
            "anchor", "load", f"ceil(load / {max(shard_bytes // 4, 1)}) AS spread"
        )
    )
    total_bytes, skewed_bytes = anchor_sizes.selectExpr(
        "sum(load)", "sum(load) FILTER (WHERE spread > 1)"
    ).first()
    num_shards = (total_bytes or 0) // shard_bytes + 1
    # Expanding a piece into its windows multiplies its size by about `length / 4`.
    merges = (skewed_bytes or 0) * length // 4 // (_MERGE_SHARDS * shard_bytes) + 1

    shard = F.expr(
        f"pmod(xxhash64(anchor, pmod(xxhash64(content), spread)), {num_shards}) AS shard"
    )
    sharded = lookup_join(pieces, anchor_sizes, "anchor", "inner").select(
        shard, "node", "start", "bytes", "spread"
    )
    schema = "merge bigint, nodes array<bigint>, starts array<bigint>, ends array<bigint>, windows binary"
    search = partial(_search_shard, length=length, merges=merges)
    results = workspace.store(
        map_groups(
            sharded, "shard", search, schema, tasks=(total_bytes or 0) // _TASK_BYTES
        )
    )
    intra_shard = results.filter("merge IS NULL").selectExpr(
        "inline(arrays_zip(nodes, starts, ends)) AS (node, start, end)"
    )
    cross_shard = map_groups(
        results.filter("merge IS NOT NULL"),
        "merge",
        partial(_merge_shards, length=length),
        _SPAN_SCHEMA,
    )
    return intra_shard.union(workspace.store(cross_shard))


def _search_shard(pieces: pa.Table, length: int, merges: int) -> Columns:
    """Return one row of intra-shard repeats, with a null `merge`, then one sorted run of windows per merge group."""
    shard = TextBuffer(pieces["bytes"].combine_chunks())
    suffix_array = build_suffix_array(shard.raw)
    piece_ids = offsets_to_segment_ids(shard.offsets)
    is_window = np.zeros(len(suffix_array), bool)
    is_window[concat_ranges(shard.offsets[:-1], shard.sizes - length + 1)] = True

    def to_text_positions(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = piece_ids[positions]
        return (
            pieces["node"].to_numpy()[rows],
            pieces["start"].to_numpy()[rows] + positions - shard.offsets[rows],
        )

    same_as_previous = (build_lcp_array(shard.raw, suffix_array) >= length) & is_window[
        suffix_array
    ]
    is_repeated = np.zeros(len(suffix_array), bool)
    is_repeated[suffix_array[same_as_previous | np.roll(same_as_previous, -1)]] = True
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    nodes, starts = to_text_positions(run_starts)
    spans_row = [None, nodes, starts, starts + run_ends - run_starts + length - 1, None]

    is_skewed = (pieces["spread"].to_numpy() > 1)[piece_ids] & is_window
    merge_positions = suffix_array[is_skewed[suffix_array] & ~same_as_previous]
    words64 = uint64_windows(shard.raw)
    hashes = np.zeros(len(merge_positions), np.uint64)
    for shift in (*range(0, length - 8, 8), length - 8):
        hashes = mix64(hashes + words64[merge_positions + shift])
    merge_ids, by_merge = pack_by_key(hashes % merges, merge_positions)
    windows = sliding_window_view(np.frombuffer(shard.raw, np.uint8), length)
    runs = [positions.values.to_numpy() for positions in by_merge]
    merge_rows = [
        [merge_id, *to_text_positions(run), None, windows[run].tobytes()]
        for merge_id, run in zip(merge_ids.tolist(), runs)
    ]
    return [list(column) for column in zip(spans_row, *merge_rows)]


def _merge_shards(runs: pa.Table, length: int) -> Columns:
    (nodes, offsets), (starts, _) = flatten_list_array(
        runs["nodes"]
    ), flatten_list_array(runs["starts"])
    is_repeated = find_duplicates_across_runs(
        np.frombuffer(b"".join(runs["windows"].to_pylist()), f"S{length}"), offsets
    )
    return [nodes[is_repeated], starts[is_repeated], starts[is_repeated] + length]
