"""Find benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The fingerprint of a window of words is the minimum hash of its n-grams. Equal windows have equal fingerprints, and
adjacent windows usually share one, so a text has far fewer fingerprints than windows. Documents are joined to the
benchmark on fingerprint. Each candidate is expanded to the windows that selected it, these are compared word for word,
and the matches are merged into maximal spans. There are no false negatives, and hash collisions cause no false positives.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.arrays import (
    split_runs,
    ngram_hashes,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    sliding_min,
    to_struct_list_array,
)
from shelfwright.llm.steps import CheckpointWorkspace, merge_spans
from shelfwright.llm.tasks import (
    ID_COLUMNS,
    Columns,
    annotate,
    passthrough_columns,
    text_digest,
)
from shelfwright.llm.texts import ALPHANUMERIC, TextBuffer, TokenizedWords
from shelfwright.primitives.frames import lookup_join

WINDOW_WORDS = 10
NGRAM_WORDS = 5
# Cap each task's bitmap filter of benchmark fingerprints at 32 MB. A larger benchmark only raises its false positive rate.
MAX_FILTER_BITS = 1 << 28

_RESULT_COLUMNS = ("n_words", "n_hit", "spans", "item_ids")
_WINDOW_JOIN_KEYS = ("fingerprint", "wording")
_ANCHORS_SCHEMA = "anchors array<struct<fingerprint: bigint, width: int, first: bigint, words: array<string>>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = NGRAM_WORDS,
    keep: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Add `n_words`, `n_hit`, the `(start, end)` `spans` of contaminated words, and the sorted matching `item_ids`.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A word is contaminated if it is
    part of an exact match of `window` consecutive words of a `benchmark` item `(item_id, text)`, or of an entire
    shorter item. Items without words match nothing. Items with a null id match but are not listed, and ids are
    deduplicated. The n-gram size `gram` affects only performance.
    """
    passthrough = passthrough_columns(keep, _RESULT_COLUMNS)
    column_names = docs.select(*passthrough).columns
    aliases = [f"_{i}" for i in range(len(passthrough))]
    texts = docs.select(*passthrough, text_digest(), "text").toDF(
        *aliases, "digest", "text"
    )

    with CheckpointWorkspace(docs.sparkSession) as workspace:
        item_anchors = workspace.store(_item_anchors(benchmark, window, gram))
        doc_anchors = workspace.store(
            _document_anchors(texts, item_anchors, gram, [*aliases, "digest"])
        )
        item_windows = workspace.store(_index_item_windows(item_anchors))
        matches = workspace.store(_match_windows(doc_anchors, item_windows, "item_set"))
        item_ids = _collect_item_ids_by_text(matches, item_windows)
        result = lookup_join(
            doc_anchors,
            merge_spans(matches, "digest").join(item_ids, "digest"),
            "digest",
        ).selectExpr(
            *aliases,
            "n_words",
            "coalesce(aggregate(spans, 0L, (total, span) -> total + span.end - span.start), 0) AS n_hit",
            "coalesce(spans, array()) AS spans",
            "coalesce(item_ids, array()) AS item_ids",
        )
        return workspace.publish(result).toDF(*column_names, *_RESULT_COLUMNS)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of `docs`, with all their columns, for which `find_contamination` finds no match."""
    texts = docs.select(text_digest().alias("digest"), "text")
    with CheckpointWorkspace(docs.sparkSession) as workspace:
        item_anchors = workspace.store(_item_anchors(benchmark, window, NGRAM_WORDS))
        matches = _match_windows(
            _document_anchors(texts, item_anchors, NGRAM_WORDS, ["digest"]),
            _explode_windows(item_anchors, "item_id"),
        )
        contaminated = workspace.publish(matches.select("digest").distinct())
    return docs.join(
        contaminated,
        text_digest(docs["text"]).eqNullSafe(contaminated["digest"]),
        "left_anti",
    )


def _item_anchors(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    def extract_anchors(column: pa.Array) -> Columns:
        words = TokenizedWords(TextBuffer(column), ALPHANUMERIC)
        widths = np.minimum(words.counts, window)
        width_by_word = np.repeat(widths, words.counts)
        distinct_widths = {window, *widths[widths > 0].tolist()}
        return [
            _winnow(
                words,
                sorted(distinct_widths),
                gram,
                lambda width, fingerprints: width_by_word[: len(fingerprints)] == width,
            )
        ]

    return annotate(
        benchmark, extract_anchors, _ANCHORS_SCHEMA, ["item_id"]
    ).selectExpr("item_id", "inline(anchors)")


def _document_anchors(
    docs: DataFrame, item_anchors: DataFrame, gram: int, keep: list[str]
) -> DataFrame:
    """Winnow the documents at each window width in use, prefiltering with a bitmap of the benchmark's fingerprints."""
    counts_by_width = dict(item_anchors.groupBy("width").count().collect())
    widths = sorted(counts_by_width) or [gram]
    num_bits = min(MAX_FILTER_BITS, 1024 << sum(counts_by_width.values()).bit_length())
    nonzero_slots = (
        item_anchors.groupBy(
            F.expr(f"shiftright(fingerprint & {num_bits - 1}, 6) AS slot")
        )
        .agg(F.expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[nonzero_slots["slot"].to_numpy()] = nonzero_slots["bits"].to_numpy()

    def might_match(width: int, fingerprints: np.ndarray) -> np.ndarray:
        return (
            bitmap.take((fingerprints & num_bits - 1) >> 6) >> (fingerprints & 63) & 1
            == 1
        )

    def extract_anchors(column: pa.Array) -> Columns:
        words = TokenizedWords(TextBuffer(column), ALPHANUMERIC)
        return [words.counts, _winnow(words, widths, gram, might_match)]

    return annotate(docs, extract_anchors, f"n_words bigint, {_ANCHORS_SCHEMA}", keep)


def _winnow(
    words: TokenizedWords,
    widths: list[int],
    gram: int,
    predicate: Callable[[int, np.ndarray], np.ndarray],
) -> pa.Array:
    """Return each text's anchors: runs of consecutive windows that satisfy `predicate` and share a fingerprint.

    Each anchor includes the index of its `first` word and the `words` it covers.
    """
    hashes, anchor_batches = words.hashes(), []
    for width in widths:
        ngram_size = min(gram, width)
        fingerprints = (
            sliding_min(ngram_hashes(hashes, ngram_size), width - ngram_size + 1)
            + width
        ).view(np.int64)
        starts = np.flatnonzero(predicate(width, fingerprints))
        rows = np.searchsorted(words.offsets, starts, "right") - 1
        in_bounds = starts + width <= words.offsets[rows + 1]
        starts, rows = starts[in_bounds], rows[in_bounds]
        runs = run_offsets(rows, fingerprints[starts], starts - np.arange(len(starts)))
        _, idx, window_counts = split_runs(runs[:-1], np.diff(runs), width)
        anchor_batches.append(
            (
                rows[idx],
                fingerprints[starts[idx]],
                np.full(len(idx), width),
                starts[idx],
                window_counts + width - 1,
            )
        )
    rows, fingerprints, width, starts, sizes = map(np.concatenate, zip(*anchor_batches))
    anchor_words = to_list_array(
        words.strings(concat_ranges(starts, sizes)), sizes_to_offsets(sizes)
    )
    first_idx = starts - words.offsets[rows]
    return to_struct_list_array(
        rows,
        len(words.counts),
        fingerprint=fingerprints,
        width=width,
        first=first_idx,
        words=anchor_words,
    )


def _explode_windows(anchors: DataFrame, id_col: str) -> DataFrame:
    """Return `(<id_col>, fingerprint, wording, start, end)` for each window of each anchor."""
    window_texts = "transform(sequence(1, size(words) - width + 1), at -> array_join(slice(words, at, width), ' '))"
    return anchors.selectExpr(
        "*", f"posexplode({window_texts}) AS (shift, wording)"
    ).selectExpr(
        id_col,
        "fingerprint",
        "wording",
        "first + shift AS start",
        "first + shift + width AS end",
    )


def _index_item_windows(item_anchors: DataFrame) -> DataFrame:
    """Return `(fingerprint, wording, item_id, item_set)`, where `item_set` is a 128-bit hash of the window's item ids.

    Many items can start with the same instructions. Each match carries this hash to avoid fanning out to a row per item.
    """
    item_windows = (
        _explode_windows(item_anchors, "item_id")
        .select(*_WINDOW_JOIN_KEYS, "item_id")
        .distinct()
    )
    set_hash = F.expr(
        "struct(bit_xor(xxhash64(0, item_id)) AS low, bit_xor(xxhash64(1, item_id)) AS high) AS item_set"
    )
    return lookup_join(
        item_windows,
        item_windows.groupBy(*_WINDOW_JOIN_KEYS).agg(set_hash),
        _WINDOW_JOIN_KEYS,
    )


def _match_windows(
    doc_anchors: DataFrame, item_windows: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return `(digest, start, end)` plus `extra_cols` from `item_windows`, once per matching document window."""
    anchors = doc_anchors.selectExpr("digest", "inline(anchors)")
    candidates = lookup_join(
        anchors,
        item_windows.select("fingerprint").distinct(),
        "fingerprint",
        "left_semi",
    ).distinct()
    lookup_df = item_windows.select(*_WINDOW_JOIN_KEYS, *extra_cols).distinct()
    return lookup_join(
        _explode_windows(candidates, "digest"), lookup_df, _WINDOW_JOIN_KEYS, "inner"
    ).select("digest", "start", "end", *extra_cols)


def _collect_item_ids_by_text(matches: DataFrame, item_windows: DataFrame) -> DataFrame:
    set_members = item_windows.select("item_set", "item_id").distinct()
    matched_items = lookup_join(
        matches.select("digest", "item_set").distinct(),
        set_members,
        "item_set",
        "inner",
    )
    return matched_items.groupBy("digest").agg(
        F.expr("sort_array(collect_set(item_id)) AS item_ids")
    )
