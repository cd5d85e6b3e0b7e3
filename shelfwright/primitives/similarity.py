"""Find texts with similar trigram sets without comparing all pairs.

MinHash LSH banding puts likely pairs in the same bucket (Broder, 1997). Common phrases skew some buckets, so those are
split further by prefix filtering on each text's rarest trigrams, which is lossless (Chaudhuri, Ganti and Kaushik, 2006).
Length and bitmap filters prune nearly all remaining candidates inside the join (Sandes, Teodoro and Melo, 2017).
Candidates that pass are verified by exact Jaccard similarity.

The volumes of a series are all similar to each other, so enumerating their pairs takes quadratic time. Best-match search
and clustering can avoid this. With trigrams sorted rarest first, the overlap of two texts lies entirely in their suffixes
(the `rests` column): their rarest shared trigram and all those after it. Among texts with the same suffix, the shortest
is therefore at least as similar to any candidate as the others, and can serve as their representative.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.primitives import trigrams
from shelfwright.primitives.frames import (
    evaluate_once,
    first_per_group,
    lookup_join,
    filter_by_keys,
    union_all,
)
from shelfwright.primitives.scratch import materialize

# Pickle the helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(trigrams)

# False negative rate for a pair exactly at the threshold. It drops quickly above it and is 0 for identical sets.
MISS_RATE = 0.002
# Buckets with more texts than this on both sides are considered skewed and split by prefix filtering.
CROWDED_BUCKET = 32
# Buckets of up to about this many texts are processed in one task. Larger ones are distributed across the cluster.
TASK_TEXTS = 50_000
# Target number of rows per task, small enough to sort in memory.
ROWS_PER_TASK = 500_000
# Number of most frequent trigrams to rank. All others are treated as rare.
MAX_RANKED_TRIGRAMS = 32_768

_BITMAP_COLUMNS = [f"bits{i}" for i in range(trigrams.BITMAP_WORDS)]


def find_similar_pairs(texts: DataFrame, threshold: float) -> DataFrame:
    """Return `(id_a, id_b, similarity)`, lower id first, for `(id, text)` rows with Jaccard similarity >= `threshold`.

    Deduplicate the texts first, or all duplicates will be paired with each other.
    """
    return _compute_similar_pairs(
        texts.selectExpr("id AS id_a", "id AS id_b", "text"), threshold, "id_a < id_b"
    )


def find_similarity_edges(texts: DataFrame, threshold: float) -> DataFrame:
    """Return a subset of `find_similar_pairs`, with ids in either order, that has the same connected components."""
    both_sides = texts.selectExpr("id AS id_a", "id AS id_b", "text")
    return _compute_similar_pairs(both_sides, threshold, "id_a <> id_b", stand_ins=True)


class GroupedPairs(NamedTuple):
    """Similar pairs in a form whose size stays linear for a series, for callers that can prune whole groups.

    `members` `(id_b, rest_b)` groups the texts by suffix. `leaders` `(id_a, id_b, rest_b)` holds the similar
    pairs of each group's representative. `verify` filters any pairs `(id_a, id_b)` to those that meet the threshold.
    Pass it `few=True` for materialized pairs that reference only a small subset of the texts.
    """

    leaders: DataFrame
    members: DataFrame
    verify: Callable[..., DataFrame]


def find_grouped_pairs(
    left: DataFrame, right: DataFrame, threshold: float
) -> GroupedPairs:
    """For each `left` row (`id_a`), find the suffix groups that contain similar `right` rows (`id_b`)."""
    sketches = _materialize_sketches(_union_sides(left, right), threshold)
    verify = partial(_verify_candidates, sketches=sketches, threshold=threshold)
    grouped_candidates = _generate_candidates(
        sketches, threshold, stand_ins=True
    ).groupBy("id_a", "id_b")
    leaders = verify(grouped_candidates.agg(F.expr("collect_set(rest_b) AS rests")))
    members = sketches.filter("id_b IS NOT NULL").selectExpr(
        "id_b", "explode(rests) AS rest_b"
    )
    return GroupedPairs(
        leaders.selectExpr("id_a", "id_b", "explode(rests) AS rest_b"), members, verify
    )


def find_best_matches(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Match each `left` row (`id_a`) to the most similar `right` row (`id_b`) meeting `threshold`; lowest id wins ties."""
    pairs = _compute_similar_pairs(
        _union_sides(left, right), threshold, "true", stand_ins=True
    )
    return pairs.groupBy("id_a").agg(
        F.expr("min_by(id_b, (-similarity, id_b)) AS id_b"),
        F.expr("max(similarity) AS similarity"),
    )


def _union_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    return union_all(
        [left.selectExpr("id AS id_a", "text"), right.selectExpr("id AS id_b", "text")]
    )


def _compute_similar_pairs(
    texts: DataFrame, threshold: float, pair_filter: str, stand_ins: bool = False
) -> DataFrame:
    sketches = _materialize_sketches(texts, threshold)
    pairs = _candidates(sketches, threshold, stand_ins).filter(pair_filter).distinct()
    return _verify_candidates(pairs, sketches, threshold)


def _materialize_sketches(texts: DataFrame, threshold: float) -> DataFrame:
    if not 0 < threshold < 1:
        raise ValueError("The similarity threshold must lie between 0 and 1.")
    return materialize(
        _compute_sketches(materialize(texts.filter("length(text) >= 3")), threshold)
    )


def _verify_candidates(
    pairs: DataFrame, sketches: DataFrame, threshold: float, few: bool = False
) -> DataFrame:
    """Return the pairs that meet `threshold`, with their exact Jaccard `similarity`."""
    enriched = pairs
    for side in ("a", "b"):
        grams = sketches.selectExpr(f"id_{side}", f"grams AS grams_{side}")
        enriched = lookup_join(
            enriched,
            filter_by_keys(grams, pairs, f"id_{side}") if few else grams,
            f"id_{side}",
        )
    return (
        evaluate_once(
            enriched, shared=F.expr("size(array_intersect(grams_a, grams_b))")
        )
        .selectExpr(
            *pairs.columns,
            "shared / (size(grams_a) + size(grams_b) - shared) AS similarity",
        )
        .filter(F.col("similarity") >= threshold)
    )


def _candidates(sketches: DataFrame, threshold: float, stand_ins: bool) -> DataFrame:
    """Return pairs that share a bucket, or a sub-bucket (`cell`) if skewed, and pass the length and bitmap filters."""
    return _generate_candidates(sketches, threshold, stand_ins).select("id_a", "id_b")


def _generate_candidates(
    sketches: DataFrame, threshold: float, stand_ins: bool
) -> DataFrame:
    """Return one row per candidate pair and shared cell, with `rest_b`, the right text's suffix hash for that cell."""
    postings = _build_postings(sketches, threshold)
    num_postings = sketches.count() * _choose_lsh_params(threshold)[0]
    # Sampling only selects the pairing strategy for each bucket. Both strategies produce the same pairs.
    fraction = min(1.0, 100 / TASK_TEXTS)
    sampled_counts = (
        _build_postings(sketches.sample(fraction, seed=0), threshold)
        .groupBy("bucket")
        .count()
    )
    large_buckets = materialize(
        sampled_counts.filter(F.col("count") > fraction * TASK_TEXTS).select("bucket")
    )
    small_bucket_postings = _repartition_by_bucket(
        postings.join(large_buckets, "bucket", "left_anti"), num_postings
    )
    pairs = _pair_within_partitions(small_bucket_postings, sketches, stand_ins)
    if not large_buckets.isEmpty():
        pairs = pairs.unionByName(
            _pair_by_join(
                filter_by_keys(postings, large_buckets, "bucket"), sketches, stand_ins
            )
        )
    hamming_distance = " + ".join(
        f"bit_count(a.{name} ^ b.{name})" for name in _BITMAP_COLUMNS
    )
    max_distance = F.expr("a.size + b.size") * (
        (1 - threshold) / (1 + threshold) + 1e-9
    )
    may_be_similar = (
        F.expr(f"greatest(abs(a.size - b.size), {hamming_distance})") <= max_distance
    )
    return pairs.filter(may_be_similar).selectExpr(
        "a.id AS id_a", "b.id AS id_b", "rest AS rest_b"
    )


def _pair_within_partitions(
    postings: DataFrame, sketches: DataFrame, stand_ins: bool
) -> DataFrame:
    """Return `(a, b, rest)` for the texts in each cell. Texts are shuffled once per bucket, then exploded into cells."""
    bucket_window = "OVER (PARTITION BY bucket)"
    smaller_side = f"least(count(id_a) {bucket_window}, count(id_b) {bucket_window}) AS smaller_side"
    shared = _drop_singleton_buckets(
        postings.selectExpr("*", smaller_side, f"count(*) {bucket_window} AS texts")
    )
    # A title explodes into about ten cells in a skewed bucket.
    estimated_rows = shared.selectExpr(
        f"sum(if(smaller_side > {CROWDED_BUCKET}, 10, 1))"
    ).first()[0]
    cells = _explode_cells(
        _repartition_by_bucket(
            union_all(_attach_sketches(shared, sketches)), estimated_rows
        )
    )
    cell_window_spec = "PARTITION BY bucket, cell ORDER BY rest, b.size, b.id"
    is_candidate = (
        f"NOT (rest <=> lag(rest) OVER ({cell_window_spec}))" if stand_ins else "true"
    )
    full_cell_window = f"OVER ({cell_window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    return (
        cells.selectExpr("*", f"b IS NOT NULL AND {is_candidate} AS listed")
        .selectExpr(
            "a",
            f"collect_list(if(listed, struct(b, rest), NULL)) {full_cell_window} AS partners",
        )
        .filter("a IS NOT NULL")
        .selectExpr("a", "inline(partners)")
    )


def _pair_by_join(
    postings: DataFrame, sketches: DataFrame, stand_ins: bool
) -> DataFrame:
    """Return `(a, b, rest)` using a join, which handles any bucket size but shuffles each text once per cell."""
    bucket_sizes = postings.groupBy("bucket").agg(
        F.expr("least(count(id_a), count(id_b)) AS smaller_side"),
        F.expr("count(*) AS texts"),
    )
    left, right = map(
        _explode_cells,
        _attach_sketches(
            _drop_singleton_buckets(
                lookup_join(postings, materialize(bucket_sizes), "bucket")
            ),
            sketches,
        ),
    )
    if stand_ins:
        right = first_per_group(right, ["bucket", "cell", "rest"], ["b.size", "b.id"])
    return left.drop("rest").join(right, ["bucket", "cell"]).select("a", "b", "rest")


def _drop_singleton_buckets(postings_with_counts: DataFrame) -> DataFrame:
    """Drop buckets that cannot form a pair before joining the sketches, since most buckets hold a single text."""
    return materialize(
        postings_with_counts.filter("smaller_side > 0 AND texts > 1").drop("texts")
    )


def _attach_sketches(shared: DataFrame, sketches: DataFrame) -> list[DataFrame]:
    """Return each side's postings with their sketch (`a` or `b`), `cells` and, on the right, suffix hashes (`rests`)."""
    is_skewed = f"smaller_side > {CROWDED_BUCKET}"
    suffix_exprs = {
        "a": "CAST(array() AS array<bigint>)",
        "b": f"if({is_skewed}, rests, slice(rests, 1, 1))",
    }
    return [
        shared.join(sketches, f"id_{side}").selectExpr(
            "bucket",
            f"struct(id_{side} AS id, size, {', '.join(_BITMAP_COLUMNS)}) AS {side}",
            f"if({is_skewed}, rare, array(0)) AS cells",
            f"{suffix_exprs[side]} AS rests",
        )
        for side in ("a", "b")
    ]


def _explode_cells(texts: DataFrame) -> DataFrame:
    return texts.selectExpr(
        "*", "inline(arrays_zip(cells, rests)) AS (cell, rest)"
    ).drop("cells", "rests")


def _repartition_by_bucket(df: DataFrame, estimated_rows: int | None) -> DataFrame:
    """Repartition by `bucket` into enough partitions to sort `estimated_rows` rows downstream."""
    num_partitions = math.ceil((estimated_rows or 0) / ROWS_PER_TASK)
    return df.repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism), "bucket"
    )


def _choose_lsh_params(threshold: float) -> tuple[int, int]:
    """Return the number of MinHash bands and the number of hashes per band."""
    band_size = max(1, math.floor(math.log(0.16, threshold)))
    num_bands = math.ceil(math.log(MISS_RATE, 1 - threshold**band_size))
    return num_bands, band_size


def _build_postings(sketches: DataFrame, threshold: float) -> DataFrame:
    """Return `(id_a, id_b, bucket)` per text and band. Never stored in full, as the keys are larger than the sketches."""
    num_bands, band_size = _choose_lsh_params(threshold)

    def add_band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = trigrams.compute_band_keys(batch["grams"], num_bands, band_size)
            yield pa.record_batch(
                {"id_a": batch["id_a"], "id_b": batch["id_b"], "buckets": buckets}
            )

    id_ddl = sketches.select("id_a", "id_b").schema.toDDL()
    band_keys = sketches.select("id_a", "id_b", "grams").mapInArrow(
        add_band_keys, f"{id_ddl}, buckets array<bigint>"
    )
    return band_keys.selectExpr("id_a", "id_b", "explode(buckets) AS bucket")


def _compute_sketches(texts: DataFrame, threshold: float) -> DataFrame:
    frequent_grams, counts = _count_frequent_trigrams(texts)

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = trigrams.sketch(
                batch["text"].to_pylist(), frequent_grams, counts, threshold
            )
            yield pa.record_batch(
                {"id_a": batch["id_a"], "id_b": batch["id_b"], **columns}
            )

    id_ddl = texts.select("id_a", "id_b").schema.toDDL()
    bitmap_ddl = ", ".join(f"{name} bigint" for name in _BITMAP_COLUMNS)
    array_ddl = "grams array<bigint>, rare array<int>, rests array<bigint>"
    return texts.mapInArrow(
        sketch_batches, f"{id_ddl}, size bigint, {array_ddl}, {bitmap_ddl}"
    )


def _count_frequent_trigrams(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `MAX_RANKED_TRIGRAMS` most frequent trigrams, sorted by value, and their document frequencies."""

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, counts = np.unique(
                trigrams.extract_trigram_sets(batch["text"].to_pylist())[1],
                return_counts=True,
            )
            yield pa.record_batch({"gram": grams, "texts": counts})

    top_trigrams = (
        texts.select("text")
        .mapInArrow(count_trigrams, "gram bigint, texts bigint")
        .groupBy("gram")
        .agg(F.expr("sum(texts) AS texts"))
        .orderBy(F.desc("texts"), "gram")
        .limit(MAX_RANKED_TRIGRAMS)
        .toArrow()
        .sort_by("gram")
    )
    return top_trigrams["gram"].to_numpy(), top_trigrams["texts"].to_numpy()
