"""Exact Hamming-distance search over 64-bit fingerprints, using tiled pairwise comparison.

Each task sorts its fingerprints by popcount (the number of set bits) and splits them into tiles. Two tiles are compared
exhaustively, by XOR and popcount, unless their popcounts differ by more than the radius: the popcount difference is a
lower bound on the Hamming distance.

That prunes only about half of all pairs, so scalability depends on how fingerprints are partitioned across tasks:

- The bits are split into fields, and matching fingerprints agree in all but at most `radius` of them. Each combination
  of all but `radius` fields is a blocking key. A fingerprint is assigned to every bucket its keys hash to, so it shares
  a bucket with each of its neighbours. The bucket count is chosen to keep buckets at about `lot_size`, and longer keys
  keep them balanced with billions of fingerprints (Manku, Jain and Das Sarma, "Detecting near-duplicates for web
  crawling", 2007).
- A bucket that is still oversized because of a hot key is split by popcount into chunks called slabs. Pairs of slabs
  are compared in separate tasks and pruned by the same rule as tiles.

Pairs are materialized only inside a task, which returns at most one edge per fingerprint.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.arrays import flatten_list_array, union_sets
from shelfwright.llm.tasks import Columns, map_groups
from shelfwright.primitives.frames import lookup_join

FINGERPRINT_BITS = 64
BUCKET_SIZE = 1 << 14
# The pairwise XOR of two tiles of this size fits in the CPU cache.
TILE_SIZE = 256

_BUCKETS_PER_TASK = 8


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, lot_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges `(a, b)` with the same connected components as all pairs within Hamming distance `radius`.

    `fingerprints` must be a materialized DataFrame with distinct values in its bigint column `fingerprint`.
    """
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(f"The radius must be at least 0 and below {FINGERPRINT_BITS}.")
    count = fingerprints.count()
    masks = key_masks(count, radius, lot_size)
    num_buckets = max(math.ceil(count * len(masks) / lot_size), 1)

    def compare_slabs(slab_pair: pa.Table) -> Columns:
        values, offsets = flatten_list_array(slab_pair["fingerprints"])
        slabs = [
            sort_by_popcount(values[start:end].view(np.uint64))
            for start, end in zip(offsets, offsets[1:])
        ]
        values, roots = np.concatenate(slabs).view(np.int64), np.arange(len(values))
        if len(slabs) == 2 or slab_pair["with_itself"][0].as_py():
            for left, right in find_near_pairs(slabs[0], slabs[-1], radius):
                union_sets(roots, left, right + offsets[-2])
        non_roots = np.flatnonzero(roots != np.arange(len(values)))
        return [values[roots[non_roots]], values[non_roots]]

    slab_pairs = _pair_slabs(
        _assign_buckets(fingerprints, masks, num_buckets), radius, 2 * lot_size
    )
    return map_groups(
        slab_pairs,
        "meeting",
        compare_slabs,
        "a bigint, b bigint",
        tasks=num_buckets // _BUCKETS_PER_TASK,
    ).distinct()


def key_masks(count: int, radius: int, lot_size: int = BUCKET_SIZE) -> list[int]:
    """Return unsigned bitmasks such that any two fingerprints within the radius are equal under at least one.

    More fields give more keys, but the keys are longer and collide less often. The field count is chosen to minimize
    comparisons among `count` fingerprints. It never changes which pairs are found.
    """

    def estimate_comparisons(num_fields: int) -> float:
        key_bits = FINGERPRINT_BITS * (num_fields - radius) / num_fields
        return math.comb(num_fields, radius) * max(count / 2**key_bits, lot_size)

    num_fields = min(range(radius + 1, FINGERPRINT_BITS + 1), key=estimate_comparisons)
    field_masks = (
        sum(1 << bit for bit in range(field, FINGERPRINT_BITS, num_fields))
        for field in range(num_fields)
    )
    return [
        sum(key_fields) for key_fields in combinations(field_masks, num_fields - radius)
    ]


def sort_by_popcount(fingerprints: np.ndarray) -> np.ndarray:
    """Return unsigned fingerprints sorted by popcount."""
    return fingerprints[np.argsort(np.bitwise_count(fingerprints), kind="stable")]


def find_candidate_tile_pairs(
    left: np.ndarray, right: np.ndarray, radius: int, size: int = TILE_SIZE
) -> np.ndarray:
    """Return the start offsets of the tile pairs that must be compared between two slabs.

    Both slabs must be sorted with `sort_by_popcount`. Pass the same slab twice for a self-join.
    """

    def popcount_bounds(slab: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        popcounts = np.bitwise_count(slab).astype(np.int64)
        starts = np.arange(0, len(slab), size)
        return popcounts[starts], np.maximum.reduceat(popcounts, starts)

    (left_min, left_max), (right_min, right_max) = popcount_bounds(
        left
    ), popcount_bounds(right)
    is_candidate = (right_min - left_max[:, None] <= radius) & (
        left_min[:, None] - right_max <= radius
    )
    return np.argwhere(np.triu(is_candidate) if left is right else is_candidate) * size


def find_near_pairs(
    left: np.ndarray, right: np.ndarray, radius: int, size: int = TILE_SIZE
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the `left` and `right` indices of pairs within the radius, one tile pair at a time."""
    for row, column in find_candidate_tile_pairs(left, right, radius, size).tolist():
        distances = np.bitwise_count(
            left[row : row + size, None] ^ right[column : column + size]
        )
        if distances.min() <= radius:
            rows, columns = np.nonzero(distances <= radius)
            yield rows + row, columns + column


def _assign_buckets(
    fingerprints: DataFrame, masks: Sequence[int], lots: int
) -> DataFrame:
    """Return `(lot, population, fingerprint)` for each bucket (`lot`) that a fingerprint's keys hash to."""
    signed_masks = [
        F.lit(mask - (mask >> FINGERPRINT_BITS - 1 << FINGERPRINT_BITS)).cast("bigint")
        for mask in masks
    ]
    bucket_ids = (
        F.pmod(F.xxhash64(mask, F.col("fingerprint").bitwiseAND(mask)), F.lit(lots))
        for mask in signed_masks
    )
    bucket = F.explode(F.array_distinct(F.array(*bucket_ids)))
    return fingerprints.select(
        bucket.alias("lot"),
        F.bit_count("fingerprint").alias("population"),
        "fingerprint",
    )


def _pair_slabs(bucketed_df: DataFrame, radius: int, slab_size: int) -> DataFrame:
    """Replicate each slab once for every slab in its bucket that may contain a match.

    Returns `(meeting, with_itself, fingerprints)`, where `meeting` is the grouping key of a slab pair.
    """
    window_prefix = "OVER (PARTITION BY lot ORDER BY population RANGE BETWEEN UNBOUNDED PRECEDING AND"
    histogram = bucketed_df.groupBy("lot", "population").agg(
        F.expr("count(*) AS equals")
    )
    ranks = histogram.selectExpr(
        "*",
        f"sum(equals) {window_prefix} CURRENT ROW) - equals AS lighter",
        f"coalesce(sum(equals) {window_prefix} {radius + 1} PRECEDING), 0) div {slab_size} AS first_partner",
        f"(sum(equals) {window_prefix} {radius} FOLLOWING) - 1) div {slab_size} AS last_partner",
    )
    # Use a hash instead of a rank among equal popcounts, to avoid sorting a whole bucket in one partition.
    slab_id = F.expr(
        f"(lighter + pmod(xxhash64(fingerprint), equals)) div {slab_size} AS slab"
    )
    fingerprint_list = F.expr("collect_list(fingerprint) AS fingerprints")
    candidate_slabs = F.expr(
        "sequence(min(first_partner), max(last_partner)) AS partners"
    )
    slabs = (
        lookup_join(bucketed_df, ranks, ["lot", "population"], "inner")
        .groupBy("lot", slab_id)
        .agg(fingerprint_list, candidate_slabs)
    )
    return slabs.withColumn("partner", F.explode("partners")).selectExpr(
        "concat_ws(' ', lot, least(slab, partner), greatest(slab, partner)) AS meeting",
        "slab = partner AS with_itself",
        "fingerprints",
    )
