"""Tests that fingerprint bucketing keys miss no matching pair and keep buckets small at any corpus size."""

import random
from itertools import combinations

import pytest

from shelfwright.llm import hamming
from shelfwright.llm.hamming import (
    FINGERPRINT_BITS,
    BUCKET_SIZE,
    key_masks,
    find_spanning_edges,
)

COUNTS = [0, 10**6, 5 * 10**10, 10**13]


def find_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components |= dict.fromkeys(merged, merged)
    return set(components.values())


@pytest.mark.parametrize("count", COUNTS)
@pytest.mark.parametrize("radius", [0, 1, 3])
def test_fingerprints_within_radius_share_at_least_one_key(count, radius):
    masks = key_masks(count, radius)
    for flipped_bits in map(
        sum, combinations([1 << bit for bit in range(FINGERPRINT_BITS)], radius)
    ):
        assert not all(mask & flipped_bits for mask in masks)


@pytest.mark.parametrize("count", COUNTS)
def test_comparisons_per_fingerprint_are_bounded(count):
    assert (
        sum(max(count >> mask.bit_count(), BUCKET_SIZE) for mask in key_masks(count, 3))
        <= 20 * BUCKET_SIZE
    )


@pytest.mark.parametrize("count", COUNTS[-2:])
def test_components_match_brute_force_with_large_corpus_key_masks(
    spark, monkeypatch, count
):
    rng, fingerprints = random.Random(count), set()
    for center in (rng.getrandbits(FINGERPRINT_BITS) for _ in range(40)):
        fingerprints |= {
            center ^ sum(1 << bit for bit in rng.sample(range(FINGERPRINT_BITS), flips))
            for flips in (0, 2, 3, 3, 3, 4)
        }
    signed_rows = [
        (value - (value >> FINGERPRINT_BITS - 1 << FINGERPRINT_BITS),)
        for value in fingerprints
    ]
    monkeypatch.setattr(hamming, "key_masks", lambda *_: key_masks(count, 3))
    edges = find_spanning_edges(
        spark.createDataFrame(signed_rows, "fingerprint bigint"), 3, lot_size=8
    ).collect()
    expected = find_components(
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= 3
    )
    assert (
        find_components(
            (a % 2**FINGERPRINT_BITS, b % 2**FINGERPRINT_BITS) for a, b in edges
        )
        == expected
    )
