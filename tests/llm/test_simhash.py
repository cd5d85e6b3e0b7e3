import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfwright.llm import hamming
from shelfwright.llm.queries import simhash_groups
from shelfwright.llm.simhash import drop_near_duplicates, group_near_duplicates, simhash
from tests.llm.support import (
    split_on_whitespace,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    read_rows,
    assert_rows_equal,
    with_conflicting_columns,
)


def reference_fingerprint(text, shingle_size=3):
    words = split_on_whitespace(text)
    shingles = (
        [
            " ".join(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        ]
        if words
        else []
    )
    hash_bits = [
        f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
        ),
        2,
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def partition(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def brute_force_components(fingerprints, radius):
    return partition(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if (a ^ b).bit_count() <= radius
        ),
    )


def expected_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = brute_force_components({value for _, value in fingerprints}, 3)
    min_doc_ids = {
        components[value]: doc_id
        for doc_id, value in sorted(
            (row for row in fingerprints if row[0] is not None), reverse=True
        )
    }
    return [
        (doc_id, value, min_doc_ids.get(components[value]))
        for doc_id, value in fingerprints
    ]


def make_fingerprint_chain(seed, count, max_flips, free_bits=range(64)):
    """Generate fingerprints by repeatedly flipping at most `max_flips` bits of an earlier one."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    fingerprints += [rng.getrandbits(64) for _ in range(3)]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(free_bits, rng.randint(1, max_flips)))
        )
    return set(fingerprints)


def make_fingerprints_df(spark, fingerprints):
    return spark.createDataFrame(
        [(to_signed_int64(value),) for value in fingerprints], "fingerprint bigint"
    )


@pytest.mark.parametrize("same", [True, False])
def test_tiled_search_finds_all_near_pairs_and_prunes_by_popcount(same):
    left, right = (
        hamming.sort_by_popcount(
            np.array(list(make_fingerprint_chain(1, size, 3)), np.uint64)
        )
        for size in (300, 500)
    )
    right = left if same else right
    near_pairs = {
        pair
        for rows, columns in hamming.find_near_pairs(left, right, 3, size=16)
        for pair in zip(rows, columns)
    }
    near_pairs |= {pair[::-1] for pair in near_pairs if same}
    assert near_pairs == set(
        zip(*np.nonzero(np.bitwise_count(left[:, None] ^ right) <= 3))
    )
    assert (
        len(hamming.find_candidate_tile_pairs(left, right, 3, size=16))
        < len(left) * len(right) / 16**2 / 2
    )


@pytest.mark.parametrize(
    ("radius", "lot_size"), [(3, hamming.BUCKET_SIZE), (3, 12), (0, 40), (7, 30)]
)
def test_spanning_edges_match_brute_force_components(spark, radius, lot_size):
    fingerprints = make_fingerprint_chain(
        radius, 500, radius + 2
    ) | make_fingerprint_chain(9, 400, radius + 2, free_bits=range(1, 64, 4))
    edges = hamming.find_spanning_edges(
        make_fingerprints_df(spark, fingerprints), radius, lot_size
    ).collect()
    assert partition(
        fingerprints, ((a % 2**64, b % 2**64) for a, b in edges)
    ) == brute_force_components(fingerprints, radius)


def test_skewed_buckets_are_split_across_slabs(spark):
    skewed_df = make_fingerprints_df(
        spark,
        {
            random.Random(seed).getrandbits(64) & 0xEEEEEEEEEEEEEEEE
            for seed in range(3000)
        },
    )
    slab_pairs_df = hamming._pair_slabs(
        hamming._assign_buckets(skewed_df, hamming.key_masks(3000, 3), lots=240),
        radius=3,
        slab_size=100,
    )
    assert slab_pairs_df.select(F.max(F.size("fingerprints"))).first()[0] < 150


def test_single_shingle_yields_its_hash_and_tied_bits_are_zero(corpus):
    docs = corpus(["É  B\tc", "one", "a b c d"])
    hashes_df = docs.limit(1).selectExpr(
        "xxhash64('É b c')", "xxhash64('one')", "xxhash64('a b c') & xxhash64('b c d')"
    )
    assert_rows_equal(simhash(docs, shingle_words=3), enumerate(hashes_df.first()))


def test_groups_near_duplicates_and_edge_case_rows(corpus):
    rows = [
        *make_edge_case_rows(),
        *(
            (
                doc_id,
                replace_random_words(
                    generate_text(doc_id % 3, 900), doc_id, doc_id // 3
                ),
            )
            for doc_id in range(45)
        ),
    ]
    expected = [
        (doc_id, to_signed_int64(value), component_id)
        for doc_id, value, component_id in expected_groups(rows)
    ]
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    docs = with_conflicting_columns(corpus(rows)).withColumns(
        dict.fromkeys(["lowest", "fingerprint"], F.lit("old"))
    )
    grouped_df = group_near_duplicates(
        docs, shingle_words=3, keep=["doc_id", "row", "lowest", "fingerprint"]
    )
    assert grouped_df.columns == [
        "doc_id",
        "row",
        "lowest",
        "fingerprint",
        "component_id",
    ]
    assert_rows_equal(grouped_df.drop("row", "lowest"), expected)


def test_deduplication_keeps_one_row_per_component(corpus):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 50)
    rows = [
        (7, text),
        (5, replace_random_words(text, 1, 1)),
        (None, text),
        (8, other_text),
        (8, other_text),
    ]
    rows += [(None, "alone"), (3, None), (4, " ")]
    deduplicated_df = drop_near_duplicates(with_conflicting_columns(corpus(rows)))
    assert_rows_equal(
        deduplicated_df,
        with_conflicting_columns(
            corpus([rows[1], rows[3], rows[5], rows[6]])
        ).collect(),
    )


def test_empty_input(corpus):
    assert_rows_equal(group_near_duplicates(corpus([])), [])
    assert_rows_equal(drop_near_duplicates(corpus([])), [])


def test_simhash_groups_query_matches_reference(spark, sample_dirs):
    rows = expected_groups(
        read_rows(sample_dirs["medium"], "documents", "doc_id", "text")
    )
    assert_rows_equal(
        simhash_groups(spark, sample_dirs["medium"]),
        (
            (doc_id, f"{value:016x}", component_id)
            for doc_id, value, component_id in rows
        ),
    )
