import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfwright.llm import prefixes
from shelfwright.llm.jaccard import count_links, drop_similar, group_similar
from shelfwright.llm.prefixes import Tile, prefix_signatures, shingle_sets
from shelfwright.llm.queries import similar_documents
from tests.llm.support import (
    split_on_whitespace,
    replace_random_words,
    make_edge_case_rows,
    get_query_plan,
    generate_text,
    read_rows,
    assert_rows_equal,
    with_conflicting_columns,
)
from tests.support import settings


def brute_force_similar_pairs(rows, shingle_size, threshold):
    """Return each row's shingle set and all row index pairs whose Jaccard similarity is at least `threshold`."""
    words = [split_on_whitespace(text) for _, text in rows]
    sets = [
        (
            {
                " ".join(w[i : i + shingle_size])
                for i in range(max(len(w) - shingle_size + 1, 1))
            }
            if w
            else set()
        )
        for w in words
    ]
    pairs = []
    for a, b in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(sets[a]), len(sets[b])))
        overlap = (
            len(sets[a] & sets[b]) if min_size >= 0.99 * threshold * max_size else 0
        )
        if overlap and Fraction(overlap, min_size + max_size - overlap) >= Fraction(
            str(threshold)
        ):
            pairs.append((a, b))
    return sets, pairs


def brute_force_components(rows, shingle_size, threshold):
    """Return `(doc_id, n_shingles, component_id)` for each row."""
    sets, pairs = brute_force_similar_pairs(rows, shingle_size, threshold)
    labels = list(range(len(rows)))
    for a, b in pairs:
        labels = [labels[a] if label == labels[b] else label for label in labels]
    member_ids = [
        [
            doc_id
            for (doc_id, _), row_label in zip(rows, labels)
            if row_label == label and doc_id is not None
        ]
        for label in labels
    ]
    return [
        (doc_id, len(shingles), min(members, default=None))
        for (doc_id, _), shingles, members in zip(rows, sets, member_ids)
    ]


def make_near_threshold_rows():
    rng = random.Random(5)
    base = generate_text(1, 150)
    passage = generate_text(2, 120)
    near_duplicates = [
        replace_random_words(base, seed, rng.randint(1, 3)) for seed in range(150)
    ]
    chain = [generate_text(3, 200)]
    for seed in range(25):
        chain.append(replace_random_words(chain[-1], seed, 3))
    shared_prefix_texts = [
        f"{passage} {generate_text(seed, rng.randint(5, 40))}"
        for seed in range(100, 160)
    ]
    short_texts = ["a b", "A  b", "a b c", "a b c d e", "a b c d e f", "a b\tc d e"]
    texts = [
        *near_duplicates,
        *chain,
        *shared_prefix_texts,
        *short_texts,
        *[generate_text(4, 50)] * 80,
        chain[3],
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(17, 20), Fraction(1)], ids=str
)
def test_similar_sets_share_signature_within_both_size_bounds(threshold):
    rng, num_similar = np.random.default_rng(3), 0
    for _ in range(700):
        size = int(rng.choice([1, 2, 3, 7, 9, 17, 34, 70, 140]))
        tokens = np.sort(rng.integers(0, 2**64, size, np.uint64))
        tiers = rng.choice(rng.integers(1, 14, rng.integers(1, 5)), size)
        x, y = (rng.random(size) > (1 - threshold) / 2 for _ in range(2))
        tiers[(x != y) & (rng.random(size) < 0.3)] = 0
        if (x & y).any() and Fraction(
            int((x & y).sum()), int((x | y).sum())
        ) >= threshold:
            x_bounds, y_bounds = (
                dict(zip(*prefix_signatures(tokens[mask], tiers[mask], threshold)))
                for mask in (x, y)
            )
            assert any(
                x_bounds[signature] >= y.sum() and y_bounds[signature] >= x.sum()
                for signature in x_bounds.keys() & y_bounds.keys()
            )
            num_similar += 1
    assert num_similar > 200


def test_signatures_use_single_rare_tokens_and_bounded_combinations_of_frequent_tokens():
    tokens = np.sort(np.random.default_rng(1).integers(0, 2**64, 5_000, np.uint64))
    rare_signatures, _ = prefix_signatures(tokens, np.full(5_000, 1), Fraction(4, 5))
    frequent_signatures, _ = prefix_signatures(
        tokens, np.full(5_000, 12), Fraction(4, 5)
    )
    assert set(rare_signatures) == set(tokens[:1_001].view(np.int64))
    assert not set(frequent_signatures) & set(tokens.view(np.int64))
    assert 1_001 < len(frequent_signatures) < 20_000


@pytest.mark.parametrize("blocks", [1, 2])
@pytest.mark.parametrize("seed", range(10))
def test_tile_components_and_link_counts_match_brute_force(blocks, seed, monkeypatch):
    monkeypatch.setattr(prefixes, "BITS_PER_TOKEN", seed % 3)
    rng = np.random.default_rng(seed)
    threshold = Fraction(4, 5)
    # Using many rare tokens forces collisions in the bitmaps.
    probabilities = np.repeat([0.99, 0.02], [60, 300]) if seed % 2 else np.full(40, 0.8)
    tokens = rng.integers(0, 2**63, len(probabilities))
    sets = rng.random((40, len(probabilities))) < probabilities
    rows = [
        {"block": i % blocks, "tokens": tokens[mask], "room": rng.random()}
        for i, mask in enumerate(sets)
    ]
    sides = np.arange(40) % (2 if blocks == 2 else 40)
    adjacency = (
        5 * (sets & sets[:, None]).sum(2) >= 4 * (sets | sets[:, None]).sum(2)
    ) & (sides != sides[:, None])

    tile = Tile(pa.Table.from_pylist(rows), threshold)
    labels = tile.merged(np.arange(40))
    assert (
        (labels == labels[:, None])
        == np.linalg.matrix_power(adjacency | np.eye(40, dtype=bool), 40)
    ).all()
    assert (
        adjacency.any()
        and tile.link_counts(np.arange(40)).tolist()
        == (adjacency @ np.arange(40)).tolist()
    )


@pytest.mark.parametrize("block_tokens", [30_000, 8_000])
def test_near_threshold_groups_match_brute_force(corpus, block_tokens):
    rows = make_near_threshold_rows()
    expected = brute_force_components(rows, 5, 0.8)
    assert (
        len(
            [
                size
                for size in Counter(
                    component_id for *_, component_id in expected
                ).values()
                if size > 10
            ]
        )
        >= 4
    )
    assert_rows_equal(
        group_similar(
            with_conflicting_columns(corpus(rows)), block_tokens=block_tokens
        ),
        expected,
    )


def make_templated_pages(num_pages, num_words):
    """Generate pages that differ only in every twelfth word, which takes one of three values."""
    rng = random.Random(1)
    return [
        " ".join(f"w{i}-{rng.randrange(3) * (i % 12 == 5)}" for i in range(num_words))
        for _ in range(num_pages)
    ]


def test_templated_pages_match_brute_force(corpus):
    rows = list(enumerate(make_templated_pages(500, 144)))
    expected = brute_force_components(rows, 4, 0.85)
    assert 250 < len({component_id for *_, component_id in expected}) < 490
    assert_rows_equal(
        group_similar(corpus(rows), 4, 0.85, block_tokens=80_000), expected
    )


def test_similarity_bound_prunes_most_templated_page_pairs():
    tokens, offsets = shingle_sets(pa.array(make_templated_pages(800, 240)), 4)
    rows = [
        {"block": 0, "tokens": page_tokens, "room": 1.0}
        for page_tokens in np.split(tokens, offsets[1:-1])
    ]
    candidates = Tile(pa.Table.from_pylist(rows), Fraction(17, 20))._plausible(
        np.arange(800)
    )
    assert 0 < sum(mask.sum() for _, mask in candidates) < 100


def test_every_link_is_counted_once_across_blocks(corpus):
    rows = make_near_threshold_rows()
    link_counts = Counter(
        i for pair in brute_force_similar_pairs(rows, 5, 0.8)[1] for i in pair
    )
    assert_rows_equal(
        count_links(corpus(rows), block_tokens=30_000),
        [(doc_id, link_counts[i]) for i, (doc_id, _) in enumerate(rows)],
    )


def test_similarity_threshold_is_inclusive(corpus):
    words = [f"w{i}" for i in range(20)]
    texts = [" ".join(words), " ".join(words[:17]), " ".join(words[4:])]
    assert_rows_equal(
        group_similar(corpus(texts), shingle_words=1, threshold=0.85),
        [(0, 20, 0), (1, 17, 0), (2, 16, 2)],
    )


def test_drop_similar_keeps_one_row_per_group_and_preserves_columns(corpus):
    base = generate_text(1, 200)
    docs = with_conflicting_columns(
        corpus(
            [
                (None, base),
                (5, base),
                (3, replace_random_words(base, 1, 1)),
                *make_edge_case_rows(),
            ]
        )
    )
    deduplicated = drop_similar(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(
        deduplicated.select("doc_id", "text"),
        [(3, replace_random_words(base, 1, 1)), *set(make_edge_case_rows())],
    )


def test_drop_similar_handles_duplicate_and_null_ids_and_shuffles_texts_once(
    spark, corpus
):
    rows = [
        (doc_id, replace_random_words(generate_text(doc_id or 0, 200), seed, 1))
        for doc_id in (4, None)
        for seed in range(3)
    ]
    deduplicated = drop_similar(corpus(rows))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            len(
                re.findall(
                    r"Exchange\nInput \[\d+\]: .*(?:row|valueWithExtremumOrdering)#",
                    get_query_plan(deduplicated),
                )
            )
            == 1
        )
    assert_rows_equal(deduplicated.select("doc_id"), [(4,), (None,)])


def test_empty_input(corpus):
    assert_rows_equal(group_similar(corpus([])), [])


def test_similar_documents_query_matches_brute_force(spark, sample_dirs):
    rows = read_rows(sample_dirs["medium"], "documents", "doc_id", "text")
    assert_rows_equal(
        similar_documents(spark, sample_dirs["medium"]),
        brute_force_components(rows, 4, 0.85),
    )
