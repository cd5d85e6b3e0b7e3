from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from shelfwright.llm.arrays import GOLDEN_GAMMA
from shelfwright.llm.syncmers import (
    FINE_SIZES,
    add_fingerprints,
    add_similarity,
    explode_anchors,
)
from tests.llm.support import (
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    assert_rows_equal,
    with_conflicting_columns,
)

REPETITIVE_TEXTS = [
    *("abcdefghijklm"[:period] * (4_000 // period) for period in (1, 2, 5, 7, 13)),
    ("\0" * 20 + "x") * 200,
    "".join("\0" * (10 + size * size % 37) + "|" for size in range(400)),
]


def reference_closed_syncmers(data, k, s):
    smer_hashes = [
        int.from_bytes(data[i : i + s], "little") * GOLDEN_GAMMA % 2**64 >> 32
        for i in range(len(data) - s + 1)
    ]
    windows = (smer_hashes[i : i + k - s + 1] for i in range(len(data) - k + 1))
    return [
        i for i, hashes in enumerate(windows) if min(hashes) in (hashes[0], hashes[-1])
    ]


@pytest.mark.parametrize(("k", "s"), [(32, 8), (13, 3)])
def test_anchors_are_context_independent_closed_syncmers(corpus, k, s):
    passage = generate_text(1, 200, "east")
    texts = [
        passage,
        f"{generate_text(2, 12_000)} {passage}",
        "ab" * 100,
        f"{passage}!",
    ]
    positions_by_doc = defaultdict(list)
    anchors_by_kmer = defaultdict(set)
    for doc_id, anchor, position in explode_anchors(
        add_fingerprints(corpus(texts).coalesce(1), k=k, s=s)
    ).collect():
        positions_by_doc[doc_id].append(position)
        anchors_by_kmer[texts[doc_id].encode()[position : position + k]].add(anchor)
    assert positions_by_doc == {
        doc_id: reference_closed_syncmers(text.encode(), k, s)
        for doc_id, text in enumerate(texts)
    }
    assert all(len(anchors) == 1 for anchors in anchors_by_kmer.values())
    assert (
        max(current - previous for previous, current in pairwise(positions_by_doc[1]))
        <= k - s
    )


def test_similarity_reflects_text_overlap(spark):
    first = generate_text(1, 400)
    second = generate_text(2, 400)
    other = generate_text(3, 400)
    cases = [
        (first + second, first + second, 1, 1),
        (first + second, second + first, 0.97, 0.999),
        (first, replace_random_words(first, 1, 4), 0.85, 0.99),
        (first + second, first + other, 0.45, 0.55),
        (first, first * 3, 0.45, 0.55),
        (first, other, 0, 0),
        ("a" * 500, "a" * 500, 1, 1),
        ("short", "short", 1, 1),
        ("short", "shorter", 0, 0),
        ("a short line of text", "a short line, edited", 0.3, 0.7),
        (None, "", 1, 1),
        ("", first, 0, 0),
    ]
    pairs_df = spark.createDataFrame(
        [(i, a, b) for i, (a, b, *_) in enumerate(cases)],
        "doc_id int, a string, b string",
    )
    fingerprints_df = add_fingerprints(pairs_df.coalesce(1), {"of_a": "a", "of_b": "b"})
    actual = add_similarity(
        fingerprints_df, {"there": ("of_a", "of_b"), "back": ("of_b", "of_a")}
    ).collect()
    assert len(actual) == len(cases)
    for i, similarity_ab, similarity_ba in actual:
        assert cases[i][2] <= similarity_ab == similarity_ba <= cases[i][3], i


def test_similarity_matches_adjacent_anchor_reference(spark):
    def reference_similarity(*texts):
        encoded_texts = [text.encode() for text in texts]
        k, s = FINE_SIZES if max(map(len, encoded_texts)) <= 192 else (32, 8)
        anchors = [reference_closed_syncmers(data, k, s) for data in encoded_texts]
        segments = [
            [data[first : second + k] for first, second in pairwise(positions)]
            for data, positions in zip(encoded_texts, anchors)
        ]
        matched = set()
        for side, side_segments in enumerate(segments):
            remaining_counts = Counter(segments[1 - side])
            for i, segment in enumerate(side_segments):
                remaining_counts[segment] -= 1
                matched |= (
                    {(side, i), (side, i + 1)}
                    if remaining_counts[segment] >= 0
                    else set()
                )
        return len(matched) / sum(map(len, anchors))

    cases = [
        (
            generate_text(size, size),
            replace_random_words(generate_text(size, size), 1, 1 + size // 30),
        )
        for size in range(4, 200, 5)
    ]
    cases += [
        (text[:700], f"{generate_text(1, 9)} {text[:450]}") for text in REPETITIVE_TEXTS
    ]
    pairs_df = spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(cases)], "doc_id int, a string, b string"
    )
    similarity_df = add_similarity(
        add_fingerprints(pairs_df.coalesce(2), {"of_a": "a", "of_b": "b"}),
        {"near": ("of_a", "of_b")},
    )
    assert all(0 < reference_similarity(*pair) < 1 for pair in cases[1:])
    assert_rows_equal(
        similarity_df,
        [(i, reference_similarity(*pair)) for i, pair in enumerate(cases)],
    )


def test_repetitive_text_fingerprints_keep_all_anchors_and_are_smaller_than_input(
    corpus,
):
    fingerprints_df = add_fingerprints(
        corpus([*REPETITIVE_TEXTS, "-" * 140_000]), keep=["text"]
    )
    assert all(
        len(fingerprint) < len(text) for text, fingerprint in fingerprints_df.collect()
    )
    anchors_table = explode_anchors(
        add_fingerprints(corpus([*REPETITIVE_TEXTS, "-" * 140_000]))
    ).toArrow()
    expected = [
        position
        for text in [*REPETITIVE_TEXTS, "-" * 140_000]
        for position in reference_closed_syncmers(text.encode(), 32, 8)
    ]
    assert anchors_table["position"].to_pylist() == expected


def test_fingerprints_are_equal_iff_texts_are_equal(corpus):
    actual = add_fingerprints(
        with_conflicting_columns(corpus(make_edge_case_rows() * 2)), keep=["text"]
    ).collect()
    assert len(actual) == 2 * len(make_edge_case_rows())
    distinct_texts = {text or "" for text, _ in actual}
    assert (
        len({(text or "", fingerprint) for text, fingerprint in actual})
        == len(distinct_texts)
        == len({fingerprint for _, fingerprint in actual})
    )
    assert {fingerprint for text, fingerprint in actual if not text} == {""}


def test_handles_inputs_without_anchors(spark, corpus):
    pairs_df = spark.createDataFrame([(1, None, "")], "doc_id int, a string, b string")
    assert_rows_equal(add_similarity(pairs_df, {"near": ("a", "b")}), [(1, 1.0)])
    assert_rows_equal(add_fingerprints(corpus([""])), [(0, "")])
    assert_rows_equal(explode_anchors(add_fingerprints(corpus([]))), [])
