import math
import struct
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwright.llm.lattice import Lattice, PieceVocabulary
from shelfwright.llm.likelihood import load_pieces, score_likelihood
from shelfwright.llm.queries import document_likelihoods
from tests.llm.support import (
    SYLLABLES,
    split_on_whitespace,
    is_in_fold,
    make_edge_case_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

WEIGHTS = {
    b" ": 5.0,
    b"a": 9.0,
    b"b": 4.0,
    b" a": 3.0,
    b"ab": 6.0,
    b"aba": 2.0,
    b"bb": 1.0,
    "é".encode(): 2.0,
}
PIECES = PieceVocabulary.weighted(WEIGHTS)
PIECE_IDS = {
    piece: i
    for i, piece in enumerate(WEIGHTS | {bytes([byte]): 0 for byte in range(256)})
}


def enumerate_segmentations(data):
    """Yield every segmentation of the bytes as a list of piece IDs."""
    if not data:
        yield []
    for end in range(1, len(data) + 1):
        if data[:end] in PIECE_IDS:
            yield from (
                [PIECE_IDS[data[:end]], *rest]
                for rest in enumerate_segmentations(data[end:])
            )


def reference_baseline_scores(rows, is_train):
    """Yield the expected `(n_tokens, n_known, train_tokens, base_score)` for each row."""
    tokenized_docs = [[*split_on_whitespace(text), None] for _, text in rows]
    counts = Counter(
        token
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
        if is_train(doc_id)
        for token in tokens
    )
    total = counts.total()
    for tokens in tokenized_docs:
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield len(tokens), sum(token in counts for token in tokens), total, score


@settings(deadline=None)
@given(st.lists(st.text("abéx", max_size=7), min_size=1, max_size=4))
def test_lattice_sums_over_all_segmentations(words):
    likelihoods = []
    expected_counts = np.zeros(len(PIECE_IDS))
    for frequency, word in enumerate(words, 1):
        paths = [
            (path, PIECES.probabilities[path].prod())
            for path in enumerate_segmentations(b" " + word.encode())
        ]
        likelihoods.append(sum(prob for _, prob in paths))
        for path, prob in paths:
            np.add.at(expected_counts, path, frequency * prob / likelihoods[-1])
    lattice = Lattice(pa.array(words), PIECES)
    log_weights = np.log(PIECES.probabilities)
    assert lattice.log_likelihoods(log_weights) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_uses(
        log_weights, np.arange(1, len(words) + 1)
    ) == pytest.approx(expected_counts)


def test_long_text_without_spaces_uses_few_lattice_steps():
    lattice = Lattice(pa.array(["", "éabab", "éabab" * 100_000]), PIECES)
    space_score, single_score, repeated_score = lattice.log_likelihoods(
        np.log(PIECES.probabilities)
    )
    assert repeated_score == pytest.approx(
        space_score + 100_000 * (single_score - space_score)
    )
    assert all(len(section._steps) < 10 for _, section in lattice._sections())


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["ab", "b", "bbbbbbb", "aba", "é"]), max_size=40),
        min_size=1,
        max_size=3,
    )
)
def test_strided_lattice_matches_full_lattice(word_parts):
    words = pa.array([*map("".join, word_parts), "ab" * 150])
    log_weights = np.log(PIECES.probabilities)
    full = Lattice(words, PIECES, stride=10_000)
    counts = np.arange(1, len(words) + 1)
    for strided in (Lattice(words, PIECES, stride) for stride in (3, 5)):
        assert strided.log_likelihoods(log_weights) == pytest.approx(
            full.log_likelihoods(log_weights), rel=1e-12
        )
        assert strided.expected_uses(log_weights, counts) == pytest.approx(
            full.expected_uses(log_weights, counts)
        )


def test_long_single_character_run_uses_bounded_memory():
    pieces = PieceVocabulary.weighted({b"-" * size: 1.0 for size in range(1, 17)})
    words = pa.array(["-" * 1_000_000])
    log_weights = np.log(pieces.probabilities)
    tracemalloc.start()
    lattice = Lattice(words, pieces)
    (score,), piece_counts = lattice.log_likelihoods(
        log_weights
    ), lattice.expected_uses(log_weights, np.array([1]))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert -math.inf < score < 0 and piece_counts[:16] @ np.arange(
        1, 17
    ) == pytest.approx(1_000_000)
    assert peak < 10_000_000


def test_loaded_unigram_model_matches_sum_over_sentencepiece_segmentations(tmp_path):
    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    # Synthetic model in protobuf wire format: a piece of type UNKNOWN, then pieces with a text and a score.
    probs = {
        "▁": 0.3,
        "a": 0.25,
        "b": 0.15,
        "▁a": 0.1,
        "ab": 0.15,
        "bab": 0.05,
        "z": 1e-12,
    }
    entries = [
        encode_field(1, piece.encode()) + b"\x15" + struct.pack("<f", math.log(p))
        for piece, p in probs.items()
    ]
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(
        b"".join(
            encode_field(1, entry)
            for entry in [encode_field(1, b"<unk>") + b"\x18\x02", *entries]
        )
    )

    segmentations = sentencepiece.SentencePieceProcessor(
        model_file=str(model_path)
    ).nbest_encode_as_pieces("ababa", 100)
    expected = sum(
        math.prod(map(probs.get, segmentation)) for segmentation in segmentations
    )
    pieces = load_pieces(str(model_path))
    actual = Lattice(pa.array(["ababa"]), pieces).log_likelihoods(
        np.log(pieces.probabilities)
    )
    assert len(segmentations) > 5 and actual == pytest.approx([math.log(expected)])


def test_untrained_model_scores_from_vocabulary_only(corpus):
    # With no training data, the end-of-text probability before each piece is 1/2.
    word_probs = [
        sum(
            (PIECES.probabilities[path] / 2).prod()
            for path in enumerate_segmentations(word)
        )
        for word in (b" aba", b" bb")
    ]
    actual = dict(
        score_likelihood(corpus(["ABA\nbb", None]), PIECES, F.lit(False))
        .select("doc_id", "score")
        .collect()
    )
    assert actual == pytest.approx(
        {0: math.log10(math.prod(word_probs) / 2), 1: math.log10(1 / 2)}
    )


def test_in_memory_lookup_and_join_give_same_scores_for_edge_cases(corpus):
    rows = [
        *((doc_id, generate_text(doc_id, 40)) for doc_id in range(30)),
        *make_edge_case_rows(),
    ]
    docs = with_conflicting_columns(corpus(rows))
    in_memory_scores, join_scores = (
        np.array(
            sorted(
                row[1:]
                for row in score_likelihood(
                    docs, PIECES, F.expr("doc_id % 2 = 0"), 1, size
                ).collect()
            )
        )
        for size in (100_000, 3)
    )
    assert in_memory_scores == pytest.approx(join_scores)
    assert in_memory_scores[:, :4] == pytest.approx(
        np.array(
            sorted(
                reference_baseline_scores(
                    rows, lambda doc_id: doc_id is not None and doc_id % 2 == 0
                )
            )
        )
    )


def test_adaptation_improves_likelihood_of_held_out_in_domain_text(corpus):
    pieces = PieceVocabulary.weighted(
        {piece.encode(): 1.0 for syllables in SYLLABLES.values() for piece in syllables}
    )
    docs = corpus(
        [
            generate_text(0, 100),
            generate_text(1, 100, "north"),
            *(generate_text(seed, 2_000) for seed in range(2, 12)),
        ]
    )
    before, after = (
        dict(
            score_likelihood(docs, pieces, F.expr("doc_id > 1"), iterations)
            .select("doc_id", "score")
            .collect()
        )
        for iterations in (0, 1)
    )
    assert after[0] > 0.7 * before[0]
    assert after[0] > 0.7 * after[1]


def test_empty_input(corpus):
    assert score_likelihood(corpus([]), PIECES, F.lit(True)).collect() == []


def test_document_likelihoods_query_matches_reference(spark, sample_dirs):
    rows = sorted(read_rows(sample_dirs["medium"], "documents", "doc_id", "text"))
    actual = sorted(document_likelihoods(spark, sample_dirs["medium"]).collect())
    assert [row[:2] for row in actual] == [
        (doc_id, is_in_fold(doc_id, 7)) for doc_id, _ in rows
    ]
    expected = np.array(
        list(reference_baseline_scores(rows, lambda doc_id: not is_in_fold(doc_id, 7)))
    )
    assert np.array([row[2:6] for row in actual]) == pytest.approx(expected, rel=1e-9)
    assert all(-math.inf < row.score < 0 for row in actual)
