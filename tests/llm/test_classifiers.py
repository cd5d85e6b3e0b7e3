"""Tests for toxicity scoring and language identification. The insults are nonsense words made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pyarrow as pa
import pytest

from shelfwright.llm.arrays import GOLDEN_GAMMA, offsets_to_segment_ids
from shelfwright.llm.languages import (
    NGRAM_BYTES,
    drop_rejected,
    identify_languages,
    train_language_model,
)
from shelfwright.llm.queries import document_languages, toxicity_scores
from shelfwright.llm.sampling import sample_by_label
from shelfwright.llm.texts import ALPHANUMERIC, TextBuffer, TokenizedWords
from shelfwright.llm.toxicity import (
    BASELINE_LOGIT,
    STEM_BYTES,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    ascii_lower,
    is_in_fold,
    make_edge_case_rows,
    generate_text,
    read_rows,
    assert_rows_equal,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
LANGUAGE_DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = random.Random(1)
    docs = []
    labels = [(None, 1), (1, None), (2, 0), (2, 0), (9_999, 1)]
    for doc_id in range(400):
        insult = f" {rng.choice(['grumbak', 'grumbel', 'snorkwit'])} " * (
            doc_id % 8 == 0
        )
        docs.append(
            (
                doc_id,
                f"{generate_text(doc_id, rng.randint(5, 90))}{insult or ' '}{generate_text(-doc_id, 20)}",
            )
        )
        labels.append((doc_id, int(bool(insult) or doc_id % 97 == 1)))
    return train_toxicity(
        spark.createDataFrame(docs + make_edge_case_rows(), DOCUMENTS_SCHEMA),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (doc_id, generate_text(doc_id, 5 + doc_id, lang), lang)
        for doc_id in range(60)
        for lang in SYLLABLES
    ]
    rows += [(1, None, "north"), (2, "123", "numbers"), (3, generate_text(3, 50), None)]
    return train_language_model(spark.createDataFrame(rows, LANGUAGE_DOCUMENTS_SCHEMA))


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    rows = [
        (doc_id, f"text {doc_id:04}", "rare" if doc_id < 20 else "common")
        for doc_id in range(1_000)
    ]
    docs = spark.createDataFrame(rows + rows[-1:] * 500, LANGUAGE_DOCUMENTS_SCHEMA)
    sample = sample_by_label(docs, "lang", max_rows=100, max_bytes=10_000)
    assert (len(sample.texts), list(sample.labels).count("rare")) == (100, 20)
    assert sample.weights.sum() == pytest.approx(1_000)
    assert (
        sample_by_label(docs.repartition(5), "lang", max_rows=100, max_bytes=450).texts
        == sample.texts[:50]
    )


def test_learns_toxic_sentences_from_document_labels(corpus, toxicity_model):
    prefix = f"😀 {generate_text(1_000, 27)}\n"
    insult = "Ba lo GRUMBOR te"
    texts = [
        f"{prefix}{insult}! {generate_text(1_001, 3_000)}",
        generate_text(1_002, 200),
        "snorkwit. ca. snorkwit",
    ]
    toxic, clean, two_insults = sorted(
        score_toxicity(corpus(texts), toxicity_model).collect()
    )
    assert toxic.score > 0.8 and [span[:2] for span in toxic.offending] == [
        (len(prefix), len(prefix + insult))
    ]
    assert clean.score < 0.1 and clean.offending == []
    first_score, second_score = (sentence.score for sentence in two_insults.offending)
    assert 1 - two_insults.score == pytest.approx(
        (1 - first_score) * (1 - second_score), rel=0.05
    )


def test_toxicity_scores_match_reference_noisy_or(corpus, toxicity_model):
    weights = dict(zip(toxicity_model.features.keys.tolist(), toxicity_model.weights))

    def extract_features(word):
        stems = (
            (int.from_bytes(word.encode()[:size], "little") | size << 56)
            * GOLDEN_GAMMA
            % 2**64
            for size in STEM_BYTES
        )
        return {
            value >> 21
            for value in (
                int(
                    TokenizedWords(TextBuffer(pa.array([word])), ALPHANUMERIC).hashes()[
                        0
                    ]
                ),
                *stems,
            )
        }

    def non_toxic_probability(log_odds):
        return 1 / (1 + math.exp(log_odds))

    def score_sentences(text):
        for sentence in re.split(r"[.!?](?=\s)|\n", ascii_lower(text)):
            features = set().union(*map(extract_features, re.findall(r"\w+", sentence)))
            yield 1 - non_toxic_probability(
                BASELINE_LOGIT + sum(weights.get(key, 0) for key in features)
            ) / non_toxic_probability(BASELINE_LOGIT)

    rng = random.Random(2)
    parts = [
        "Grumbak",
        "grumbel",
        "snorkwit",
        "snor",
        "calo",
        "miña",
        *" " * 6,
        *".!?\n,",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(150)]
    for text, (_, score, offending) in zip(
        texts, sorted(score_toxicity(corpus(texts), toxicity_model).collect())
    ):
        scores = list(score_sentences(text))
        assert score == pytest.approx(
            1
            - non_toxic_probability(toxicity_model.leak)
            * math.prod(1 - p for p in scores)
        )
        assert [sentence.score for sentence in offending] == pytest.approx(
            [p for p in scores if p >= 0.3]
        )


def test_edge_case_rows_score_as_non_toxic(corpus, toxicity_model):
    rows = [row for row in make_edge_case_rows() if row[0] != 904]
    result = score_toxicity(with_conflicting_columns(corpus(rows)), toxicity_model)
    assert_rows_equal(
        result.selectExpr("doc_id", "score BETWEEN 0 AND 0.1", "offending"),
        [(doc_id, True, []) for doc_id, _ in rows],
    )
    assert_rows_equal(score_toxicity(corpus([]), toxicity_model), [])


def test_length_alone_does_not_make_a_text_toxic(corpus, toxicity_model):
    assert (
        score_toxicity(corpus([generate_text(1, 60_000)]), toxicity_model).first().score
        < 0.3
    )


@pytest.mark.parametrize(
    ("labels", "toxic"), [([], False), ([(0, 0)], False), ([(0, 1), (1, 1)], True)]
)
def test_single_class_or_empty_labels_give_constant_prediction(
    spark, corpus, labels, toxic
):
    docs = corpus(["some words", None])
    model = train_toxicity(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert [row.score > 0.5 for row in score_toxicity(docs, model).collect()] == [
        toxic,
        toxic,
    ]


def test_toxicity_f1_on_held_out_documents(spark, sample_dirs):
    labels = dict(read_rows(sample_dirs["large"], "labels", "doc_id", "toxic"))
    result = toxicity_scores(spark, sample_dirs["large"]).collect()
    assert all(
        row.held_out == is_in_fold(row.doc_id, 4)
        and row.predicted == (row.score >= 0.3)
        for row in result
    )
    pairs = [
        (row.predicted, labels[row.doc_id])
        for row in result
        if row.held_out and row.doc_id in labels
    ]
    true_positives = pairs.count((1, 1))
    errors = pairs.count((1, 0)) + pairs.count((0, 1))
    assert 2 * true_positives / (2 * true_positives + errors) > 0.85


def test_identifies_language_of_unseen_texts_of_any_length(corpus, language_model):
    cases = [
        (generate_text(1_000 + size, size, lang).upper(), lang)
        for lang in SYLLABLES
        for size in (3, 30, 3_000)
    ]
    cases.append((generate_text(1, 200_000, "east"), "east"))
    result = identify_languages(corpus([text for text, _ in cases]), language_model)
    expected = [(doc_id, lang, True, False) for doc_id, (_, lang) in enumerate(cases)]
    assert_rows_equal(
        result.selectExpr("doc_id", "lang_pred", "score BETWEEN 0.1 AND 1", "rejected"),
        expected,
    )


def test_language_scores_match_reference_cosine_similarity(corpus, language_model):
    index = language_model.centroids
    centroids = defaultdict(dict)
    for feature, centroid_id, weight in zip(
        offsets_to_segment_ids(index.offsets).tolist(),
        index.centroids.tolist(),
        index.weights,
    ):
        centroids[centroid_id][feature] = float(weight)

    def predict_language(text):
        encoded = b" ".join(
            [b"", *re.findall(rb"[a-z\x80-\xff]+", text.lower().encode()), b""]
        )
        ngrams = (
            encoded[i : i + size]
            for size in NGRAM_BYTES
            for i in range(len(encoded) - size + 1)
        )
        counts = Counter(
            (int.from_bytes(ngram, "little") + len(ngram)) * 0x9E3779B1 % 2**32 >> 15
            for ngram in ngrams
        )
        vector = {
            feature: math.sqrt(count) * float(language_model.idf[feature])
            for feature, count in counts.items()
        }
        dot_products = {
            i: sum(x * centroid.get(key, 0) for key, x in vector.items())
            for i, centroid in sorted(centroids.items())
        }
        best = max(dot_products, key=dot_products.get)
        norm_product = math.hypot(*vector.values()) * math.hypot(
            *centroids[best].values()
        )
        return language_model.languages[best], pytest.approx(
            dot_products[best] / norm_product, abs=1e-5
        )

    lang_pairs = permutations(SYLLABLES, 2)
    texts = [
        f"{generate_text(i, i, lang_a)}, 1 {generate_text(i, 20, lang_b)}"
        for lang_a, lang_b in lang_pairs
        for i in range(40)
    ]
    result = sorted(identify_languages(corpus(texts), language_model).collect())
    assert [(row.lang_pred, row.score) for row in result] == list(
        map(predict_language, texts)
    )


def test_language_ties_break_alphabetically(spark, corpus):
    rows = [
        (doc_id, generate_text(doc_id, 30), lang)
        for doc_id in range(12)
        for lang in ("zulu", "bravo", "kilo")
    ]
    model = train_language_model(spark.createDataFrame(rows, LANGUAGE_DOCUMENTS_SCHEMA))
    result = identify_languages(corpus([generate_text(99, 30), "ξψ"]), model)
    assert_rows_equal(
        result.select("doc_id", "lang_pred", "rejected"),
        [(0, "bravo", False), (1, "bravo", True)],
    )


def test_model_with_many_languages_keeps_multiple_centroids_per_language(spark, corpus):
    def make_text(language, seed):
        letters = random.Random(language).sample(
            [chr(0x4E00 + i) for i in range(20_000)], 6
        )
        return "".join(random.Random(seed).choices([*letters, " "], k=30))

    rows = [
        (0, make_text(language, seed), str(language))
        for language in range(1_100)
        for seed in range(8)
    ]
    model = train_language_model(spark.createDataFrame(rows, LANGUAGE_DOCUMENTS_SCHEMA))
    assert Counter(Counter(model.languages).values()) == {4: 1_100}
    assert len(model.centroids.weights) < 3 * sum(len(row[1].encode()) for row in rows)
    result = identify_languages(
        corpus(make_text(language, 99) for language in range(0, 1_100, 10)), model
    )
    assert_rows_equal(
        result.select("doc_id", "lang_pred"),
        [(doc_id, str(10 * doc_id)) for doc_id in range(110)],
    )


def test_language_model_trains_when_all_texts_are_very_long(spark):
    rows = [
        (doc_id, generate_text(doc_id, 2_000, lang) * 80, lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 2)
    ]
    docs = spark.createDataFrame([*rows, (9, None, "east")], LANGUAGE_DOCUMENTS_SCHEMA)
    result = identify_languages(docs, train_language_model(docs)).select(
        "doc_id", "lang_pred", "rejected"
    )
    assert_rows_equal(
        result, [*((doc_id, lang, False) for doc_id, _, lang in rows), (9, "und", True)]
    )


def test_rejects_unknown_languages_and_texts_without_letters(corpus, language_model):
    rows = [
        (1, "Το γρήγορο καφέ ζώο πηδάει ψηλά"),
        (2, "xwxw jjpq wqwq " * 20),
        (3, "12 + 34"),
        *make_edge_case_rows(),
    ]
    docs = with_conflicting_columns(corpus(rows))
    undetermined = identify_languages(docs, language_model).filter("lang_pred = 'und'")
    assert_rows_equal(
        undetermined,
        [(doc_id, "und", 0.0, True) for doc_id in (3, 900, 901, 902, 903, None)],
    )
    accepted = drop_rejected(docs, language_model)
    assert accepted.columns == docs.columns
    assert_rows_equal(
        accepted.select("doc_id"), [(904,), (907,), (907,), (907,), (None,)]
    )


def test_language_with_two_scripts_gets_centroid_per_script(spark, corpus):
    rows = [
        (doc_id, generate_text(doc_id, 80, "east" if doc_id % 3 else "north"), "mixed")
        for doc_id in range(60)
    ]
    model = train_language_model(spark.createDataFrame(rows, LANGUAGE_DOCUMENTS_SCHEMA))
    result = identify_languages(
        corpus([generate_text(100, 500, "east"), generate_text(100, 500, "north")]),
        model,
    )
    assert min(row.score for row in result.collect()) > 0.9


def test_empty_language_model_rejects_only_texts_without_letters(spark, corpus):
    model = train_language_model(spark.createDataFrame([], LANGUAGE_DOCUMENTS_SCHEMA))
    assert_rows_equal(
        identify_languages(corpus(["word", "1"]), model),
        [(0, "und", 0.0, False), (1, "und", 0.0, True)],
    )
    assert_rows_equal(identify_languages(corpus([]), model), [])


def test_language_accuracy_on_held_out_documents(spark, sample_dirs):
    labels = dict(read_rows(sample_dirs["medium"], "documents", "doc_id", "lang"))
    held_out = [
        row
        for row in document_languages(spark, sample_dirs["medium"]).collect()
        if row.held_out
    ]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in labels if is_in_fold(doc_id, 4)
    }
    assert sum(
        row.lang_pred == labels[row.doc_id] and not row.rejected for row in held_out
    ) > 0.95 * len(held_out)
