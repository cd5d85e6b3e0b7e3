"""Score documents for toxicity and locate the toxic sentences, training on document-level labels only.

Uses multiple-instance learning with a noisy-or (Maron and Lozano-Pérez, 1998; Viola, Platt and Zhang, 2005). A
logistic model assigns each sentence a probability, and a document is toxic if any of its sentences is toxic:

    P(toxic) = 1 - (1 - leak) * product over sentences of (1 - P(sentence))

The leak term absorbs toxic labels that no sentence explains, so they do not inflate the weights of non-toxic words. The
logistic curve is shifted so that a sentence with no evidence scores 0, so length alone never makes a text toxic.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwright.llm.arrays import (
    GOLDEN_GAMMA,
    KeyHashTable,
    offsets_to_segment_ids,
    segment_sums,
    to_struct_list_array,
    count_values,
)
from shelfwright.llm.sampling import sample_by_label
from shelfwright.llm.tasks import ID_COLUMNS, Columns, annotate, iter_block_bounds
from shelfwright.llm.texts import (
    ALPHANUMERIC,
    TEXT_TERMINATOR,
    TextBuffer,
    TokenizedWords,
)

MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_BYTES = 24 << 20
# Byte lengths of the prefixes used as features alongside the full word, so that inflected forms share features.
STEM_BYTES = (3, 4, 5, 6)
# Minimum G statistic for a feature to count as more frequent in toxic documents (p < 0.001).
SIGNIFICANCE_THRESHOLD = 10.83
# Log-odds of a sentence with no evidence. Fixed, because a learned intercept would bypass the weight penalty.
BASELINE_LOGIT = -5.0

_ROW_BITS = 20
_BLOCK_BYTES = 1 << 18


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-or model. The `weights` of a sentence's `features` are added to its logit. `leak` is also a logit."""

    features: KeyHashTable
    weights: np.ndarray
    leak: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    l1_penalty: float = 0.5,
    steps: int = 250,
) -> ToxicityModel:
    """Train a model on `docs` using `labels`, a DataFrame of `(doc_id, toxic)` where `toxic` is 0 or 1.

    Trains on a sample capped at `max_rows` texts and `max_bytes`, reweighted to the original class distribution.
    `l1_penalty` is the regularization strength. Null labels are ignored, and a text with conflicting labels counts
    towards both classes. If there are no toxic examples, all scores are close to 0.
    """
    sample = sample_by_label(docs, "toxic", max_rows, max_bytes, labels)
    is_toxic = sample.labels == 1
    if not is_toxic.any():
        return ToxicityModel(KeyHashTable(np.empty(0)), np.empty(0), leak=-10.0)

    features = _select_features(
        sample.texts.filter(is_toxic), sample.texts.filter(~is_toxic)
    )
    doc_chunks = []
    sentence_chunks = []
    feature_chunks = []
    sentence_offset = 0
    for start, block in _iter_sentence_blocks(sample.texts):
        sentence_ids, feature_ids = block.occurrences(features)
        doc_chunks.append(start + block.rows)
        sentence_chunks.append(sentence_offset + sentence_ids)
        feature_chunks.append(feature_ids)
        sentence_offset += len(block.rows)
    bags = _TrainingBags(
        *map(np.concatenate, (doc_chunks, sentence_chunks, feature_chunks)),
        is_toxic,
        sample.weights / sample.weights.min(),
    )
    parameters = _fit_weights(bags, len(features), l1_penalty, steps)
    nonzero = np.flatnonzero(parameters[:-1])
    return ToxicityModel(
        KeyHashTable(features.keys[nonzero]),
        parameters[nonzero],
        leak=float(parameters[-1]),
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    sentence_threshold: float = 0.3,
    keep: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Add `score`, the text's toxicity probability, and `offending`, its sentences at or above the threshold.

    Each sentence is `(start, end, score)`, with code point offsets from its first word to the end of its last word
    (exclusive). A text with no words scores the model's leak probability.
    """

    def score_block(column: pa.Array) -> Columns:
        block = _Sentences(column)
        sentence_ids, feature_ids = block.occurrences(model.features)
        weight_sums = np.bincount(
            sentence_ids, model.weights[feature_ids], len(block.rows)
        )
        hazards = _softplus(BASELINE_LOGIT + weight_sums) - _softplus(BASELINE_LOGIT)
        scores = -np.expm1(-hazards)
        flagged = np.flatnonzero(scores >= sentence_threshold)
        start, end = block.spans(flagged)
        return [
            -np.expm1(-_softplus(model.leak) - segment_sums(hazards, block.by_text)),
            to_struct_list_array(
                block.rows[flagged],
                len(column),
                start=start,
                end=end,
                score=scores[flagged],
            ),
        ]

    schema = "score double, offending array<struct<start: bigint, end: bigint, score: double>>"
    return annotate(docs, score_block, schema, keep, block_bytes=_BLOCK_BYTES)


class _Sentences:
    """A block of texts split into sentences at line breaks and at `.`, `!` or `?` followed by whitespace."""

    def __init__(self, column: pa.Array):
        self._texts = TextBuffer(column)
        self._words = words = TokenizedWords(self._texts, ALPHANUMERIC)
        data = np.frombuffer(self._texts.raw, np.uint8)
        is_end_mark = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
        breaks = np.flatnonzero(
            is_end_mark & (np.roll(data, -1) <= ord(" "))
            | (data == ord("\n"))
            | (data == ord(TEXT_TERMINATOR))
        )
        self._first_words = count_values(
            np.append(0, np.searchsorted(words.starts, breaks))
        )[0]
        self.by_text = np.searchsorted(self._first_words, words.offsets)
        self.rows = offsets_to_segment_ids(self.by_text)

    def spans(self, sentence_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = self._first_words[sentence_ids]
        last = self._first_words[sentence_ids + 1] - 1
        return self._texts.code_points_at(
            self._words.starts[first]
        ), self._texts.code_points_at(self._words.ends[last])

    def occurrences(self, features: KeyHashTable) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence, feature) index pairs for the `features` found in this block."""
        pairs = []
        for keys in self._feature_keys():
            feature_ids = features.find(keys)
            word_ids = np.flatnonzero(feature_ids >= 0)
            pairs.append(
                np.searchsorted(self._first_words, word_ids, "right") - 1 << 32
                | feature_ids[word_ids]
            )
        distinct_pairs = count_values(np.concatenate(pairs))[0]
        return distinct_pairs >> 32, distinct_pairs & 0xFFFFFFFF

    def features_by_text(self) -> np.ndarray:
        """Return all feature keys, deduplicated within each text."""
        rows = offsets_to_segment_ids(self._words.offsets)
        return (
            count_values(
                np.concatenate(
                    [keys << _ROW_BITS | rows for keys in self._feature_keys()]
                )
            )[0]
            >> _ROW_BITS
        )

    def _feature_keys(self) -> Iterator[np.ndarray]:
        prefixes = self._words.heads()
        stem_hashes = (
            (prefixes & (1 << 8 * size) - 1 | size << 56) * GOLDEN_GAMMA
            for size in STEM_BYTES
        )
        for hashes in (self._words.hashes(), *stem_hashes):
            yield (hashes >> _ROW_BITS + 1).view(np.int64)


@dataclass(frozen=True)
class _TrainingBags:
    """Training data. `document` maps sentences to documents; `sentence` and `feature` index each feature occurrence."""

    document: np.ndarray
    sentence: np.ndarray
    feature: np.ndarray
    toxic: np.ndarray
    weights: np.ndarray

    def gradient(self, parameters: np.ndarray) -> np.ndarray:
        """Return the gradient of the negative log-likelihood with respect to the feature weights, then the leak."""
        hazards = _softplus(
            BASELINE_LOGIT
            + np.bincount(self.sentence, parameters[self.feature], len(self.document))
        )
        leak = _softplus(parameters[-1])
        totals = leak + np.bincount(
            self.document, hazards - _softplus(BASELINE_LOGIT), len(self.toxic)
        )
        grad_totals = self.weights * np.where(
            self.toxic, np.exp(-totals) / np.expm1(-totals), 1.0
        )
        grad_logits = grad_totals[self.document] * -np.expm1(-hazards)
        grad_weights = np.bincount(
            self.feature, grad_logits[self.sentence], len(parameters) - 1
        )
        return np.append(grad_weights, grad_totals.sum() * -np.expm1(-leak))


def _fit_weights(
    bags: _TrainingBags, num_features: int, l1_penalty: float, steps: int
) -> np.ndarray:
    """Fit using Adam with learning rate decay. Weights stay non-negative so that extra words cannot mask toxicity."""
    parameters = np.append(np.ones(num_features), -4.0)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, steps + 1):
        gradient = bags.gradient(parameters)
        gradient[:-1] += l1_penalty
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-3)
        )
        parameters -= 0.3 * (1 - step / (steps + 1)) * direction
        parameters[:-1] = parameters[:-1].clip(min=0)
    return parameters


def _select_features(toxic: pa.Array, non_toxic: pa.Array) -> KeyHashTable:
    """Select the features that occur in a significantly higher proportion of toxic texts, using a G-test."""
    keys, toxic_counts = count_values(
        np.concatenate(
            [block.features_by_text() for _, block in _iter_sentence_blocks(toxic)]
        )
    )
    candidates = KeyHashTable(keys)
    non_toxic_counts = np.zeros(len(keys))
    for _, block in _iter_sentence_blocks(non_toxic):
        feature_ids = candidates.find(block.features_by_text())
        np.add.at(non_toxic_counts, feature_ids[feature_ids >= 0], 1.0)

    pooled_rate = (toxic_counts + non_toxic_counts) / (len(toxic) + len(non_toxic))
    g_statistic = np.zeros(len(keys))
    for counts, total in (
        (toxic_counts, len(toxic)),
        (non_toxic_counts, len(non_toxic)),
    ):
        for observed, expected in (
            (counts, total * pooled_rate),
            (total - counts, total * (1 - pooled_rate)),
        ):
            g_statistic += (
                2
                * observed
                * np.log(np.maximum(observed, 1e-9) / np.maximum(expected, 1e-9))
            )
    return KeyHashTable(
        keys[
            (g_statistic >= SIGNIFICANCE_THRESHOLD)
            & (toxic_counts > len(toxic) * pooled_rate)
        ]
    )


def _iter_sentence_blocks(texts: pa.Array) -> Iterator[tuple[int, _Sentences]]:
    return (
        (start, _Sentences(texts[start:end]))
        for start, end in iter_block_bounds(texts, _BLOCK_BYTES)
    )


def _softplus(logits: np.ndarray | float) -> np.ndarray:
    """Return the hazard -log(1 - p), where p = sigmoid(logits). Hazards are additive under a noisy-or."""
    return np.logaddexp(0, logits)
