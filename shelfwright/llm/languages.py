"""Identify the language of documents with a nearest-centroid classifier.

Each text is encoded as a unit TF-IDF vector of hashed byte n-grams. Spherical k-means (Dhillon and Modha, 2001) fits
several centroids per language to cover its registers or scripts, and the centroid with the highest cosine similarity
determines the prediction. A text is rejected if its similarity is well below that of training texts of the same length.

Centroids are sparse and stored in an inverted index by feature. A model therefore has at most one weight per n-gram in
its training sample, regardless of the number of languages and centroids.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    count_values,
)
from shelfwright.llm.sampling import sample_by_label
from shelfwright.llm.tasks import ID_COLUMNS, Columns, annotate, iter_block_bounds
from shelfwright.llm.texts import TEXT_TERMINATOR, TextBuffer, uint64_windows

UNDETERMINED = "und"
TRAINING_ROWS = 20_000
TRAINING_BYTES = 8 << 20
NGRAM_BYTES = (2, 3, 4)
FEATURE_BITS = 17

_BLOCK_BYTES = 1 << 17
_STRIDE_BYTES = 1 << 20
# Maximum number of texts and centroid weights, respectively, in one matrix multiplication.
_TEXTS_PER_BATCH = 48
_WEIGHTS_PER_BATCH = 1 << 20
_LETTERS_ONLY = bytes(
    byte if byte > 127 or bytes([byte]).isalpha() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class CentroidIndex:
    """Inverted index of `count` unit vectors.

    The `centroids` and `weights` entries for feature `i` are at `offsets[i]:offsets[i + 1]`.
    """

    count: int
    offsets: np.ndarray
    centroids: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, vectors: Sequence[tuple[np.ndarray, np.ndarray]]) -> Self:
        """Build an index from one `(features, weights)` pair per centroid."""
        features, weights = map(
            np.concatenate,
            zip((np.zeros(0, np.int32), np.zeros(0, np.float32)), *vectors),
        )
        centroid_ids = np.arange(len(vectors), dtype=np.int32).repeat(
            [len(indices) for indices, _ in vectors]
        )
        order = np.argsort(features)
        offsets = sizes_to_offsets(np.bincount(features, minlength=1 << FEATURE_BITS))
        return cls(len(vectors), offsets, centroid_ids[order], weights[order])

    def cosines(self, vectors: "_Vectors") -> np.ndarray:
        """Return the vector-by-centroid cosine matrix for a small batch, reading only the features it uses."""
        active_features, vectors = vectors.renumbered()
        dense = np.zeros((len(vectors), len(active_features)))
        cosines = np.zeros((len(vectors), self.count))
        dense[offsets_to_segment_ids(vectors.offsets), vectors.features] = (
            vectors.values
        )
        step = max(_WEIGHTS_PER_BATCH // self.count, 1)
        for chunk in (
            slice(start, start + step) for start in range(0, len(active_features), step)
        ):
            starts = self.offsets[active_features[chunk]]
            sizes = self.offsets[active_features[chunk] + 1] - starts
            entries = concat_ranges(starts, sizes)
            weights = np.zeros((len(sizes), self.count))
            weights[np.arange(len(sizes)).repeat(sizes), self.centroids[entries]] = (
                self.weights[entries]
            )
            cosines += dense[:, chunk] @ weights
        return cosines

    def nearest(self, vectors: "_Vectors") -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid and its cosine similarity.

        Similarities are rounded to nine decimal places before comparison. Ties go to the lowest centroid index.
        """
        batches = (
            vectors.rows(start, start + _TEXTS_PER_BATCH)
            for start in range(0, len(vectors), _TEXTS_PER_BATCH)
        )
        matches = [
            (cosines.argmax(1), cosines.max(1))
            for cosines in (self.cosines(batch).round(9) for batch in batches)
        ]
        return tuple(map(np.concatenate, zip(*matches)))


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights and, for each centroid, its language, unit vector and the `spread` of that language's training texts.

    Sampling noise lowers a short text's similarity to every centroid. A spread `(a, b)` models the typical cosine
    similarity of a text with n n-grams as `1 / sqrt(a + b / n)`.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: CentroidIndex
    spread: np.ndarray


def train_language_model(
    docs: DataFrame,
    centroids: int = 4,
    max_rows: int = TRAINING_ROWS,
    max_bytes: int = TRAINING_BYTES,
) -> LanguageModel:
    """Fit up to `centroids` centroids per `lang` value, with no limit on the number of languages.

    Training data comes from `sample_by_label`, bounded by `max_rows` and `max_bytes`, which gives each language an
    equal share and at least one text. A language gets fewer centroids only if it has fewer than two sampled texts per
    centroid or a cluster ends up empty. Rows with no language or no letters are ignored.
    """
    sample = sample_by_label(
        docs.filter(F.col("text").rlike(r"\p{L}")), "lang", max_rows, max_bytes
    )
    labels = sorted(set(sample.labels.tolist()))
    # N-grams are counted twice, so that only one language's counts are in memory at a time.
    texts_by_label = {
        label: sample.texts.filter(sample.labels == label) for label in labels
    }
    doc_freq = np.zeros(1 << FEATURE_BITS)
    for label in labels:
        np.add.at(doc_freq, _count_ngrams(texts_by_label[label]).features, 1.0)
    idf = (1 + np.log((1 + len(sample.texts)) / (1 + doc_freq))).astype(np.float32)

    languages, sparse_centroids, spreads = [], [], []
    for label in labels:
        ngram_counts = _count_ngrams(texts_by_label[label])
        active_features, vectors = ngram_counts.weighted(idf).renumbered()
        lang_centroids = _spherical_kmeans(vectors, centroids)
        languages += [label] * len(lang_centroids)
        sparse_centroids += [
            (active_features[weights > 0].astype(np.int32), weights[weights > 0])
            for weights in lang_centroids
        ]
        spreads += [
            _fit_spread(
                vectors.cosines(lang_centroids).max(axis=0), ngram_counts.totals()
            )
        ] * len(lang_centroids)
    return LanguageModel(
        idf, languages, CentroidIndex.of(sparse_centroids), np.array(spreads)
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_closeness: float = 0.4,
    keep: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Add `lang_pred` (the nearest centroid's language), `score` (its cosine similarity) and `rejected`.

    A text is rejected if its score is below `min_closeness` times the typical score for its language and length;
    `lang_pred` still holds the nearest language. A text with no letters is labelled `und`, scores 0 and is rejected.
    An empty model labels every text `und` and rejects only those with no letters. Ties between languages are broken
    alphabetically.
    """

    def predict(text_column: pa.Array) -> Columns:
        has_letter = _has_letter(text_column)
        if not model.languages:
            return [
                [UNDETERMINED] * len(text_column),
                np.zeros(len(text_column)),
                ~has_letter,
            ]
        ngram_counts = _count_ngrams(text_column)
        nearest, cosine = model.centroids.nearest(ngram_counts.weighted(model.idf))
        score = cosine.clip(0, 1) * has_letter
        intercept, slope = model.spread[nearest].T
        typical_score = (
            intercept + slope / np.maximum(ngram_counts.totals(), 1)
        ) ** -0.5
        labels = pa.array([*model.languages, UNDETERMINED]).take(
            np.where(has_letter, nearest, len(model.languages))
        )
        return [labels, score, ~has_letter | (score < min_closeness * typical_score)]

    return annotate(
        docs,
        predict,
        "lang_pred string, score double, rejected boolean",
        keep,
        block_bytes=_BLOCK_BYTES,
    )


def drop_rejected(
    docs: DataFrame, model: LanguageModel, min_closeness: float = 0.4
) -> DataFrame:
    """Drop the rows that `identify_languages` rejects, preserving all columns of `docs`."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return (
        identify_languages(rows, model, min_closeness, keep=["row"])
        .filter("NOT rejected")
        .select("row.*")
    )


@dataclass(frozen=True)
class _Vectors:
    """Sparse vectors in CSR format: row `i` has the `features` and `values` at `offsets[i]:offsets[i + 1]`."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def rows(self, start: int, end: int) -> "_Vectors":
        offsets = self.offsets[start : end + 1]
        entries = slice(offsets[0], offsets[-1])
        return _Vectors(
            offsets - offsets[0], self.features[entries], self.values[entries]
        )

    def renumbered(self) -> tuple[np.ndarray, "_Vectors"]:
        """Return the features in use, and the vectors reindexed by position in that array."""
        index_map = np.zeros(1 << FEATURE_BITS, np.int32)
        index_map[self.features] = 1
        active_features = np.flatnonzero(index_map > 0)
        index_map[active_features] = np.arange(len(active_features))
        return active_features, _Vectors(
            self.offsets, index_map.take(self.features).astype(np.int64), self.values
        )

    def totals(self) -> np.ndarray:
        return segment_sums(self.values, self.offsets)

    def weighted(self, idf: np.ndarray) -> "_Vectors":
        """Convert counts to unit TF-IDF vectors. Square-root scaling keeps a repeated line from dominating."""
        values = np.sqrt(self.values) * idf.take(self.features)
        norms = np.sqrt(segment_sums(values * values, self.offsets)).astype(np.float32)
        return _Vectors(
            self.offsets,
            self.features,
            values / np.repeat(norms, np.diff(self.offsets)),
        )

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return cosine similarities with one row per centroid and one column per vector."""
        return np.array(
            [
                segment_sums(centroid.take(self.features) * self.values, self.offsets)
                for centroid in centroids
            ]
        )

    def centroids(self, assignments: np.ndarray) -> np.ndarray:
        """Return the L2-normalized mean of each non-empty cluster."""
        cluster_ids, assignments = np.unique(assignments, return_inverse=True)
        num_features = self.features.max() + 1
        flat_indices = (
            np.repeat(assignments * num_features, np.diff(self.offsets)) + self.features
        )
        sums = np.bincount(
            flat_indices, self.values, len(cluster_ids) * num_features
        ).reshape(len(cluster_ids), -1)
        return (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(np.float32)


def _spherical_kmeans(
    vectors: _Vectors, num_clusters: int, num_iterations: int = 8
) -> np.ndarray:
    """Run spherical k-means. The sample is in hash order, so round-robin assignment is a random initialization."""
    centroids = vectors.centroids(
        np.arange(len(vectors)) % max(1, min(num_clusters, len(vectors) // 2))
    )
    for _ in range(num_iterations):
        centroids = vectors.centroids(vectors.cosines(centroids).argmax(axis=0))
    return centroids


def _fit_spread(cosines: np.ndarray, ngram_totals: np.ndarray) -> tuple[float, float]:
    """Fit `1 / cosine**2 = a + b / ngram_totals` by alternating medians, which are robust to outliers."""
    distances = cosines.clip(min=1e-3) ** -2.0
    intercept = 1.0
    for _ in range(20):
        slope = max(np.median((distances - intercept) * ngram_totals), 0.0)
        intercept = max(np.median(distances - slope / ngram_totals), 1.0)
    return intercept, slope


def _count_ngrams(text_column: pa.Array) -> _Vectors:
    """Count each text's hashed n-grams after lowercasing and delimiting runs of letters with single spaces."""
    sizes, features, counts = [], [], []
    for start, end in iter_block_bounds(text_column, _BLOCK_BYTES):
        raw = b" " + TextBuffer(pc.utf8_lower(text_column[start:end])).raw.translate(
            _LETTERS_ONLY
        ).replace(TEXT_TERMINATOR, b" %b " % TEXT_TERMINATOR)
        data = np.frombuffer(raw, np.uint8)
        keys, block_counts = _count_row_features(
            data[np.append(True, (data[1:] != ord(" ")) | (data[:-1] != ord(" ")))]
        )
        sizes.append(
            np.diff(
                np.searchsorted(
                    keys, np.arange(end - start + 1, dtype=np.uint32) << FEATURE_BITS
                )
            )
        )
        features.append((keys & (1 << FEATURE_BITS) - 1).astype(np.int64))
        counts.append(block_counts.astype(np.float32))
    return _Vectors(
        sizes_to_offsets(np.concatenate(sizes)),
        np.concatenate(features),
        np.concatenate(counts),
    )


def _count_row_features(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct `row << FEATURE_BITS | feature` keys of a text buffer, and their counts."""
    partial_counts, first_row = [], 0
    for start in range(0, len(data), _STRIDE_BYTES):
        chunk = data[start : start + _STRIDE_BYTES + max(NGRAM_BYTES) - 1]
        row_ids = (
            np.cumsum(np.append(False, chunk == ord(TEXT_TERMINATOR)), dtype=np.uint32)
            + first_row
        )
        windows = uint64_windows(chunk.tobytes()).astype(np.uint32)
        keys = []
        for size in NGRAM_BYTES:
            in_same_row = (row_ids[size:] == row_ids[:-size])[:_STRIDE_BYTES]
            hashes = (
                (windows & (1 << 8 * size) - 1) + size
            ) * 0x9E3779B1 >> 32 - FEATURE_BITS
            keys.append(
                (row_ids[:-1] << FEATURE_BITS | hashes)[: len(in_same_row)][in_same_row]
            )
        partial_counts.append(count_values(np.concatenate(keys)))
        first_row = row_ids[: _STRIDE_BYTES + 1][-1]
    if len(partial_counts) == 1:
        return partial_counts[0]
    keys, counts = map(np.concatenate, zip(*partial_counts))
    keys, inverse = np.unique(keys, return_inverse=True)
    return keys, np.bincount(inverse, counts)


def _has_letter(text_column: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(text_column, r"\pL").to_numpy(zero_copy_only=False)
