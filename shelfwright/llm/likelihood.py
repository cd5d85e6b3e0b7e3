"""Score documents by their marginal probability under a unigram model of subword pieces (Kudo, 2018).

The model generates pieces independently until it emits an end marker. A document's probability is summed over all
segmentations of its words, using the forward algorithm in log space. No piece crosses a word boundary, so the sum
factorizes and each distinct word in the corpus is scored only once.

The pieces and their initial weights come from an existing vocabulary, which is never modified. Expectation
maximization (EM) can fit the weights to the training documents.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.arrays import to_list_array, segment_sums
from shelfwright.llm.lattice import Lattice, PieceVocabulary
from shelfwright.llm.steps import CheckpointWorkspace, most_frequent
from shelfwright.llm.tasks import (
    BATCH_BYTES,
    ID_COLUMNS,
    Columns,
    annotate,
    passthrough_columns,
    map_blocks,
    sanitize_text,
)
from shelfwright.llm.texts import NON_SPACE, TextBuffer, TokenizedWords
from shelfwright.primitives.frames import lookup_join

# Tasks hold the scores of this many frequent words of at most `MAX_COMMON_WORD_BYTES`. Other words need a join.
MAX_COMMON_WORDS = 1 << 18
MAX_COMMON_WORD_BYTES = 64
# During EM, the vocabulary's weights act as a prior with this total pseudocount.
PRIOR_STRENGTH = 10_000.0

_END_MARKER = ""
_LATTICE_BYTES = 1 << 16
_SUM_COLUMNS = ("n_known", "log_count", "score")
_RESULT_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score", "score")


def load_pieces(path: str) -> PieceVocabulary:
    """Load the pieces from a SentencePiece model file, weighted by their scores.

    Unigram model scores are log probabilities. BPE scores only rank the pieces, so they are converted to probabilities
    using Zipf's law. Pieces that cannot occur in a lowercased word are dropped.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_piece_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    scores = {
        model.id_to_piece(piece_id)
        .replace("▁", " ")
        .encode(): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(check(piece_id) for check in special_piece_checks)
    }
    if all(score.is_integer() for score in scores.values()):
        weights = {
            piece: 1 / rank
            for rank, piece in enumerate(
                sorted(scores, key=scores.get, reverse=True), 1
            )
        }
    else:
        weights = {piece: math.exp(score) for piece, score in scores.items()}
    valid_pieces = (
        piece for piece in weights if piece == piece.lower() and b" " not in piece[1:]
    )
    return PieceVocabulary.weighted({piece: weights[piece] for piece in valid_pieces})


def score_likelihood(
    docs: DataFrame,
    pieces: PieceVocabulary,
    training: Column,
    rounds: int = 2,
    common_words: int = MAX_COMMON_WORDS,
    keep: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Add `score`, the log10 probability of the text, and a word-level baseline for comparison.

    Texts are tokenized on ASCII whitespace, with A to Z lowercased and an end marker appended; an empty text has only
    the end marker. The model is fitted with `rounds` EM iterations on all rows where `training` is true. With 0 rounds
    or no training rows, the pieces keep the vocabulary's weights.

    `n_tokens` counts the text's tokens, `n_known` those seen in training, and `train_tokens` all training tokens.
    `base_score` is the log10 probability under add-one smoothed token counts. `common_words` affects only performance.
    """
    passthrough_cols = passthrough_columns(keep, _RESULT_COLUMNS)
    original_names = docs.select(*passthrough_cols).columns
    aliases = [f"_{i}" for i in range(len(passthrough_cols))]

    with CheckpointWorkspace(docs.sparkSession) as workspace:
        counts_df = workspace.store(_count_tokens(docs, training))
        exprs = [
            "seen",
            "trained",
            "int(trained > 0)",
            f"if(word = '{_END_MARKER}', trained, 0)",
        ]
        n_total, n_train, n_distinct, n_docs = counts_df.selectExpr(
            *(f"coalesce(sum({e}), 0)" for e in exprs)
        ).first()
        log_weights, log_end = _fit_piece_log_probs(
            counts_df, pieces, n_train, n_docs, rounds
        )
        scores_df = workspace.store(
            _score_tokens(counts_df, pieces, log_weights, log_end)
        )

        input_df = docs.select(*passthrough_cols, "text").toDF(*aliases, "text")
        short_words_df = scores_df.filter(
            f"octet_length(word) <= {MAX_COMMON_WORD_BYTES}"
        )
        partial_df = _sum_common_tokens(
            input_df,
            most_frequent(short_words_df, "seen", n_total, common_words),
            aliases,
        )
        partial_df = workspace.store(
            partial_df.withColumn("row", F.monotonically_increasing_id())
        )
        rare_sums_df = (
            lookup_join(
                partial_df.selectExpr("row", "explode(rare) AS word"),
                scores_df,
                "word",
                "inner",
            )
            .groupBy("row")
            .agg(*(F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS))
        )
        totals_df = partial_df.drop("rare").join(rare_sums_df, "row", "left")
        totals_df = totals_df.withColumns(
            {
                name: F.expr(f"{name} + coalesce(rare_{name}, 0)")
                for name in _SUM_COLUMNS
            }
        )
        result_df = totals_df.select(
            *aliases,
            "n_tokens",
            "n_known",
            F.lit(n_train).cast("bigint").alias("train_tokens"),
            (
                F.col("log_count")
                - F.col("n_tokens") * math.log10(n_train + n_distinct + 1)
            ).alias("base_score"),
            "score",
        )
        return workspace.publish(result_df).toDF(*original_names, *_RESULT_COLUMNS)


def _tokens(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize and dictionary-encode a batch, returning the distinct tokens, the token IDs and each text's offset."""
    words = TokenizedWords(TextBuffer(column), NON_SPACE)
    encoded = words.strings().dictionary_encode()
    dictionary = pa.concat_arrays(
        [encoded.dictionary, pa.array([_END_MARKER], pa.large_string())]
    )
    token_ids = np.insert(
        encoded.indices.to_numpy(), words.offsets[1:], len(dictionary) - 1
    )
    return dictionary, token_ids, words.offsets + np.arange(len(words.offsets))


def _count_tokens(docs: DataFrame, training: Column) -> DataFrame:
    """Count each token's occurrences in all rows and in the training rows, returning `(word, seen, trained)`."""

    def count_batch(is_training: pa.Array, column: pa.Array) -> Columns:
        dictionary, token_ids, offsets = _tokens(column)
        train_ids = token_ids[
            np.repeat(is_training.to_numpy(zero_copy_only=False), np.diff(offsets))
        ]
        return [
            dictionary,
            np.bincount(token_ids),
            np.bincount(train_ids, minlength=len(dictionary)),
        ]

    input_df = docs.select(
        training.eqNullSafe(True).alias("trains"), sanitize_text().alias("text")
    )
    return (
        map_blocks(
            input_df,
            count_batch,
            "word string, seen bigint, trained bigint",
            BATCH_BYTES,
        )
        .groupBy("word")
        .agg(F.expr("sum(seen) AS seen"), F.expr("sum(trained) AS trained"))
    )


def _fit_piece_log_probs(
    counts_df: DataFrame,
    pieces: PieceVocabulary,
    n_tokens: int,
    n_docs: int,
    rounds: int,
) -> tuple[np.ndarray, float]:
    """Estimate the log probabilities of the pieces and the end marker with EM. The probabilities sum to one."""
    train_words_df = counts_df.filter(
        f"trained > 0 AND word <> '{_END_MARKER}'"
    ).select("trained", "word")
    probabilities = pieces.probabilities
    n_pieces = n_tokens - n_docs
    for _ in range(rounds):
        expected_counts = _expected_piece_counts(
            train_words_df, pieces, np.log(probabilities)
        )
        n_pieces = expected_counts.sum()
        probabilities = (expected_counts + PRIOR_STRENGTH * pieces.probabilities) / (
            n_pieces + PRIOR_STRENGTH
        )
    end_probability = (n_docs + 1) / (n_docs + n_pieces + 2)
    return np.log(probabilities * (1 - end_probability)), math.log(end_probability)


def _expected_piece_counts(
    words_df: DataFrame, pieces: PieceVocabulary, log_weights: np.ndarray
) -> np.ndarray:
    def run_e_step(train_counts: pa.Array, column: pa.Array) -> Columns:
        expected_counts = Lattice(column, pieces).expected_uses(
            log_weights, train_counts.to_numpy()
        )
        return [np.flatnonzero(expected_counts), expected_counts[expected_counts != 0]]

    partial_counts_df = map_blocks(
        words_df, run_e_step, "piece bigint, uses double", _LATTICE_BYTES
    )
    # Safe to collect: there is at most one row per vocabulary piece.
    totals = (
        partial_counts_df.groupBy("piece").agg(F.expr("sum(uses) AS uses")).toArrow()
    )
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(log_weights)
    )


def _score_tokens(
    counts_df: DataFrame,
    pieces: PieceVocabulary,
    log_weights: np.ndarray,
    log_end: float,
) -> DataFrame:
    def score_batch(column: pa.Array) -> Columns:
        is_end = pc.equal(column, _END_MARKER).to_numpy(zero_copy_only=False)
        return [
            np.where(
                is_end, log_end, Lattice(column, pieces).log_likelihoods(log_weights)
            )
            / math.log(10)
        ]

    return annotate(
        counts_df,
        score_batch,
        "score double",
        counts_df.columns,
        [F.col("word")],
        _LATTICE_BYTES,
    ).selectExpr(
        "word",
        "seen",
        "bigint(trained > 0) AS n_known",
        "log10(trained + 1) AS log_count",
        "score",
    )


def _sum_common_tokens(
    docs: DataFrame, common_scores: pa.Table, keep: list[str]
) -> DataFrame:
    """Sum each text's frequent-token scores map-side to avoid shuffling hot keys, and list other tokens in `rare`."""
    common_tokens = common_scores["word"].combine_chunks().cast(pa.large_string())
    metrics = [np.append(common_scores[name].to_numpy(), 0) for name in _SUM_COLUMNS]

    def sum_batch(column: pa.Array) -> Columns:
        dictionary, token_ids, offsets = _tokens(column)
        lookup_idx = (
            pc.index_in(dictionary, common_tokens)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
            .take(token_ids)
        )
        rare = np.flatnonzero(lookup_idx < 0)
        sums = [segment_sums(metric.take(lookup_idx), offsets) for metric in metrics]
        return [
            np.diff(offsets),
            *sums,
            to_list_array(
                dictionary.take(token_ids[rare]), np.searchsorted(rare, offsets)
            ),
        ]

    schema = "n_tokens bigint, n_known bigint, log_count double, score double, rare array<string>"
    return annotate(docs, sum_batch, schema, keep, block_bytes=BATCH_BYTES)
