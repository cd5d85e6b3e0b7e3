"""Fuzzy searches over the works, for legacy titles that have no exact match.

Throughout, `title_forms` is the output of `title_forms` and `work_forms` the output of `work_forms`.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions import text
from shelfwright.operators.works import match_forms
from shelfwright.primitives.frames import (
    evaluate_once,
    lookup_join,
    filter_by_keys,
    union_all,
)
from shelfwright.primitives.scratch import materialize, materialize_all
from shelfwright.primitives.similarity import find_best_matches, find_grouped_pairs

# Weight of an author word relative to an equally rare title word.
AUTHOR_WEIGHT = 0.7
# Works that score below this share little more than a common phrase with the query.
MIN_SCORE = 0.5
# Minimum trigram similarity for two titles to count as spelling variants.
MIN_SIMILARITY = 0.7

_FORM_COLUMNS = ["title_form", "author_form"]


class GroupedSearchResult(NamedTuple):
    """All works that pass a search's threshold, grouped to avoid pairing each title with every volume of a series.

    Attributes:
        leaders: `(query, group, work_olid)`, the best result in each group that may contain results for a title.
        members: `(group, work_olid)`, overlapping groups of works that differ only in their rarest tokens.
        judge: Adds a `score` to any `(query, work_olid)` pairs, 0 if below the threshold. Pass `few=True` for
            materialized pairs that involve only a small subset of the titles and works.
        nominees: The leaders plus other rows that will score 0, for callers that score them together with their
            own pairs.
    """

    leaders: DataFrame
    members: DataFrame
    judge: Callable[..., DataFrame]
    nominees: DataFrame


def fuzzy_match_works(
    title_forms: DataFrame, work_forms: DataFrame, threshold: float = MIN_SIMILARITY
) -> DataFrame:
    """Find the closest work by trigram similarity for each title without an exact match.

    Returns `(title_key, work_olid, similarity)`. Each distinct title is searched once, and ties go to the lowest id.
    """
    unmatched, titles, works = _prepare_trigram_inputs(
        match_forms(title_forms, work_forms), work_forms
    )
    best_matches = find_best_matches(titles, works, threshold).toDF(
        "id", "work_olid", "similarity"
    )
    matches_by_form = titles.join(best_matches, "id").withColumnRenamed(
        "text", "title_form"
    )
    return lookup_join(unmatched, matches_by_form, "title_form", "inner").select(
        "title_key", "work_olid", "similarity"
    )


def search_by_trigrams(
    title_forms: DataFrame,
    work_forms: DataFrame,
    threshold: float = MIN_SIMILARITY,
    exact: DataFrame | None = None,
) -> GroupedSearchResult:
    """Return the candidate works that `fuzzy_match_works` chooses from.

    Inputs must be deduplicated by normalized form; each `title_key` becomes the `query`. Pass `exact` to reuse a
    precomputed `match_forms` result.
    """
    unmatched, titles, works = _prepare_trigram_inputs(
        match_forms(title_forms, work_forms) if exact is None else exact, work_forms
    )
    grouped = find_grouped_pairs(titles, works, threshold)
    query_text_ids, work_text_ids = materialize_all(
        lookup_join(
            unmatched, titles.toDF("title_form", "id_a"), "title_form"
        ).selectExpr("title_key query", "id_a"),
        lookup_join(work_forms, works.toDF("title_form", "id_b"), "title_form").select(
            "work_olid", "id_b"
        ),
    )

    def score_pairs(pairs: DataFrame, few: bool = False) -> DataFrame:
        text_pairs = lookup_join(
            lookup_join(pairs, query_text_ids, "query"), work_text_ids, "work_olid"
        )
        text_pairs = materialize(text_pairs) if few else text_pairs
        scored = lookup_join(
            text_pairs,
            grouped.verify(text_pairs.select("id_a", "id_b").distinct(), few=few),
            ["id_a", "id_b"],
        )
        return scored.selectExpr(*pairs.columns, "coalesce(similarity, 0) AS score")

    leaders = grouped.leaders.join(query_text_ids, "id_a").selectExpr(
        "query", "rest_b AS group", "id_b AS work_olid"
    )
    members = grouped.members.join(work_text_ids, "id_b").selectExpr(
        "rest_b AS group", "work_olid"
    )
    return GroupedSearchResult(leaders, members, score_pairs, nominees=leaders)


def _prepare_trigram_inputs(
    exact: DataFrame, work_forms: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the titles without an exact match, plus `(text, id)` tables of the distinct unmatched and work titles."""
    unmatched = materialize(
        exact.filter("work_olid IS NULL").select("title_key", "title_form")
    )
    titles = unmatched.groupBy(F.expr("title_form AS text")).agg(
        F.expr("min(title_key) AS id")
    )
    works = work_forms.groupBy(F.expr("title_form AS text")).agg(
        F.expr("min(work_olid) AS id")
    )
    return unmatched, titles, works


def rank_search_results(
    title_forms: DataFrame,
    work_forms: DataFrame,
    top: int = 5,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Rank the `top` works that score at least `min_score` for each title and its author.

    Returns `(title_key, rank, work_olid, score)`, where the score is the cosine similarity of word vectors weighted by
    inverse document frequency (IDF) among the works. The result is the same as scoring every work. With a `min_score`
    of 0 any shared word is enough, at a higher cost. A title without results gets one row of nulls.
    """
    queries = (
        title_forms.filter("title_form <> ''")
        .groupBy(*_FORM_COLUMNS)
        .agg(F.expr("min(title_key) AS query"))
    )
    vectors = _materialize_vectors(queries, work_forms, min_score)
    pairs = (
        _promising_pairs(vectors, min_score, top)
        .select("query", "work_olid")
        .distinct()
    )
    scored = _add_cosine_scores(pairs, vectors).filter(F.col("score") >= min_score)
    results = (
        _top_n_per_group(
            scored, "PARTITION BY query ORDER BY score DESC, work_olid", top
        )
        .groupBy("query")
        .agg(F.expr("collect_list(struct(rank, work_olid, score)) AS results"))
    )
    return lookup_join(
        title_forms, queries.join(results, "query"), _FORM_COLUMNS
    ).selectExpr("title_key", "inline_outer(results)")


def search_by_words(
    title_forms: DataFrame, work_forms: DataFrame, min_score: float = MIN_SCORE
) -> GroupedSearchResult:
    """Return the candidate works that `rank_search_results` ranks.

    Inputs must be deduplicated by normalized form; each `title_key` becomes the `query`. Leaders also have a `score`
    column. Every result belongs to a group whose leader scores at least as high.
    """
    queries = title_forms.filter("title_form <> ''").withColumnRenamed(
        "title_key", "query"
    )
    vectors = _materialize_vectors(queries, work_forms, min_score)

    def score_pairs(pairs: DataFrame, few: bool = False) -> DataFrame:
        relevant_vectors = (
            union_all(
                filter_by_keys(vectors, pairs, key) for key in ("query", "work_olid")
            )
            if few
            else vectors
        )
        return _add_cosine_scores(pairs, relevant_vectors).selectExpr(
            *pairs.columns, f"if(score >= {min_score}D, score, 0) AS score"
        )

    candidates = _promising_pairs(vectors, min_score, top=1).withColumnRenamed(
        "rest", "group"
    )
    members = vectors.filter("work_olid IS NOT NULL").selectExpr(
        "explode(leads.rest) AS group", "work_olid"
    )
    return GroupedSearchResult(
        score_pairs(candidates).filter("score > 0"), members, score_pairs, candidates
    )


def _materialize_vectors(
    queries: DataFrame, work_forms: DataFrame, min_score: float
) -> DataFrame:
    works = work_forms.selectExpr(
        "work_olid", "title_form", "array_join(author_forms, ' ') AS author_form"
    )
    return materialize(_build_word_vectors(union_all([queries, works]), min_score))


def _promising_pairs(vectors: DataFrame, min_score: float, top: int) -> DataFrame:
    """Generate candidate `(query, work_olid)` pairs, once per `rest`.

    Includes every pair that can reach `min_score` and rank in the `top`, with few false positives.

    A pair's score is bounded by the product of both suffix norms (`reach`) at their rarest shared word. Texts are
    joined on a word only if that product is high enough, which prunes common phrases (Anastasiu and Karypis,
    "L2AP", ICDE 2014). Rounding a work's suffix norm up to tenths makes that check part of the join key.

    All shared words lie in the suffix (`rest`) that starts at that word. Works with the same suffix, such as volumes
    of a series or yearbook, therefore rank by `norm` alone, and only the first few need to be indexed under the word.
    """
    prefix_words = vectors.selectExpr("query", "work_olid", "norm", "inline(leads)")
    buckets_sql = f"sequence(least(int(ceil(10 * {min_score} / reach)), 10), 10)"
    probes = prefix_words.filter("query IS NOT NULL").selectExpr(
        "query", "word", f"explode({buckets_sql}) AS tenths"
    )
    top_works = _top_n_per_group(
        prefix_words.filter("work_olid IS NOT NULL"),
        "PARTITION BY word, rest ORDER BY norm, work_olid",
        top,
    )
    postings = top_works.selectExpr(
        "work_olid", "word", "rest", "least(int(ceil(10 * reach)), 10) AS tenths"
    )
    return probes.join(postings, ["word", "tenths"]).select(
        "query", "work_olid", "rest"
    )


def _add_cosine_scores(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add each pair's cosine `score`, rounded to six decimal places so that identical texts tie."""
    pairs = lookup_join(
        pairs, vectors.selectExpr("query", "weights AS query_weights"), "query"
    )
    pairs = lookup_join(
        pairs, vectors.selectExpr("work_olid", "weights AS work_weights"), "work_olid"
    )
    products = "map_values(map_zip_with(query_weights, work_weights, (word, a, b) -> coalesce(a * b, 0D)))"
    return evaluate_once(
        pairs, score=F.expr(f"round(aggregate({products}, 0D, (sum, x) -> sum + x), 6)")
    )


def _top_n_per_group(df: DataFrame, window: str, top: int) -> DataFrame:
    """Keep the `top` rows per group. Spark applies the limit per task before the shuffle, so large groups stay cheap."""
    return df.selectExpr("*", f"row_number() OVER ({window}) AS rank").filter(
        f"rank <= {top}"
    )


def _build_word_vectors(texts: DataFrame, min_score: float) -> DataFrame:
    """Build L2-normalized word `weights` for each query and work.

    `leads` holds the prefix words that can produce a result. A word's suffix is that word and all more frequent words
    of the text: `rest` is the suffix's hash, and `reach` is its norm as a fraction of the full norm.
    """
    fields = texts.selectExpr(
        "query",
        "work_olid",
        "stack(2, 'title', title_form, 'author', author_form) AS (field, form)",
    )
    words = materialize(
        fields.withColumn("word", F.explode(text.distinct_words("form"))).selectExpr(
            "query", "work_olid", "concat(field, ':', word) AS word"
        )
    )
    work_count = words.selectExpr("count(DISTINCT work_olid)").scalar()
    idf = F.log((work_count + 1) / (F.col("works") + 0.5))
    vocabulary = (
        words.groupBy("word")
        .agg(F.expr("count(work_olid) AS works"))
        .withColumn(
            "weight",
            idf * F.expr(f"if(startswith(word, 'author:'), {AUTHOR_WEIGHT}D, 1D)"),
        )
    )
    window_template = "OVER (PARTITION BY query, work_olid ORDER BY works DESC, word ROWS BETWEEN UNBOUNDED PRECEDING AND {})"
    return (
        lookup_join(words, vocabulary, "word")
        .selectExpr(
            "*",
            f"sqrt(sum(weight * weight) {window_template.format('UNBOUNDED FOLLOWING')}) AS norm",
            f"sqrt(sum(weight * weight) {window_template.format('CURRENT ROW')}) AS norm_so_far",
            f"bit_xor(xxhash64(word)) {window_template.format('CURRENT ROW')} AS rest",
        )
        .selectExpr("*", "norm_so_far / norm + 1e-6 AS reach")
        .groupBy("query", "work_olid")
        .agg(
            F.expr(
                "map_from_entries(sort_array(collect_list((word, weight / norm)))) AS weights"
            ),
            F.expr("max(norm) AS norm"),
            F.expr(
                f"collect_list((word, reach, rest)) FILTER (WHERE reach >= {min_score} AND works > 0) AS leads"
            ),
        )
    )
