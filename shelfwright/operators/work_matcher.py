"""Train a model to match legacy titles to works, using ISBN-confirmed matches as labels.

Every volume of a series is a candidate for every title of that series, so the best one is found by branch and bound.
The searches group works that differ only in their rarest tokens, and initially only each group's leader is scored.
Group-level statistics then give an upper bound on the model's score for the other members, which are scored only if
that bound reaches the title's best score so far. The result is the same as scoring every candidate.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.operators.classifiers import assign_split
from shelfwright.operators.isbns import with_isbn13
from shelfwright.operators.responses import filter_hits
from shelfwright.operators.search import search_by_trigrams, search_by_words
from shelfwright.operators.works import match_forms
from shelfwright.primitives.frames import lookup_join, filter_by_keys, union_all
from shelfwright.primitives.scratch import (
    materialize,
    materialize_all,
    run_concurrently,
)

# The model abstains below this probability.
MIN_PROBABILITY = 0.5
# Groups that must be expanded are salted into tiles of about this many works, to spread the join across tasks.
WORKS_PER_TILE = 256

_EDIT_SIMILARITY = "(1 - levenshtein({0}, {1}) / greatest(length({0}), length({1}), 1))"
_AUTHOR_SIMILARITY = f"array_max(transform(author_forms, a -> {_EDIT_SIMILARITY.format('a', 'author_form')}))"
_SURNAME = "substring_index({0}, ' ', -1)"
_TITLE_LENGTH = "length(title_form)"


class Feature(NamedTuple):
    """SQL for a feature's `value` (0 to 1) for a title-work pair, and its upper bound (`ceiling`) over a group."""

    value: str
    ceiling: str


# Model features. A group's `traits` are the attributes on which any of its members matches the title.
FEATURES = {
    "word_score": Feature("score", "score"),
    "same_title": Feature("title_form = work_title", "array_contains(traits, 'title')"),
    "title_closeness": Feature(
        _EDIT_SIMILARITY.format("title_form", "work_title"),
        f"""if(array_contains(traits, 'title'), 1,
            least(longest / greatest({_TITLE_LENGTH}, 1), {_TITLE_LENGTH} / greatest(shortest, {_TITLE_LENGTH} + 1)))""",
    ),
    "title_extends_work": Feature(
        "startswith(title_form, work_title) AND work_title <> ''",
        "title_form BETWEEN first_title AND last_extension",
    ),
    "same_author": Feature(
        "array_contains(author_forms, author_form)", "array_contains(traits, 'author')"
    ),
    "same_surname": Feature(
        f"exists(author_forms, a -> {_SURNAME.format('a')} = {_SURNAME.format('author_form')})",
        "array_contains(traits, 'surname')",
    ),
    "author_closeness": Feature(
        _AUTHOR_SIMILARITY,
        f"if(author_form <> '' AND author_forms IS NULL, 1, {_AUTHOR_SIMILARITY})",
    ),
    "author_unknown": Feature(
        "author_form = '' OR size(author_forms) = 0",
        "author_form = '' OR any_anonymous",
    ),
}


@dataclass(frozen=True)
class Matcher:
    """A logistic regression with one weight for each of the `FEATURES`."""

    weights: Sequence[float]
    intercept: float

    def log_odds(self) -> Column:
        """Return a pair's log-odds from its feature vector, `evidence`."""
        return sum(
            (F.col("evidence")[i] * weight for i, weight in enumerate(self.weights)),
            F.lit(self.intercept),
        )

    def highest_log_odds(self) -> Column:
        """Return an upper bound on `log_odds`, allowing for rounding, when `evidence` holds the feature upper bounds."""
        return Matcher(
            [max(weight, 0.0) for weight in self.weights], self.intercept + 1e-9
        ).log_odds()


class Candidates:
    """Candidate works for each title: its exact match and all works that pass the word or trigram search threshold.

    `title_forms` and `work_forms` must be materialized and deduplicated by normalized form. Pass `exact` to reuse
    their materialized `match_forms` result.

    Attributes:
        leading: `(query, work_olid, evidence)` for the exact matches and group leaders.
        groups: `(query, group, evidence)` for groups with multiple members; `evidence` holds the feature upper bounds.
    """

    def __init__(
        self,
        title_forms: DataFrame,
        work_forms: DataFrame,
        exact: DataFrame | None = None,
    ):
        exact = (
            materialize(match_forms(title_forms, work_forms))
            if exact is None
            else exact
        )
        self._titles = title_forms.withColumnRenamed("title_key", "query")
        self._works = work_forms.withColumnRenamed("title_form", "work_title")
        self._by_words, self._by_spelling = searches = run_concurrently(
            title_forms.sparkSession,
            lambda: search_by_words(title_forms, work_forms),
            lambda: search_by_trigrams(title_forms, work_forms, exact=exact),
        )
        group_ids = [F.xxhash64("group", F.lit(i)) for i in range(len(searches))]
        candidates = [
            search.nominees.withColumn("group", group_id)
            for search, group_id in zip(searches, group_ids)
        ]
        pairs = materialize(
            self._judge_once(exact.withColumnRenamed("title_key", "query"), *candidates)
        )
        leaders = pairs.selectExpr("query", "score", "inline(led)").filter(
            "group IS NOT NULL"
        )
        members = union_all(
            search.members.withColumn("group", group_id)
            for search, group_id in zip(searches, group_ids)
        )
        members = materialize(filter_by_keys(members, leaders, "group"))
        # Most groups contain only their leader, so they need neither an upper bound nor a join to the work forms.
        multi_member_groups = materialize(
            members.groupBy("group").count().filter("count > 1").select("group")
        )
        leaders, self._members = materialize_all(
            filter_by_keys(leaders, multi_member_groups, "group").selectExpr(
                "query", "group", "if(by_words, score, NULL) AS score"
            ),
            lookup_join(
                filter_by_keys(members, multi_member_groups, "group"),
                self._works,
                "work_olid",
            ),
        )
        self.leading, self.groups = materialize_all(
            self._describe(pairs), self._bound(leaders)
        )

    def within(self, groups: DataFrame) -> DataFrame:
        """Expand the given `groups` into `(query, work_olid, evidence)` candidates, excluding those in `leading`."""
        tiles = groups.selectExpr(
            "query", "group", "explode(sequence(0L, tiles - 1)) AS tile"
        )
        members = lookup_join(
            self._members, groups.select("group", "tiles").distinct(), "group", "inner"
        )
        salted_members = members.selectExpr(
            "group", "pmod(xxhash64(work_olid), tiles) AS tile", "work_olid"
        )
        pair_key = ["query", "work_olid"]
        pairs = materialize(
            tiles.join(salted_members, ["group", "tile"])
            .select(*pair_key)
            .subtract(self.leading.select(*pair_key))
        )
        trigram_scores = self._by_spelling.judge(pairs, few=True).selectExpr(
            *pair_key, "score AS similarity"
        )
        scored = self._by_words.judge(pairs, few=True).join(trigram_scores, pair_key)
        return self._describe(
            materialize(scored.filter("score > 0 OR similarity > 0")), few=True
        )

    def _judge_once(
        self,
        exact: DataFrame,
        word_candidates: DataFrame,
        trigram_candidates: DataFrame,
    ) -> DataFrame:
        """Return each leading pair with its word `score` and the groups it leads (`led`), joining word vectors once."""
        candidates = [
            exact.filter("work_olid IS NOT NULL").selectExpr(
                "query", "work_olid", "false AS by_words"
            ),
            word_candidates.selectExpr("*", "true AS by_words"),
            trigram_candidates.selectExpr("*", "false AS by_words"),
        ]
        pairs = (
            union_all(candidates)
            .groupBy("query", "work_olid")
            .agg(F.expr("collect_list((group, by_words)) AS led"))
        )
        qualifying_groups = F.expr("filter(led, one -> score > 0 OR NOT one.by_words)")
        return (
            self._by_words.judge(pairs)
            .withColumn("led", qualifying_groups)
            .filter("size(led) > 0")
        )

    def _describe(self, pairs: DataFrame, few: bool = False) -> DataFrame:
        with_forms = pairs
        for key, forms in (("query", self._titles), ("work_olid", self._works)):
            with_forms = lookup_join(
                with_forms, filter_by_keys(forms, pairs, key) if few else forms, key
            )
        return with_forms.select(
            "query",
            "work_olid",
            _feature_vector([feature.value for feature in FEATURES.values()]),
        )

    def _bound(self, leaders: DataFrame) -> DataFrame:
        """Compute the feature upper bounds and tile count for each query and group.

        Trigram groups have no word score: any member that has one also belongs to a word search group.
        """
        aggregations = [
            "count(*) AS works",
            "min(length(work_title)) AS shortest",
            "max(length(work_title)) AS longest",
            "min(work_title) AS first_title",
            "max(concat(work_title, '\U0010ffff')) AS last_extension",
            "if(min(author_forms) = max(author_forms), min(author_forms), NULL) AS author_forms",
            "any(size(author_forms) = 0) AS any_anonymous",
        ]
        group_stats = self._members.groupBy("group").agg(*map(F.expr, aggregations))
        groups = lookup_join(
            lookup_join(leaders, group_stats, "group", "inner"), self._titles, "query"
        )
        member_attributes = (
            _explode_match_attributes(self._members, "work_title", "author_forms")
            .select("group", "trait", "form")
            .distinct()
        )
        shared_attributes = lookup_join(
            _explode_match_attributes(groups, "title_form", "array(author_form)"),
            member_attributes,
            member_attributes.columns,
            "left_semi",
        )
        attribute_sets = shared_attributes.groupBy("query", "group").agg(
            F.expr("collect_set(trait) AS traits")
        )
        upper_bounds = _feature_vector(
            [feature.ceiling for feature in FEATURES.values()]
        )
        tile_count = F.expr(f"ceil(works / {WORKS_PER_TILE}) AS tiles")
        return groups.join(attribute_sets, ["query", "group"], "left").select(
            "query", "group", tile_count, upper_bounds
        )


def get_confirmed_links(
    editions: DataFrame, responses: DataFrame, work_editions: DataFrame
) -> DataFrame:
    """Return `(titel, work_olid)` pairs where Open Library resolved an edition's ISBN to an edition of that work."""
    isbn_hits = filter_hits(responses, "openlibrary", "ISBN").selectExpr(
        "lookup_key AS isbn", "olid AS edition_olid"
    )
    with_valid_isbn = with_isbn13(editions, "isbn_nr", "isbn").filter(
        "isbn13 IS NOT NULL AND titel IS NOT NULL"
    )
    confirmed_editions = (
        lookup_join(with_valid_isbn, isbn_hits, "isbn", "inner")
        .select("titel", "edition_olid")
        .distinct()
    )
    edition_to_work = work_editions.select("work_olid", "edition_olid").distinct()
    return (
        confirmed_editions.join(edition_to_work, "edition_olid")
        .select("titel", "work_olid")
        .distinct()
    )


def train_and_match_works(
    titles: DataFrame,
    title_forms: DataFrame,
    work_forms: DataFrame,
    links: DataFrame,
    exact: DataFrame | None = None,
) -> DataFrame:
    """Return every title with its `split`, and the likeliest `work_olid` and `score` (both null if the model abstains).

    The model is fitted on the leading `Candidates` of all training titles, and chooses among all candidates. Titles
    with the same normalized form are scored once, and works are deduplicated by form, keeping the lowest id.
    `title_forms` and `work_forms` come from `title_forms` and `work_forms`. Pass `exact` to reuse their
    precomputed `match_forms` result.
    """
    exact = match_forms(title_forms, work_forms) if exact is None else exact
    form_columns = ["title_form", "author_form"]
    distinct_matches, distinct_works = materialize_all(
        exact.groupBy(*form_columns, "work_olid").agg(
            F.expr("min(title_key) AS title_key")
        ),
        work_forms.groupBy("title_form", "author_forms").agg(
            F.expr("min(work_olid) AS work_olid")
        ),
    )
    queries = distinct_matches.drop("work_olid")
    linked_titles = links.selectExpr("titel", "true AS is_linked").distinct()
    splits = (
        lookup_join(titles, linked_titles, "titel")
        .join(
            lookup_join(
                title_forms,
                queries.withColumnRenamed("title_key", "query"),
                form_columns,
            ),
            "title_key",
        )
        .select(
            "title_key",
            "titel",
            assign_split("title_key", F.col("is_linked")).alias("split"),
            "query",
        )
    )
    train_queries = splits.filter("split = 'train'").select("query", "titel").distinct()
    candidates = Candidates(queries, distinct_works, distinct_matches)
    matcher = fit_matcher(
        candidates.leading,
        train_queries.join(links, "titel").select("query", "work_olid").distinct(),
    )
    return lookup_join(
        splits,
        select_best_matches(prune_candidates(candidates, matcher), matcher),
        "query",
    ).drop("query")


def fit_matcher(pairs: DataFrame, links: DataFrame) -> Matcher:
    """Fit on the `pairs` of the queries that have `links`. With no positive examples, the model always abstains."""
    examples = materialize(_label_pairs(filter_by_keys(pairs, links, "query"), links))
    if examples.filter("is_linked").isEmpty():
        return Matcher([0.0] * len(FEATURES), -math.inf)
    training_data = examples.select(
        array_to_vector("evidence").alias("features"), F.expr("int(is_linked) AS label")
    )
    model = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4).fit(training_data)
    return Matcher(model.coefficients.toArray().tolist(), model.intercept)


def prune_candidates(candidates: Candidates, matcher: Matcher) -> DataFrame:
    """Keep the leading candidates, plus members of groups that could reach a title's best score and `MIN_PROBABILITY`."""
    best_scores = candidates.leading.groupBy("query").agg(
        F.max(matcher.log_odds()).alias("best")
    )
    min_log_odds = F.greatest(
        "best", F.lit(math.log(MIN_PROBABILITY / (1 - MIN_PROBABILITY)))
    )
    groups_to_expand = candidates.groups.join(best_scores, "query").filter(
        matcher.highest_log_odds() >= min_log_odds
    )
    return candidates.leading.unionByName(candidates.within(groups_to_expand))


def select_best_matches(pairs: DataFrame, matcher: Matcher) -> DataFrame:
    """Return `(query, work_olid, score)` for each query's likeliest pair, if it reaches `MIN_PROBABILITY`.

    Ties are broken by word score and then by id.
    """
    best_work = F.expr(
        "min_by(work_olid, (-log_odds, -evidence[0], work_olid)) AS work_olid"
    )
    scored = pairs.withColumn("log_odds", matcher.log_odds()).groupBy("query")
    return scored.agg(
        best_work, F.expr("1 / (1 + exp(-max(log_odds))) AS score")
    ).filter(F.col("score") >= MIN_PROBABILITY)


def matching_report(
    predictions: DataFrame, exact_matches: DataFrame, links: DataFrame
) -> DataFrame:
    """Compute precision and recall on the held-out titles: one row for the model and one for the exact search."""
    test_titles = predictions.filter("split = 'test'").join(
        exact_matches.selectExpr("title_key", "work_olid AS exact_olid"), "title_key"
    )
    predictions_by_method = test_titles.selectExpr(
        "titel",
        "stack(2, 'model', work_olid, 'exact', exact_olid) AS (method, work_olid)",
    )
    return (
        _label_pairs(predictions_by_method, links)
        .groupBy("method")
        .agg(
            F.expr("count(*) AS test_rows"),
            F.expr("try_divide(count_if(is_linked), count(work_olid)) AS precision"),
            F.expr("count_if(is_linked) / count(*) AS recall"),
        )
    )


def _feature_vector(expressions: Sequence[str]) -> Column:
    return F.array(
        *(F.expr(f"coalesce(double({expr}), 0D)") for expr in expressions)
    ).alias("evidence")


def _explode_match_attributes(df: DataFrame, title: str, authors: str) -> DataFrame:
    """Explode each row into one `(trait, form)` row for its title, each author and each author's surname."""
    surnames = f"transform({authors}, a -> {_SURNAME.format('a')})"
    attributes = {"title": f"array({title})", "author": authors, "surname": surnames}
    entries = (
        f"transform({forms}, form -> struct('{name}' AS trait, form))"
        for name, forms in attributes.items()
    )
    return df.selectExpr("*", f"inline(concat({', '.join(entries)})) AS (trait, form)")


def _label_pairs(pairs: DataFrame, links: DataFrame) -> DataFrame:
    labelled = lookup_join(
        pairs, links.selectExpr("*", "true AS is_linked"), links.columns
    )
    return labelled.fillna(False, ["is_linked"])
