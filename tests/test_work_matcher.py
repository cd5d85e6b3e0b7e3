"""Tests that candidate pruning preserves matches and scales linearly on a book series. All data is synthetic."""

import random

import pytest

from shelfwright.operators.work_matcher import (
    FEATURES,
    Candidates,
    Matcher,
    select_best_matches,
    fit_matcher,
    prune_candidates,
)
from shelfwright.primitives.scratch import materialize, materialize_all
from tests.support import rows


def make_random_word(rng):
    return "".join(rng.choices("abcdefghijklmnopqrstuvwxyzå", k=rng.randint(4, 8)))


def make_matching_dataset(spark, volumes, others):
    """Build normalized titles, works and ground-truth links for two series, a single-title yearbook and unrelated books."""
    rng = random.Random(1)
    works = [
        (
            f"{make_random_word(rng)} {make_random_word(rng)}",
            [f"{make_random_word(rng)} {make_random_word(rng)}"][: key % 9],
        )
        for key in range(others)
    ]
    for volume_no in range(1, volumes + 1):
        works.append(
            (f"norsk fjeldsport aarbog for tindeklubben bind {volume_no}", ["ida berg"])
        )
        works.append(
            (
                f"guide til de store vandreruter i alperne del {volume_no}",
                [f"{make_random_word(rng)} {make_random_word(rng)}"],
            )
        )
        works.append(
            (
                "bjergklubbens beretning",
                [f"{make_random_word(rng)} {make_random_word(rng)}"],
            )
        )

    def make_noisy_query(key):
        title = works[key][0]
        author = "".join(works[key][1])
        abbreviated_author = f"{author[:1]} {author.rpartition(' ')[2]}".strip()
        return key, *rng.choice(
            [
                (title, author),
                (title[:3] + title[4:], author),
                (title, abbreviated_author),
            ]
        )

    query_keys = [*range(40), *range(others, len(works))]
    return materialize_all(
        spark.createDataFrame(
            list(map(make_noisy_query, query_keys)),
            "title_key bigint, title_form string, author_form string",
        ),
        spark.createDataFrame(
            [(f"OL{key}W", *work) for key, work in enumerate(works)],
            "work_olid string, title_form string, author_forms array<string>",
        ),
        spark.createDataFrame(
            [(key, f"OL{key}W") for key in query_keys], "query bigint, work_olid string"
        ),
    )


@pytest.fixture(scope="module")
def small_library(spark):
    """Return candidates, ground-truth links and every pair that passes a threshold, found by brute force."""
    queries_df, works_df, links_df = make_matching_dataset(
        spark, volumes=50, others=600
    )
    # Leave some volumes without a matching work.
    candidates = Candidates(
        queries_df, works_df := works_df.filter("work_olid NOT LIKE '%7W'")
    )
    pairs_df = queries_df.selectExpr("title_key AS query").crossJoin(
        works_df.select("work_olid")
    )
    spelling_scores_df = candidates._by_spelling.judge(pairs_df).withColumnRenamed(
        "score", "similarity"
    )
    passing_df = candidates._by_words.judge(spelling_scores_df).filter(
        "score > 0 OR similarity > 0"
    )
    return (
        candidates,
        links_df,
        materialize(
            candidates._describe(passing_df).unionByName(candidates.leading).distinct()
        ),
    )


def test_groups_cover_all_candidates(small_library):
    candidates, _, all_candidates_df = small_library
    assert rows(
        candidates.leading.unionByName(candidates.within(candidates.groups))
    ) == rows(all_candidates_df)


@pytest.mark.parametrize("seed", [None, 1, 2])
def test_pruning_matches_exhaustive_scoring_for_any_weights(small_library, seed):
    candidates, links_df, all_candidates_df = small_library
    rng = random.Random(seed)
    matcher = (
        Matcher([rng.uniform(-2, 5) for _ in FEATURES], -4)
        if seed
        else fit_matcher(candidates.leading, links_df)
    )
    best_matches = rows(
        select_best_matches(prune_candidates(candidates, matcher), matcher)
    )
    assert best_matches and best_matches == rows(
        select_best_matches(all_candidates_df, matcher)
    )


def test_scored_pairs_scale_linearly_with_volume_count(spark):
    def count_scored_pairs(volumes):
        queries_df, works_df, links_df = make_matching_dataset(
            spark, volumes, others=20 * volumes
        )
        candidates = Candidates(queries_df, works_df)
        matcher = fit_matcher(candidates.leading, links_df)
        pairs_df = materialize(prune_candidates(candidates, matcher))
        assert (
            select_best_matches(pairs_df, matcher)
            .join(links_df, links_df.columns)
            .count()
            > 0.98 * links_df.count()
        )
        return pairs_df.count()

    assert count_scored_pairs(400) < 2.4 * count_scored_pairs(200) < 200 * 200
