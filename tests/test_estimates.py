"""Tests comparing sketches with exact counts, and similarity searches with brute-force results."""

import math
import random
import string
from collections import Counter, defaultdict
from datetime import UTC
from itertools import combinations

import pytest

from shelfwright.operators import duplicates, search
from shelfwright.plans import curation, stocktake, works
from shelfwright.primitives import similarity
from tests.support import (
    jaccard,
    read_table,
    rows,
    normalize_search_text,
    run_reference_sql,
    title_row,
    trigram_set,
)


def make_skewed_tables(size):
    """Build skewed data: a one-author series, a many-author yearbook, and enough filler to keep both distinctive."""
    rng = random.Random(size)

    def random_word():
        return "".join(rng.choices(string.ascii_lowercase, k=7))

    authors = [
        f"{rng.choice(['Ida', 'Bo', 'Liv'])} {random_word()}" for _ in range(size)
    ]
    skewed = [
        (f"Journal of the Northern Mountaineering Society, volume {n}", "Ida Berg")
        for n in range(size)
    ]
    skewed += [
        ("Annual book of the alpine walking and climbing club", author)
        for author in authors
    ]
    filler = [
        (f"{random_word()} {random_word()}", random_word()) for _ in range(6 * size)
    ]
    return {
        "works": [
            {"work_olid": f"OL{n}W", "title": t, "authors": [a]}
            for n, (t, a) in enumerate(skewed + filler)
        ],
        "legacy_titles": [
            title_row(n, t.replace("volume", "vol."), a)
            for n, (t, a) in enumerate(skewed)
        ],
        "books": [
            {"id": n, "title": t, "authors": a} for n, (t, a) in enumerate(skewed)
        ],
    }


@pytest.fixture(params=["sample", "awkward", "crowded"])
def data(request, sample_dirs, awkward_dir, tables):
    if request.param == "crowded":
        return tables(**make_skewed_tables(120))
    return sample_dirs["medium"] if request.param == "sample" else awkward_dir


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_profile_metrics_are_exact_or_within_tolerance(spark, data):
    books = read_table(data, "books")
    profile = rows(curation.profile_catalog(spark, data))
    assert len(profile) == 18
    for (
        field,
        null_count,
        empty_count,
        filled_count,
        max_length,
        distinct_count,
        median,
        p95,
    ) in profile:
        values = [book[field] for book in books]
        lengths = sorted(len(value) for value in values if value)
        assert (null_count, empty_count, filled_count) == (
            values.count(None),
            values.count(""),
            len(lengths),
        )
        assert distinct_count == approx_count(len(set(filter(None, values))))
        if not lengths:
            assert (distinct_count, max_length, median, p95) == (0, None, None, None)
            continue
        percentiles = {
            pct: lengths[math.ceil(pct * filled_count / 100) - 1]
            for pct in (49, 51, 94, 96, 100)
        }
        assert max_length == percentiles[100]
        assert percentiles[49] <= median <= percentiles[51]
        assert percentiles[94] <= p95 <= percentiles[96]


def test_scan_coverage_is_within_tolerance(spark, data):
    isbns_by_day = defaultdict(list)
    for event in run_reference_sql("resolved_events", data).to_pylist():
        if event["isbn13"] and event["scanned_at"]:
            isbns_by_day[event["scanned_at"].astimezone(UTC).date()].append(
                event["isbn13"]
            )
    seen, expected = set(), []
    for day, isbns in sorted(isbns_by_day.items()):
        seen.update(isbns)
        expected.append(
            (day, len(isbns), approx_count(len(set(isbns))), approx_count(len(seen)))
        )
    assert rows(stocktake.approx_scan_coverage(spark, data)) == expected


def brute_force_near_duplicates(data_dir):
    book_trigrams = sorted(
        (
            book["id"],
            trigram_set(
                normalize_search_text(f"{book['title']} {book['authors'] or ''}")
            ),
        )
        for book in read_table(data_dir, "books")
        if normalize_search_text(book["title"])
    )
    pairs = (
        (a, b, jaccard(left, right))
        for (a, left), (b, right) in combinations(book_trigrams, 2)
    )
    return {pair for pair in pairs if pair[2] >= 0.8}


def test_near_duplicates_have_no_false_positives_and_high_recall(spark, data):
    expected = brute_force_near_duplicates(data)
    actual = rows(curation.near_duplicate_books(spark, data))
    assert expected and set(actual) <= expected
    assert len(set(actual)) == len(actual) >= 0.99 * len(expected)
    assert all(score < 1 for *_, score in expected - set(actual))


def test_large_duplicate_groups_are_paired_across_tiles(spark, tables, monkeypatch):
    monkeypatch.setattr(duplicates, "TILE_SIDE", 7)
    data_dir = tables(
        books=[
            {"id": n, "title": "Yearbook of the club" + "s" * (n % 3 == 0)}
            for n in range(90)
        ]
    )
    assert rows(curation.near_duplicate_books(spark, data_dir)) == sorted(
        brute_force_near_duplicates(data_dir)
    )


def test_near_duplicate_groups_are_connected_components_of_pairs(spark, data):
    groups = {book["id"]: {book["id"]} for book in read_table(data, "books")}
    for a, b, _ in rows(curation.near_duplicate_books(spark, data)):
        merged = groups[a] | groups[b]
        groups |= dict.fromkeys(merged, merged)
    expected = sorted(
        (book_id, min(group), len(group)) for book_id, group in groups.items()
    )
    assert rows(curation.near_duplicate_groups(spark, data)) == expected


def test_fuzzy_match_returns_most_similar_work(spark, data):
    work_trigrams = [
        (work["work_olid"], trigram_set(normalize_search_text(work["title"])))
        for work in read_table(data, "works")
    ]
    unmatched_keys = {
        row["title_key"]
        for row in run_reference_sql("match_works", data).to_pylist()
        if not row["candidates"]
    }
    expected = set()
    for title in read_table(data, "legacy_titles"):
        if title["title_key"] in unmatched_keys:
            query_trigrams = trigram_set(normalize_search_text(title["titel"]))
            neg_score, best_olid = min(
                (-jaccard(query_trigrams, trigrams), olid)
                for olid, trigrams in work_trigrams
            )
            if -neg_score >= 0.7:
                expected.add((title["title_key"], best_olid, -neg_score))
    assert expected
    assert len(
        expected ^ set(rows(works.fuzzy_match_works(spark, data)))
    ) <= 0.01 * len(expected)


def test_ranking_matches_brute_force_scoring(spark, data):
    def tokenize(title, authors):
        return {("title", word) for word in title.split()} | {
            ("author", word) for word in authors.split()
        }

    terms_by_work = {
        work["work_olid"]: tokenize(work["form"], " ".join(work["author_forms"] or []))
        for work in run_reference_sql("work_forms", data).to_pylist()
    }
    terms_by_work = {olid: terms for olid, terms in terms_by_work.items() if terms}
    doc_freq = Counter(term for terms in terms_by_work.values() for term in terms)

    def vectorize(terms):
        boost = {"title": 1, "author": search.AUTHOR_WEIGHT}
        weights = {
            term: boost[term[0]]
            * math.log((len(terms_by_work) + 1) / (doc_freq[term] + 0.5))
            for term in terms
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    work_vectors = {olid: vectorize(terms) for olid, terms in terms_by_work.items()}
    expected = []
    for title in run_reference_sql("title_forms", data).to_pylist():
        query_vector = (
            vectorize(tokenize(title["form"], title["author_form"]))
            if title["form"]
            else {}
        )
        scores = sorted(
            (
                -round(
                    sum(
                        query_vector[term] * weights[term]
                        for term in query_vector.keys() & weights.keys()
                    ),
                    6,
                ),
                olid,
            )
            for olid, weights in work_vectors.items()
        )
        top_matches = [
            (olid, -neg_score)
            for neg_score, olid in scores[:5]
            if -neg_score >= search.MIN_SCORE
        ]
        ranked = [
            (title["title_key"], rank, *result)
            for rank, result in enumerate(top_matches, 1)
        ]
        expected += ranked or [(title["title_key"], None, None, None)]
    assert expected
    assert rows(works.rank_search_results(spark, data)) == sorted(expected)


@pytest.mark.parametrize(
    ("query", "module", "step"),
    [
        (works.rank_search_results, search, "_promising_pairs"),
        (works.fuzzy_match_works, similarity, "_candidates"),
        (curation.near_duplicate_groups, similarity, "_candidates"),
    ],
)
def test_candidate_pairs_scale_roughly_linearly_on_skewed_data(
    spark, tables, monkeypatch, query, module, step
):
    find_pairs = getattr(module, step)
    pair_counts = []

    def record_pair_count(*args):
        pairs_df = find_pairs(*args)
        pair_counts.append(pairs_df.distinct().count())
        return pairs_df.limit(0)

    monkeypatch.setattr(module, step, record_pair_count)
    for size in (500, 1_000):
        query(spark, tables(**make_skewed_tables(size)))
    assert 0 < pair_counts[1] <= 2.5 * pair_counts[0] and pair_counts[1] < 100_000
