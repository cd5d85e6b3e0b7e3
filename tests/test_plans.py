"""Tests for the physical plan properties that determine whether a query scales to large tables."""

import io
import re
from contextlib import redirect_stdout

import pytest

from shelfwright.operators.books import count_matches
from shelfwright.plans.directory import discover_queries
from shelfwright.sources.tables import InputTables
from tests.support import settings


@pytest.fixture
def plan_of(spark, sample_dirs):
    """Return a function that gets a named query's physical plan with automatic broadcast joins disabled."""

    def explain(name):
        with settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        ), redirect_stdout(io.StringIO()) as output:
            discover_queries()[name](spark, sample_dirs["small"]).explain("formatted")
        return output.getvalue()

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "books_exist",
        "count_matches",
        "first_match",
        "match_scans",
        "match_works",
        "merge_sources",
        "provider_health",
    ],
)
def test_matching_uses_only_equi_joins_and_aggregates(plan_of, name):
    assert not re.search(
        "NestedLoop|Cartesian|Broadcast|Window|Python|Arrow|SinglePartition",
        plan_of(name),
    )


def test_match_counts_are_not_broadcast_even_for_small_tables(spark, tables):
    books = [
        {"id": key, "isbn": str(key), "title": "Is", "authors": author}
        for key, author in enumerate("AAB")
    ]
    books_df = InputTables(spark, tables(books=books)).books
    counts_df = count_matches(
        books_df,
        ["id"],
        books_df,
        all_of=["title", "authors"],
        any_of=["isbn", "title", "authors"],
    )
    assert sorted(map(tuple, counts_df.collect())) == [(0, 2, 3), (1, 2, 3), (2, 1, 3)]
    with redirect_stdout(io.StringIO()) as plan:
        counts_df.explain()
    assert "isFinalPlan=true" in plan.getvalue() and "Broadcast" not in plan.getvalue()


@pytest.mark.parametrize(
    "name",
    ["classify_isbns", "classify_shelves", "normalize_authors", "audit_book_isbns"],
)
def test_cleaning_queries_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    assert (
        "ReadSchema: struct<id:bigint,isbn:string,isbn_10:string,isbn_13:string>"
        in plan_of("build_isbn_index")
    )
    assert "body" not in plan_of("provider_health")
    pushed_filters = re.search("PushedFilters: .*", plan_of("check_isbn_consistency"))[
        0
    ]
    assert "EqualTo(status,200)" in pushed_filters
    assert "EqualTo(provider,google)" in pushed_filters


def test_expensive_expressions_are_not_inlined_into_filters(plan_of):
    conditions = re.findall(
        "Condition : .*", plan_of("match_scans") + plan_of("enrich_google")
    )
    assert conditions
    assert not re.search(r"conv\(|regexp_replace|from_json", " ".join(conditions))
