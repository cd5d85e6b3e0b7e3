"""Backfill missing Open Library edition ids by matching on title, authors, publisher and year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions import text
from shelfwright.primitives.frames import evaluate_once, lookup_join

_MATCH_FIELDS = ("author", "publisher", "year")
# Sentinel join keys that cannot collide with normalized text: one for a missing edition field, and a wildcard.
_NONE, _ANY = "'-'", "'*'"


def backfill_olids(books: DataFrame, editions: DataFrame) -> DataFrame:
    """Fill each missing `olid` from the summarised `editions` when exactly one edition matches the book.

    An edition matches if it has the same title and shares an author, the publisher and the year, ignoring case and
    punctuation. A field that is missing on either side does not prevent a match. `candidates` is the number of
    matching editions, or null for books that already had an `olid`.
    """
    missing_olid = evaluate_once(
        books.filter(text.is_empty("olid")),
        described=_describe(text.split_list("authors"), F.array("publisher")),
    ).select("id", "described")
    matches = lookup_join(
        missing_olid,
        _count_matching_editions(missing_olid.select("described").distinct(), editions),
        "described",
    ).selectExpr(
        "id",
        "coalesce(candidates, 0) AS candidates",
        "if(candidates = 1, first_olid, NULL) AS found",
    )
    return (
        books.join(matches, "id", "left")
        .withColumn("olid", F.coalesce("found", "olid"))
        .drop("found")
    )


def _describe(authors: Column, publishers: Column) -> Column:
    def normalize(values: Column) -> Column:
        return F.array_sort(
            F.array_remove(F.array_distinct(F.transform(values, text.search_form)), "")
        )

    fields = zip(
        _MATCH_FIELDS,
        (authors, publishers, F.array(text.extract_embedded_year("publish_date"))),
    )
    return F.struct(
        text.search_form("title").alias("title"),
        *(normalize(values).alias(name) for name, values in fields),
    )


def _count_matching_editions(book_keys: DataFrame, editions: DataFrame) -> DataFrame:
    """Return `(described, candidates, first_olid)` for each distinct book match key with a matching edition.

    Editions with identical match keys are pre-aggregated into one group. Missing fields become sentinel join keys,
    so a book key joins only to the groups that match it, no matter how many editions share its title.
    """
    keyed_editions = evaluate_once(
        editions, described=_describe(F.col("authors"), F.col("publishers"))
    )
    edition_groups = (
        keyed_editions.filter("described.title <> ''")
        .groupBy("edition_olid", "described.title")
        .agg(F.expr("sort_array(collect_set(described)) AS listings"))
        .groupBy("listings")
        .agg(F.expr("count(*) AS editions"), F.expr("min(edition_olid) AS first_olid"))
        .selectExpr("editions", "first_olid", "inline(listings)")
    )
    probes = book_keys.select("described", "described.*")
    for name in _MATCH_FIELDS:
        edition_join_keys = (
            f"array_append(if(size({name}) = 0, array({_NONE}), {name}), {_ANY})"
        )
        probe_join_keys = f"array_append({name}, if(size({name}) = 0, {_ANY}, {_NONE}))"
        edition_groups = edition_groups.withColumn(
            name, F.explode(F.expr(edition_join_keys))
        )
        probes = probes.withColumn(name, F.explode(F.expr(probe_join_keys)))
    return (
        probes.join(edition_groups, ["title", *_MATCH_FIELDS])
        .select("described", "editions", "first_olid")
        .distinct()
        .groupBy("described")
        .agg(
            F.expr("sum(editions) AS candidates"),
            F.expr("min(first_olid) AS first_olid"),
        )
    )
