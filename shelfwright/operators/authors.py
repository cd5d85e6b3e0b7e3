"""Build the catalogue's author index and group spelling variants of author names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions import text
from shelfwright.primitives.components import connected_components, build_star_edges
from shelfwright.primitives.frames import evaluate_once, lookup_join
from shelfwright.primitives.scratch import materialize

# Shorter names that differ in one letter are too often different people.
MIN_FUZZY_MATCH_LENGTH = 8


def author_index(books: DataFrame) -> DataFrame:
    """Return one row per normalized author name, with spelling and book counts and the publication year range."""
    book_authors = books.select(
        "id",
        F.when(
            text.is_year("publish_date"), F.expr("try_cast(publish_date AS int)")
        ).alias("year"),
        F.array_distinct(text.split_non_empty("authors")).alias("names"),
    )
    mentions = (
        evaluate_once(book_authors, keys=F.transform("names", text.search_form))
        .selectExpr("id", "year", "keys", "posexplode(names) AS (pos, name)")
        .selectExpr(
            "*",
            "keys[pos] AS author_key",
            "array_position(keys, keys[pos]) > pos AS first_in_book",
        )
        .filter("author_key <> ''")
    )
    spelling_stats = mentions.groupBy("author_key", "name").agg(
        F.expr("count(*) AS uses"),
        F.expr("count_if(first_in_book) AS books"),
        F.expr("min(id) AS first_book_id"),
        F.expr("min(year) AS first_year"),
        F.expr("max(year) AS last_year"),
    )
    return spelling_stats.groupBy("author_key").agg(
        F.expr("min_by(name, (-uses, name)) AS display_name"),
        F.expr("sum(books) AS book_count"),
        F.expr("count(*) AS spellings"),
        F.expr("min(first_book_id) AS first_book_id"),
        F.expr("min(first_year) AS first_year"),
        F.expr("max(last_year) AS last_year"),
    )


def unify_author_names(index: DataFrame) -> DataFrame:
    """Cluster author keys linked transitively by single edits, and map each to its cluster's most frequent key."""
    authors = materialize(
        index.selectExpr(
            "author_key", "book_count", "monotonically_increasing_id() AS node"
        )
    )
    clustered = authors.join(
        connected_components(_build_typo_edges(authors)), "node", "left"
    ).selectExpr("author_key", "book_count", "coalesce(component, node) AS component")
    preferred_keys = clustered.groupBy("component").agg(
        F.expr("min_by(author_key, (-book_count, author_key)) AS preferred_key"),
        F.expr("count(*) AS variants"),
    )
    return lookup_join(clustered, preferred_keys, "component").select(
        "author_key", "preferred_key", "variants"
    )


def _build_typo_edges(authors: DataFrame) -> DataFrame:
    """Build edges connecting keys at Levenshtein distance 1, without pairwise comparison.

    Each key is expanded into patterns by substituting a wildcard for one code point or inserting one at any
    position. Two keys share a pattern if and only if they are one edit apart.
    """
    patterns = (
        authors.filter(f"length(author_key) >= {MIN_FUZZY_MATCH_LENGTH}").selectExpr(
            "node", "author_key", "explode(sequence(0, 2 * length(author_key))) AS slot"
        )
        # Hash the patterns to keep the shuffle small for long names. '?' never occurs in a normalized name.
        .selectExpr(
            "node",
            "unhex(md5(overlay(author_key, '?', int(slot / 2) + 1, slot % 2))) AS pattern",
        )
    )
    return build_star_edges(patterns, "node", ["pattern"])
