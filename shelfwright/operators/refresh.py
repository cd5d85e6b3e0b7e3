"""Enrich existing catalogue books with provider data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions import text
from shelfwright.operators.responses import filter_hits, records_by_key
from shelfwright.primitives.frames import first_per_group, lookup_join
from shelfwright.schemas import BOOK_COLUMNS, RECORD_FIELDS, RECORD_STRUCT

# Open Library lookup key columns, in priority order. Each is also the name of a key type.
LOOKUP_KEY_COLUMNS = ("olid", "isbn", "lccn", "oclc")


def enrich_openlibrary(books: DataFrame, parsed_responses: DataFrame) -> DataFrame:
    """Add the `openlibrary` struct for each book's highest-priority matching key, plus that key and its type."""
    stack_args = ", ".join(
        f"{rank}, '{column.upper()}', {column}"
        for rank, column in enumerate(LOOKUP_KEY_COLUMNS)
    )
    lookup_keys = books.selectExpr(
        "id",
        f"stack({len(LOOKUP_KEY_COLUMNS)}, {stack_args}) AS (rank, key_type, stored)",
    ).select(
        "id",
        "rank",
        "key_type",
        F.posexplode(text.split_non_empty("stored")).alias("pos", "lookup_key"),
    )
    records = filter_hits(parsed_responses, "openlibrary").selectExpr(
        "key_type", "lookup_key", f"{RECORD_STRUCT} AS openlibrary"
    )
    best_matches = first_per_group(
        lookup_join(lookup_keys, records, ["key_type", "lookup_key"], "inner"),
        ["id"],
        ["rank", "pos"],
    )
    return books.join(best_matches.drop("rank", "pos"), "id", "left")


def enrich_google(df: DataFrame, parsed_responses: DataFrame) -> DataFrame:
    """Add the `google` struct by exact match on a non-empty `isbn`. Unmatched rows get null."""
    return lookup_join(
        df,
        records_by_key(parsed_responses, "google", "ISBN", "isbn").filter("isbn <> ''"),
        "isbn",
    )


def refresh_catalog(books: DataFrame, parsed_responses: DataFrame) -> DataFrame:
    """Fill empty book fields from Open Library, falling back to Google, and count them in `filled`."""

    def fill_value_sql(field: str) -> str:
        return f"""CASE
            WHEN {field} <> '' THEN NULL
            WHEN openlibrary.{field} <> '' THEN openlibrary.{field}
            WHEN google.{field} <> '' THEN google.{field}
        END AS _new_{field}"""

    enriched_books = enrich_google(
        enrich_openlibrary(books, parsed_responses), parsed_responses
    ).selectExpr(*BOOK_COLUMNS, *map(fill_value_sql, RECORD_FIELDS))
    select_exprs = [
        f"coalesce(_new_{name}, {name}) AS {name}" if name in RECORD_FIELDS else name
        for name in BOOK_COLUMNS
    ]
    filled_count_expr = " + ".join(
        f"int(_new_{field} IS NOT NULL)" for field in RECORD_FIELDS
    )
    return enriched_books.selectExpr(*select_exprs, f"{filled_count_expr} AS filled")
