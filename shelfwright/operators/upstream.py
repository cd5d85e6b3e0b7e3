"""Import outputs for manual review: the audit trail and the feed of books to submit to Open Library."""

from pyspark.sql import DataFrame

from shelfwright.functions import text
from shelfwright.primitives.frames import first_per_group, lookup_join
from shelfwright.schemas import RECORD_KEY, RECORD_STRUCT

# Maps each audit bucket to (record version to output, filter condition).
AUDIT_BUCKETS = {
    "merged": ("merged", "true"),
    "legacy": ("legacy", "true"),
    "openlibrary": ("openlibrary", "openlibrary IS NOT NULL"),
    "google": ("google", "google IS NOT NULL"),
    "isbn": ("legacy", "route = 'isbn'"),
    "no_isbn": ("legacy", "route = 'search'"),
    "not_online": ("legacy", "route = 'search' AND work_olid IS NULL"),
}


def build_import_audit(enriched: DataFrame) -> DataFrame:
    """Return one row per enriched record and matching audit `bucket`, with all of the record's fields."""
    map_entries = ", ".join(
        f"'{bucket}', if({condition}, {version}, NULL)"
        for bucket, (version, condition) in AUDIT_BUCKETS.items()
    )
    return (
        enriched.selectExpr("*", f"{RECORD_STRUCT} AS merged")
        .selectExpr("*", f"explode(map({map_entries})) AS (bucket, shown)")
        .filter("shown IS NOT NULL")
        .selectExpr(
            *RECORD_KEY, "route", "source", "isbn", "shown.*", "shelf_label", "bucket"
        )
    )


def build_submissions(enriched: DataFrame, responses: DataFrame) -> DataFrame:
    """Build one submission per distinct book confirmed missing from Open Library.

    A book is missing if its ISBN lookup returned no record or, when it has no ISBN, its search found no work.
    A lookup that failed or was never made does not count as a miss.
    """
    misses = responses.filter(
        "provider = 'openlibrary' AND key_type = 'ISBN' AND outcome = 'miss'"
    ).selectExpr("lookup_key AS isbn", "true AS missed")
    missing_books = (
        lookup_join(enriched, misses, "isbn")
        .filter("if(route = 'isbn', missed, work_olid IS NULL)")
        .selectExpr(
            *RECORD_KEY,
            "isbn",
            "title",
            "authors",
            "publisher",
            "publish_date",
            "number_of_pages AS pages",
            "if(route = 'isbn', concat('isbn_', length(isbn)), NULL) AS id_type",
            "if(route = 'isbn', isbn, NULL) AS id_value",
            "openlibrary_medcover_url AS cover",
            "subjects AS subject",
        )
    )
    deduplicated = first_per_group(
        missing_books, ["isbn", "title", "authors"], RECORD_KEY
    )
    return deduplicated.withColumn("authors", text.split_list("authors")).drop("isbn")
