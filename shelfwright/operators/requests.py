"""Build the lookup and search requests to send to the providers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions import google, openlibrary, text
from shelfwright.operators.isbns import with_isbn13
from shelfwright.operators.legacy import normalize_authors
from shelfwright.operators.responses import PROVIDERS, normalize_key_types
from shelfwright.primitives.frames import lookup_join
from shelfwright.schemas import EXTERNAL_ID_COLUMNS, REQUEST_KEY


def add_request_paths(requests: DataFrame) -> DataFrame:
    """Add the provider request `path`, or an `error` if the key type is unsupported."""
    is_supported = F.col("key_type").isin(*openlibrary.KEY_TYPES)
    path = F.when(
        F.expr("provider = 'google'"),
        F.format_string(google.VOLUMES_PATH, "lookup_key"),
    ).otherwise(F.format_string(openlibrary.BOOKS_PATH, "key_type", "lookup_key"))
    return requests.withColumns(
        {
            "path": F.when(is_supported, path),
            "error": F.when(~is_supported, "bad_key_type"),
        }
    )


def build_lookup_requests(editions: DataFrame, books: DataFrame) -> DataFrame:
    """Build distinct requests for valid legacy ISBNs not yet in `books` and for the identifiers of existing books."""
    valid_editions = with_isbn13(editions, "isbn_nr", "isbn").filter(
        "isbn13 IS NOT NULL"
    )
    isbn_requests = (
        valid_editions.selectExpr("isbn", "false AS stored")
        .union(books.selectExpr("isbn", "true"))
        .groupBy("isbn")
        .agg(F.expr("any(stored) AS stored"))
        .filter("NOT stored")
        .selectExpr(
            f"explode(array{PROVIDERS}) AS provider",
            "'ISBN' AS key_type",
            "isbn AS lookup_key",
        )
    )
    identifier_requests = (
        books.unpivot([], list(EXTERNAL_ID_COLUMNS), "column", "stored")
        .select(
            F.expr("'openlibrary' AS provider"),
            F.expr("upper(column) AS key_type"),
            F.explode(text.split_non_empty("stored")).alias("lookup_key"),
        )
        .distinct()
    )
    return add_request_paths(isbn_requests.unionByName(identifier_requests))


def build_edition_requests(
    records: DataFrame, matches: DataFrame, editions: DataFrame
) -> DataFrame:
    """Build distinct requests for the expanded `editions` of works matched to routed records without an ISBN."""
    search_title_keys = (
        records.filter("route = 'search'").select("title_key").distinct()
    )
    works = (
        matches.join(search_title_keys, "title_key", "left_semi")
        .select("work_olid")
        .distinct()
    )
    matched_editions = lookup_join(
        editions.filter("edition_olid IS NOT NULL"), works, "work_olid", "left_semi"
    )
    return add_request_paths(
        matched_editions.selectExpr(
            "'openlibrary' AS provider",
            "'OLID' AS key_type",
            "edition_olid AS lookup_key",
        ).distinct()
    )


def filter_unanswered_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return valid requests that have no HTTP 200 response, with their number of `earlier_attempts`."""
    attempt_history = (
        normalize_key_types(responses)
        .groupBy(*REQUEST_KEY)
        .agg(
            F.expr("count(DISTINCT response_id) AS attempts"),
            F.expr("any(status = 200) AS answered"),
        )
    )
    return (
        requests.filter("error IS NULL")
        .join(attempt_history, list(REQUEST_KEY), "left")
        .filter("answered IS NOT TRUE")
        .selectExpr(*REQUEST_KEY, "path", "coalesce(attempts, 0) AS earlier_attempts")
    )


def build_search_requests(records: DataFrame, titles: DataFrame) -> DataFrame:
    """Build one search request per title and primary author, with details from the group's first routed record."""
    primary_authors = normalize_authors(titles).select("title_key", "primary_author")
    details_struct = "struct(authors, number_of_pages, publisher, publish_date)"
    return (
        lookup_join(records.filter("route = 'search'"), primary_authors, "title_key")
        .groupBy("title", "primary_author")
        .agg(
            F.expr("count(*) AS records"),
            F.expr(f"min_by({details_struct}, (edition_key, title_key)) AS details"),
        )
        .selectExpr("title", "primary_author", "records", "details.*")
    )
