"""Determine the provider lookups each new legacy record requires and whether they have all completed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.operators.legacy import normalize_authors
from shelfwright.operators.responses import PROVIDERS
from shelfwright.primitives.frames import lookup_join
from shelfwright.schemas import REQUEST_KEY


def filter_searched_titles(titles: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return `(title_key, work_olid, search_failed)` for the legacy titles that have a search outcome."""
    search_keys = normalize_authors(titles).selectExpr(
        "title_key", "titel AS title", "primary_author"
    )
    searched_titles = lookup_join(
        search_keys, outcomes, ["title", "primary_author"], "inner"
    )
    return searched_titles.selectExpr(
        "title_key", "work_olid", "outcome = 'failed' AS search_failed"
    )


def list_required_lookups(records: DataFrame, editions: DataFrame) -> DataFrame:
    """List the required requests per `route` and `provider_key` (a routed record's ISBN or a work in `editions`).

    Requests are keyed by ISBN or work rather than by record, to avoid fan-out for works with many records and editions.
    """
    isbns = (
        records.filter("route = 'isbn'")
        .selectExpr("route", "isbn AS provider_key")
        .distinct()
    )
    isbn_requests = isbns.selectExpr(
        "*",
        f"explode(array{PROVIDERS}) AS provider",
        "'ISBN' AS key_type",
        "provider_key AS lookup_key",
    )
    work_editions = (
        editions.filter("edition_olid IS NOT NULL")
        .select("work_olid", "edition_olid")
        .distinct()
    )
    return isbn_requests.union(
        work_editions.selectExpr(
            "'search'", "work_olid", "'openlibrary'", "'OLID'", "edition_olid"
        )
    )


def mark_deferred(
    records: DataFrame,
    searched_titles: DataFrame,
    required_lookups: DataFrame,
    responses: DataFrame,
) -> DataFrame:
    """Add each routed record's `lookups` count and a `deferred` flag, set when a search or lookup failed.

    Misses and unusable responses count as completed. They do not defer a record, as a retry would give the same result.
    """
    lookup_status = lookup_join(
        required_lookups,
        responses.selectExpr(*REQUEST_KEY, "true AS answered"),
        REQUEST_KEY,
    )
    counts = [F.expr("count(*) AS lookups"), F.expr("count(answered) AS answered")]
    provider_key = F.expr("if(route = 'isbn', isbn, work_olid)")
    keyed_records = lookup_join(records, searched_titles, "title_key").withColumn(
        "provider_key", provider_key
    )
    return lookup_join(
        keyed_records,
        lookup_status.groupBy("route", "provider_key").agg(*counts),
        ["route", "provider_key"],
    ).selectExpr(
        *records.columns,
        "coalesce(lookups, 0) AS lookups",
        "(answered < lookups OR route = 'search' AND search_failed) IS TRUE AS deferred",
    )
