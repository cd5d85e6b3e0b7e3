"""Stock-take reports: what was scanned, where, by which scanner and how often."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions import clock, sketches
from shelfwright.operators.isbns import build_isbn_index, explode_isbns
from shelfwright.operators.scans import (
    IS_COMMAND,
    apply_scan_decisions,
    count_scans,
    get_isbn_scans,
)
from shelfwright.operators.shelves import add_shelf_names
from shelfwright.primitives.frames import lookup_join, union_all
from shelfwright.primitives.ordering import add_preceding_aggregates
from shelfwright.primitives.scratch import materialize


def list_unscanned_books(
    labelled: DataFrame, books: DataFrame, shelves: DataFrame
) -> DataFrame:
    """List the books that matched no scan and are not marked as removed.

    The `reason` is 'no_isbn', 'shadowed' (the scanned ISBN resolves to an older book) or 'not_seen'.
    """
    scanned_isbns = labelled.filter("isbn13 IS NOT NULL").select("isbn13").distinct()
    scanned_books = build_isbn_index(books).join(scanned_isbns, "isbn13")
    scan_status = (
        lookup_join(explode_isbns(books), scanned_books, "isbn13")
        .groupBy("id")
        .agg(
            F.expr("any(book_id <=> id) AS seen"),
            F.expr("any(book_id IS NOT NULL) AS isbn_scanned"),
        )
    )
    reason = "CASE isbn_scanned WHEN true THEN 'shadowed' WHEN false THEN 'not_seen' ELSE 'no_isbn' END"
    unscanned_books = (
        books.filter("NOT in_lib <=> 0")
        .join(scan_status, "id", "left")
        .filter("seen IS NOT TRUE")
    )
    return add_shelf_names(unscanned_books, shelves).selectExpr(
        "id", "title", "authors", "label_name", f"{reason} AS reason"
    )


def shelf_stocktake_report(
    labelled: DataFrame,
    books: DataFrame,
    shelves: DataFrame,
    uncatalogued_books: DataFrame,
) -> DataFrame:
    """Count the books per shelf before and after the stock-take. One row with a null label represents "no shelf"."""
    count_columns = [
        "books_before",
        "books_after",
        "moved_in",
        "moved_out",
        "kept",
        "removed",
        "unchecked",
        "uncatalogued",
    ]

    def nullify_unknown_shelves(df: DataFrame, column: str) -> DataFrame:
        joined = lookup_join(
            df, shelves.selectExpr(f"id AS {column}", "id AS _shelf"), column
        )
        return joined.drop(column).withColumnRenamed("_shelf", column)

    updated_books = apply_scan_decisions(
        labelled, books.selectExpr("*", "location AS origin"), shelves
    )
    movements = updated_books.groupBy("origin", "location").agg(
        F.expr("count(*) AS books"),
        F.expr("count_if(in_lib = 1) AS kept"),
        F.expr("count_if(in_lib = 0) AS removed"),
    )
    shelf_counts = (
        nullify_unknown_shelves(
            nullify_unknown_shelves(movements, "origin"), "location"
        )
        .selectExpr("*", "if(origin <=> location, 0, books) AS moved")
        .selectExpr(
            """stack(2, origin, books, NULL, NULL, moved, NULL, NULL, NULL,
                        location, NULL, books, moved, NULL, kept, removed, books - kept - removed)
               AS (location, books_before, books_after, moved_in, moved_out, kept, removed, unchecked)"""
        )
    )
    uncatalogued_counts = nullify_unknown_shelves(
        uncatalogued_books.groupBy("location").agg(F.expr("count(*) AS uncatalogued")),
        "location",
    )
    no_shelf = shelves.sparkSession.range(1).selectExpr(
        "CAST(NULL AS bigint) AS location"
    )
    totals = (
        union_all(
            [
                shelf_counts,
                uncatalogued_counts,
                shelves.selectExpr("id AS location"),
                no_shelf,
            ]
        )
        .groupBy("location")
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns))
    )
    return add_shelf_names(totals, shelves).selectExpr("label_name", *count_columns)


def scan_session_summary(labelled: DataFrame, isbn_index: DataFrame) -> DataFrame:
    """Summarize each session: line counts by kind, distinct ISBNs, consecutive duplicate scans and time range."""
    events = materialize(
        labelled.select("seq", "session_id", "scanned_at", "kind", "isbn13").distinct()
    )
    per_isbn = (
        add_preceding_aggregates(
            events, "session_id", "seq", latest={"previous": "isbn13"}
        )
        .groupBy("session_id", "isbn13")
        .agg(
            F.expr("count(*) AS lines"),
            F.expr(f"count_if({IS_COMMAND}) AS commands"),
            F.expr("count_if(kind = 'invalid') AS invalid"),
            F.expr("count_if(isbn13 = previous) AS double_scans"),
            F.expr("min(scanned_at) AS first_at"),
            F.expr("max(scanned_at) AS last_at"),
        )
    )
    return (
        lookup_join(per_isbn, isbn_index, "isbn13")
        .groupBy("session_id")
        .agg(
            F.expr("sum(lines) AS lines"),
            F.expr("sum(commands) AS commands"),
            F.expr("sum(invalid) AS invalid"),
            F.expr("sum(if(book_id IS NOT NULL, lines, 0)) AS matched"),
            F.expr(
                "sum(if(book_id IS NULL AND isbn13 IS NOT NULL, lines, 0)) AS unmatched"
            ),
            F.expr("count(isbn13) AS distinct_isbns"),
            F.expr("sum(double_scans) AS double_scans"),
            F.expr("min(first_at) AS first_at"),
            F.expr("max(last_at) AS last_at"),
        )
    )


def approx_scan_coverage(labelled: DataFrame) -> DataFrame:
    """Return the scan count per UTC day, with approximate daily and cumulative distinct ISBN counts."""
    daily = (
        get_isbn_scans(labelled.filter("scanned_at IS NOT NULL"), "scanned_at")
        .groupBy(clock.utc_day("scanned_at").alias("day"))
        .agg(
            F.expr("count(*) AS scans"),
            sketches.distinct_sketch("isbn13").alias("sketch"),
        )
    )
    # The unpartitioned window holds one fixed-size sketch per day, regardless of the number of scans.
    return daily.selectExpr(
        "day",
        "scans",
        "hll_sketch_estimate(sketch) AS distinct_isbns",
        "hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY day)) AS distinct_so_far",
    )


def frequent_scanned_isbns(
    labelled: DataFrame, isbn_index: DataFrame, one_in: int = 1000
) -> DataFrame:
    """Return the ISBNs that account for at least `1 / one_in` of all scans, with their scan count and book."""
    counts = materialize(count_scans(labelled))
    frequent = counts.filter(
        F.col("scans") * one_in >= counts.selectExpr("sum(scans)").scalar()
    )
    return frequent.join(isbn_index, "isbn13", "left")
