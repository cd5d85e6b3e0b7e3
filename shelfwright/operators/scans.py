"""Process the stock-take scan feed: decode events, match them to books, and track scanner sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions import text
from shelfwright.operators.edits import apply_changes
from shelfwright.operators.isbns import build_isbn_index, with_isbn13
from shelfwright.operators.shelves import resolve_locations
from shelfwright.primitives.frames import evaluate_once, lookup_join

IS_COMMAND = "kind IN ('loc', 'batch', 'c')"


def label_events(events: DataFrame) -> DataFrame:
    """Add the decoded `line` of each raw `payload`, the line's `kind` and, for a valid ISBN, its `isbn13`.

    `kind` is a command ('loc', 'batch' or 'c'), 'isbn', or otherwise 'invalid'. Invalid UTF-8 decodes to
    a null line. Also supports streaming DataFrames.
    """
    kind_expr = "if(line IN ('loc', 'batch', 'c'), line, if(isbn13 IS NULL, 'invalid', 'isbn')) AS kind"
    return with_isbn13(
        evaluate_once(events, line=text.decode_line("payload")), "line"
    ).selectExpr("*", kind_expr)


def get_isbn_scans(labelled_events: DataFrame, *columns: str) -> DataFrame:
    """Return `seq`, `isbn13` and the given columns for each valid ISBN scan, deduplicating redelivered events."""
    return (
        labelled_events.filter("isbn13 IS NOT NULL")
        .select("seq", *columns, "isbn13")
        .distinct()
    )


def count_scans(labelled_events: DataFrame) -> DataFrame:
    """Count the scans of each ISBN, returning `(isbn13, scans)`."""
    return (
        get_isbn_scans(labelled_events)
        .groupBy("isbn13")
        .agg(F.expr("count(*) AS scans"))
    )


def match_scans(labelled_events: DataFrame, books: DataFrame) -> DataFrame:
    """Join each ISBN scan to its book. `book_id` and the book columns are null for unmatched scans."""
    book_details = books.selectExpr(
        "id AS book_id",
        "title",
        "authors",
        "location",
        "publisher",
        "isbn",
        "isbn_10",
        "isbn_13",
    )
    return lookup_join(
        get_isbn_scans(labelled_events, "session_id"),
        build_isbn_index(books).join(book_details, "book_id"),
        "isbn13",
    )


def resolve_answered_shelf(events: DataFrame, shelves: DataFrame) -> DataFrame:
    """Replace the `shelf` entered at the prompt with `answered_shelf`, the matching shelf id or null."""
    return resolve_locations(events, shelves, "shelf", "answered_shelf").drop("shelf")


def aggregate_book_decisions(scans: DataFrame, previous_state: DataFrame) -> DataFrame:
    """Aggregate matched scans to the latest `in_lib` and `location` per `book_id`, each with its `_seq` column.

    `previous_state` holds those two `_seq` columns for other scans of the same books. A value is null unless it is
    newer than its high-water mark, so late scans, duplicates and scans that set only the other field never
    restore a stale value.
    """
    high_water_marks = previous_state.selectExpr(
        "book_id", "in_lib_seq AS in_lib_since", "location_seq AS location_since"
    )
    select_exprs = [
        expression
        for name in ("in_lib", "location")
        for expression in (
            f"if({name}_seq <= {name}_since, NULL, {name}) AS {name}",
            f"greatest({name}_seq, {name}_since) AS {name}_seq",
        )
    ]
    return (
        _get_latest_decisions(_derive_decisions(scans), "book_id")
        .join(high_water_marks, "book_id", "left")
        .selectExpr("book_id", *select_exprs)
    )


def apply_scan_decisions(
    labelled_events: DataFrame, books: DataFrame, shelves: DataFrame
) -> DataFrame:
    """Apply all decisions in a scan log to `books` and add each book's number of `scans`.

    The log is pre-aggregated to one row per ISBN before it is joined to the catalogue.
    """
    scans = resolve_answered_shelf(
        get_isbn_scans(labelled_events, "answer", "shelf"), shelves
    )
    decisions_by_isbn = _get_latest_decisions(_derive_decisions(scans), "isbn13")
    return _apply_decisions(
        decisions_by_isbn.join(build_isbn_index(books), "isbn13"), books
    )


def apply_resolved_scans(resolved_events: DataFrame, books: DataFrame) -> DataFrame:
    """Apply the decisions in a log already processed by `resolve_log`. See `apply_scan_decisions`."""
    return _apply_decisions(
        _derive_decisions(resolved_events.filter("book_id IS NOT NULL")), books
    )


def _apply_decisions(decisions: DataFrame, books: DataFrame) -> DataFrame:
    changes = _get_latest_decisions(decisions, "book_id").selectExpr(
        "book_id AS id", "in_lib", "location", "scans"
    )
    return apply_changes(books, changes).fillna(0, ["scans"])


def _derive_decisions(scans: DataFrame) -> DataFrame:
    """Map each `answer` to an update: blank or 'y' keeps a book, 'n' removes it, 'c' or 'l' moves it.

    Any other answer is a no-op.
    """
    return scans.selectExpr(
        "*",
        "CASE coalesce(answer, '') WHEN '' THEN 1 WHEN 'y' THEN 1 WHEN 'n' THEN 0 END AS in_lib",
        "if(answer IN ('c', 'l'), answered_shelf, NULL) AS location",
        "nvl2(in_lib, seq, NULL) AS in_lib_seq",
        "nvl2(location, seq, NULL) AS location_seq",
        "1 AS scans",
    )


def _get_latest_decisions(decisions: DataFrame, key_column: str) -> DataFrame:
    return decisions.groupBy(key_column).agg(
        F.expr("max_by(in_lib, in_lib_seq) AS in_lib"),
        F.expr("max_by(location, location_seq) AS location"),
        F.expr("max(in_lib_seq) AS in_lib_seq"),
        F.expr("max(location_seq) AS location_seq"),
        F.expr("sum(scans) AS scans"),
    )


def resolve_events(
    labelled_events: DataFrame, isbn_index: DataFrame, shelves: DataFrame
) -> DataFrame:
    """Add the matching `book_id` and the `answered_shelf` to each event."""
    return resolve_answered_shelf(
        lookup_join(labelled_events, isbn_index, "isbn13"), shelves
    )


def resolve_log(
    labelled_events: DataFrame, books: DataFrame, shelves: DataFrame
) -> DataFrame:
    """Resolve and deduplicate the commands and ISBN scans of a full log, keeping only the columns used downstream."""
    resolved_events = resolve_events(
        labelled_events.filter("kind <> 'invalid'"), build_isbn_index(books), shelves
    )
    return resolved_events.select(
        "seq", "session_id", "kind", "isbn13", "book_id", "answer", "answered_shelf"
    ).distinct()
