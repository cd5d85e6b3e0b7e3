"""Maintain the register of uncatalogued ISBNs and their shelves, and add its entries to the catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.operators.books import append_books
from shelfwright.operators.isbns import build_isbn_index, with_isbn13
from shelfwright.operators.merging import label_provenance, merge_sources
from shelfwright.operators.responses import PROVIDERS, records_by_isbn13
from shelfwright.operators.shelves import add_shelf_names
from shelfwright.primitives.frames import lookup_join
from shelfwright.primitives.scratch import materialize
from shelfwright.schemas import RECORD_FIELDS


def load_register(entries: DataFrame) -> DataFrame:
    """Deduplicate raw entries with a valid ISBN by normalized ISBN-13, keeping the latest non-null shelf."""
    return (
        with_isbn13(entries, "isbn")
        .filter("isbn13 IS NOT NULL")
        .groupBy("isbn13")
        .agg(
            F.expr(
                "max_by(location, seq) FILTER (WHERE location IS NOT NULL) AS location"
            )
        )
        .selectExpr("*", "CAST(NULL AS bigint) AS set_by_seq")
    )


def assign_scan_shelves(session_events: DataFrame, register: DataFrame) -> DataFrame:
    """Assign each unmatched scan the shelf entered at the prompt, or in batch mode default to the current shelf.

    The default applies only to an ISBN's first occurrence, so rescanning a book never moves it silently.
    """
    scans = session_events.filter("kind = 'isbn'")
    new_isbns = (
        scans.groupBy("isbn13")
        .agg(F.expr("min(seq) AS first_seq"))
        .join(register, "isbn13", "left_anti")
    )
    return lookup_join(scans, new_isbns, "isbn13").selectExpr(
        "seq",
        "session_id",
        "isbn13",
        "batch_mode",
        "current_shelf",
        "seq <=> first_seq AS first_sighting",
        "coalesce(answered_shelf, if(batch_mode AND seq = first_seq, current_shelf, NULL)) AS location",
    )


def apply_scan_corrections(session_events: DataFrame) -> DataFrame:
    """Return each 'c' command with the unmatched scan it targets, marked `applied` if it has a target and a shelf."""
    return session_events.filter("kind = 'c'").selectExpr(
        "seq",
        "session_id",
        "target_seq",
        "target_isbn13 AS isbn13",
        "answered_shelf AS location",
        "target_isbn13 IS NOT NULL AND answered_shelf IS NOT NULL AS applied",
    )


def build_register_changes(session_events: DataFrame) -> DataFrame:
    """Build a register change record, with its `cause`, for each unmatched scan and applied correction."""
    cause_expr = """CASE
        WHEN kind = 'c' THEN 'correction'
        WHEN answered_shelf IS NOT NULL THEN 'answer'
        WHEN batch_mode AND current_shelf IS NOT NULL THEN 'inherited'
        ELSE 'none'
    END AS cause"""
    return session_events.filter(
        "kind = 'isbn' OR (kind = 'c' AND target_isbn13 IS NOT NULL AND answered_shelf IS NOT NULL)"
    ).selectExpr(
        "seq",
        "session_id",
        "coalesce(isbn13, target_isbn13) AS isbn13",
        "coalesce(answered_shelf, if(batch_mode, current_shelf, NULL)) AS location",
        cause_expr,
    )


def compact_register_changes(changes: DataFrame) -> DataFrame:
    """Compact the change log to each ISBN's first scan and latest shelf answer, plus all correction records.

    Only these can determine a register entry: a late event may retarget a correction to another ISBN,
    but it never retracts a scan or its answer.
    """
    is_scan = "cause IN ('answer', 'inherited', 'none')"
    change_struct = f"struct({', '.join(changes.columns)})"
    retained_expr = f"array(min_by({change_struct}, seq), max_by({change_struct}, seq) FILTER (WHERE cause = 'answer')) AS picked"
    scans = changes.filter(is_scan).groupBy("isbn13").agg(F.expr(retained_expr))
    return scans.selectExpr("inline(array_distinct(array_compact(picked)))").union(
        changes.filter(f"NOT {is_scan}")
    )


def resolve_register_changes(
    changes: DataFrame, register: DataFrame, how: str = "left"
) -> DataFrame:
    """Return the register rows to upsert for the ISBNs in `changes`, with inserts marked `is_new`.

    An inherited shelf applies only to an ISBN's first occurrence, so any answer or correction comes later and
    overrides it. One aggregation per ISBN is therefore enough, regardless of the number of scans.
    """
    is_explicit = "cause IN ('answer', 'correction')"
    changes_by_isbn = changes.groupBy("isbn13").agg(
        F.expr(f"max(seq) FILTER (WHERE {is_explicit}) AS explicit_seq"),
        F.expr(f"max_by(location, seq) FILTER (WHERE {is_explicit}) AS explicit_shelf"),
        F.expr("min(seq) AS first_seq"),
        F.expr("min_by(location, seq) AS first_shelf"),
    )
    inherits_shelf = "registered IS NULL AND first_shelf IS NOT NULL"
    return changes_by_isbn.join(
        register.selectExpr("*", "true AS registered"), "isbn13", how
    ).selectExpr(
        "isbn13",
        f"coalesce(explicit_shelf, if({inherits_shelf}, first_shelf, location)) AS location",
        f"coalesce(explicit_seq, if({inherits_shelf}, first_seq, set_by_seq)) AS set_by_seq",
        "registered IS NULL AS is_new",
    )


def update_unknown_register(changes: DataFrame, register: DataFrame) -> DataFrame:
    """Return the full register after upserting `changes`. The last write wins, but null never overwrites a shelf."""
    return resolve_register_changes(changes, register, "full")


def identify_isbns(isbns: DataFrame, parsed_responses: DataFrame) -> DataFrame:
    """Add the merged provider record for each `isbn13` and `source`, the highest-priority matching provider or null."""
    enriched_isbns = isbns.join(records_by_isbn13(parsed_responses), "isbn13", "left")
    return label_provenance(merge_sources(enriched_isbns, PROVIDERS), PROVIDERS).drop(
        *PROVIDERS
    )


def catalog_unknown_isbns(
    register: DataFrame,
    parsed_responses: DataFrame,
    books: DataFrame,
    shelves: DataFrame,
) -> DataFrame:
    """Return each register entry with its merged record, cataloguing `outcome` and, if inserted, its `id`."""
    skip_reason_expr = """CASE
        WHEN book_id IS NOT NULL THEN 'catalogued'
        WHEN source IS NULL THEN 'no_record'
        WHEN label_name IS NULL THEN 'no_shelf'
    END AS obstacle"""
    enriched_register = identify_isbns(register, parsed_responses).join(
        build_isbn_index(books), "isbn13", "left"
    )
    entries = materialize(
        add_shelf_names(enriched_register, shelves).selectExpr(
            *register.columns, "source", *RECORD_FIELDS, skip_reason_expr
        )
    )
    candidates = entries.filter("obstacle IS NULL").select("isbn13", "title", "authors")
    inserted_ids = append_books(candidates, ["isbn13"], books).select("isbn13", "id")
    outcome_expr = (
        "coalesce(obstacle, if(id IS NULL, 'duplicate', 'inserted')) AS outcome"
    )
    return (
        entries.join(inserted_ids, "isbn13", "left")
        .selectExpr("*", outcome_expr)
        .drop("obstacle")
    )
