"""Jobs that apply a stored scan log to the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.operators import register, scans, sessions
from shelfwright.operators.books import to_book_rows
from shelfwright.operators.responses import read_answers
from shelfwright.primitives.scratch import materialize, scratch_scope
from shelfwright.sources.catalog import BOOKS, REGISTER, Catalog, rewritten
from shelfwright.sources.tables import InputTables
from shelfwright.sources.versions import JobStep, Table

REGISTER_OUTCOMES = Table("register_outcomes")


def replay_scans(
    spark: SparkSession,
    input_dir: str,
    catalog_dir: str,
    *,
    update_books: bool = True,
    update_register: bool = True,
    step: JobStep | None = None,
) -> Catalog:
    """Replay the input `scan_events` to keep, remove or move books and register ISBNs missing from the catalog."""
    catalog = Catalog.existing(spark, catalog_dir)
    events_df = scans.label_events(InputTables(spark, input_dir).scan_events)
    books_df = catalog.books()
    shelves_df = catalog.shelves()
    replacements: dict[Table, DataFrame | None] = {}
    with scratch_scope(spark):
        if update_register:
            resolved_df = materialize(
                scans.resolve_log(events_df, books_df, shelves_df)
            )
            changes_df = register.build_register_changes(
                sessions.track_session_state(sessions.add_initial_state(resolved_df))
            )
            replacements[REGISTER] = register.update_unknown_register(
                changes_df, catalog.register()
            )
            if update_books:
                replacements |= rewritten(
                    scans.apply_resolved_scans(resolved_df, books_df)
                )
        elif update_books:
            replacements |= rewritten(
                scans.apply_scan_decisions(events_df, books_df, shelves_df)
            )
        return catalog.commit(replace=replacements, step=step)


def catalog_unknown_isbns(
    spark: SparkSession, input_dir: str, catalog_dir: str
) -> Catalog:
    """Insert books for registered ISBNs with a provider match, and remove cataloged ISBNs from the register.

    The outcome of each entry is written to `register_outcomes`.
    """
    catalog = Catalog.existing(spark, catalog_dir)
    responses_df = read_answers(InputTables(spark, input_dir).provider_responses)
    with scratch_scope(spark):
        entries_df = register.catalog_unknown_isbns(
            catalog.register(), responses_df, catalog.books(), catalog.shelves()
        )
        inserted_df = entries_df.filter("outcome = 'inserted'").withColumns(
            {
                "isbn": F.col("isbn13"),
                "isbn_13": F.expr("if(isbn_13 = '', isbn13, isbn_13)"),
            }
        )
        unresolved_df = entries_df.filter("outcome NOT IN ('catalogued', 'inserted')")
        outcomes_df = entries_df.selectExpr(
            "isbn13",
            "location",
            "nvl2(source, title, NULL) AS title",
            "nvl2(source, authors, NULL) AS authors",
            "outcome",
            "id",
        )
        return catalog.commit(
            append={BOOKS: to_book_rows(inserted_df)},
            replace={
                REGISTER: unresolved_df.to(REGISTER.schema),
                REGISTER_OUTCOMES: outcomes_df,
            },
        )
