"""Jobs that initialize a catalogue and update its books."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.codes import STANDARD_CODES, CodeLists
from shelfwright.jobs.exports import CHANGES
from shelfwright.operators import books as book_ops
from shelfwright.operators import edition_ids, edits, isbns, refresh
from shelfwright.operators.responses import read_answers
from shelfwright.operators.shelves import add_missing_shelves
from shelfwright.operators.works import summarize_editions
from shelfwright.primitives.scratch import scratch_scope
from shelfwright.schemas import BOOK_COLUMNS
from shelfwright.sources.catalog import (
    BOOKS,
    REGISTER,
    SHELVES,
    UNKNOWN_ISBNS,
    Catalog,
    rewritten,
)
from shelfwright.sources.tables import InputTables
from shelfwright.sources.versions import JobStep, Table, VersionedFolder

INVALID_ISBNS = Table("invalid_isbns")


def adopt_catalog(spark: SparkSession, input_dir: str, catalog_dir: str) -> Catalog:
    """Bootstrap a catalogue from the input books, shelves and unknown ISBNs, unless it already exists.

    The tables are copied, so the next export can safely overwrite the input directory.
    """
    tables = InputTables(spark, input_dir)
    catalog = Catalog(spark, catalog_dir)
    available_tables = [
        table for table in (BOOKS, SHELVES, UNKNOWN_ISBNS) if tables.has(table.name)
    ]
    if catalog.version or not available_tables:
        return catalog
    return catalog.commit(
        replace={table: tables.read(table.name) for table in available_tables}
    )


def init_catalog(
    spark: SparkSession,
    catalog_dir: str,
    *,
    codes: CodeLists = STANDARD_CODES,
    step: JobStep | None = None
) -> Catalog:
    """Create the books table if it does not exist and add any missing standard shelves."""
    catalog = Catalog(spark, catalog_dir)
    new_tables = {} if catalog.has(BOOKS) else {BOOKS: catalog.books()}
    return catalog.commit(
        replace={SHELVES: add_missing_shelves(catalog.shelves(), codes), **new_tables},
        step=step,
    )


def write_snapshot(
    spark: SparkSession, catalog_dir: str, books: DataFrame, shelves: DataFrame
) -> Catalog:
    """Commit the given books and shelves as the next catalogue version."""
    return Catalog(spark, catalog_dir).commit(
        replace={
            **rewritten(books.to(BOOKS.schema)),
            SHELVES: shelves.to(SHELVES.schema),
        }
    )


def compact_catalog(spark: SparkSession, catalog_dir: str) -> Catalog:
    """Compact the books, shelves and register tables into one directory each for faster reads."""
    catalog = Catalog.existing(spark, catalog_dir)
    other_tables = {
        SHELVES: catalog.shelves(),
        REGISTER: catalog.register(),
        UNKNOWN_ISBNS: None,
    }
    return catalog.commit(replace=rewritten(catalog.books()) | other_tables)


def backfill_isbns(
    spark: SparkSession,
    catalog_dir: str,
    *,
    isbn10: bool = True,
    isbn13: bool = True,
    step: JobStep | None = None
) -> Catalog:
    """Backfill missing ISBN-10s, then ISBN-13s, and write invalid values to `invalid_isbns`."""
    if not (isbn10 or isbn13):
        raise ValueError("Choose at least one of the two passes.")
    catalog = Catalog.existing(spark, catalog_dir)
    books = catalog.books()
    report = {INVALID_ISBNS: isbns.find_invalid_backfill_values(books, isbn10, isbn13)}
    return catalog.commit(
        replace=rewritten(isbns.backfill_isbns(books, isbn10, isbn13)) | report,
        step=step,
    )


def backfill_olids(spark: SparkSession, input_dir: str, catalog_dir: str) -> Catalog:
    """Backfill missing Open Library ids for books that match exactly one edition in the input `work_editions`."""
    catalog = Catalog.existing(spark, catalog_dir)
    editions = summarize_editions(InputTables(spark, input_dir).work_editions)
    return catalog.commit(
        replace=rewritten(edition_ids.backfill_olids(catalog.books(), editions))
    )


def apply_change_set(
    spark: SparkSession, changes_dir: str, catalog_dir: str
) -> Catalog:
    """Apply a change set written by the diff job, preserving the catalogue's other edits."""
    catalog = Catalog.existing(spark, catalog_dir)
    changes = VersionedFolder(spark, changes_dir).read(CHANGES)
    return catalog.commit(
        replace=rewritten(edits.apply_change_set(catalog.books(), changes))
    )


def apply_updates(spark: SparkSession, input_dir: str, catalog_dir: str) -> Catalog:
    """Apply the input `book_edits` to the catalogue, using last-write-wins per column."""
    catalog = Catalog.existing(spark, catalog_dir)
    updated = edits.apply_updates(
        catalog.books(), InputTables(spark, input_dir).book_edits
    )
    return catalog.commit(replace=rewritten(updated))


def refresh_catalog(spark: SparkSession, input_dir: str, catalog_dir: str) -> Catalog:
    """Fill empty fields of existing books from the input `provider_responses`."""
    catalog = Catalog.existing(spark, catalog_dir)
    responses = read_answers(InputTables(spark, input_dir).provider_responses)
    return catalog.commit(
        replace=rewritten(refresh.refresh_catalog(catalog.books(), responses))
    )


def append_books(
    spark: SparkSession, input_dir: str, catalog_dir: str, *, table: str = "books"
) -> Catalog:
    """Append books from the input `table` with a new (title, authors) key, saving each original id as `source_id`."""
    catalog = Catalog.existing(spark, catalog_dir)
    candidates = (
        InputTables(spark, input_dir).read(table).withColumnRenamed("id", "source_id")
    )
    with scratch_scope(spark):
        new_books = book_ops.append_books(candidates, ["source_id"], catalog.books())
        return catalog.commit(
            append={BOOKS: new_books.selectExpr(*BOOK_COLUMNS, "source_id")}
        )
