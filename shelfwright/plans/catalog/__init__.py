"""Queries for catalog versioning, maintenance and lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.functions import isbn
from shelfwright.jobs import catalog as jobs
from shelfwright.jobs import exports, imports
from shelfwright.operators import books, catalog_reports, edits, isbns
from shelfwright.operators.shelves import add_shelf_names
from shelfwright.plans.trial import create_scratch_catalog, create_scratch_dir
from shelfwright.primitives.frames import union_all
from shelfwright.schemas import BOOK_COLUMNS, EDITABLE_COLUMNS, ISBN_COLUMNS, RECORD_KEY
from shelfwright.sources.catalog import BOOKS, SHELVES, Catalog
from shelfwright.sources.tables import InputTables

_ALL_MATCH_COLUMNS = ("title", "authors")
_ANY_MATCH_COLUMNS = ("isbn", "title", "authors")


def init_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the catalog and return the existing shelves plus any missing standard ones, flagged as `added`."""
    return jobs.init_catalog(
        spark, create_scratch_catalog(spark, data_dir)
    ).last_written(SHELVES)


def catalog_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the backup and current books as versions 1 and 2, then read both back with shelf names."""
    tables = InputTables(spark, data_dir)
    catalog_dir = create_scratch_dir(spark)
    for snapshot_books in (tables.books_backup, tables.books):
        jobs.write_snapshot(spark, catalog_dir, snapshot_books, tables.shelves)
    return union_all(
        add_shelf_names(snapshot.books(), snapshot.shelves()).selectExpr(
            f"{snapshot.version} AS version", "*"
        )
        for snapshot in (Catalog(spark, catalog_dir, 1), Catalog(spark, catalog_dir, 2))
    )


def diff_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, deletes and updates that turn the backup into the current books table."""
    backup = Catalog(spark, create_scratch_dir(spark)).commit(
        replace={BOOKS: InputTables(spark, data_dir).books_backup}
    )
    output = exports.diff_catalogs(
        spark,
        backup.root,
        create_scratch_catalog(spark, data_dir),
        create_scratch_dir(spark),
    )
    return output.read(exports.CHANGES)


def backfill_isbns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's ISBNs after backfilling missing ISBN-10s and then ISBN-13s."""
    return _run_backfill(spark, data_dir, isbn10=True, isbn13=True)


def backfill_isbn10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's ISBNs after backfilling missing ISBN-10s only."""
    return _run_backfill(spark, data_dir, isbn10=True, isbn13=False)


def backfill_isbn13(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's ISBNs after backfilling missing ISBN-13s only."""
    return _run_backfill(spark, data_dir, isbn10=False, isbn13=True)


def backfill_olids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidate editions for each book without an Open Library id, backfilling it if exactly one matches."""
    backfilled_books = jobs.backfill_olids(
        spark, data_dir, create_scratch_catalog(spark, data_dir)
    ).last_written(BOOKS)
    return backfilled_books.filter("candidates IS NOT NULL").selectExpr(
        "id", "nullif(olid, '') AS olid", "candidates"
    )


def append_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the backup books whose title and authors are new to the catalog and return the inserted rows."""
    catalog = jobs.append_books(
        spark, data_dir, create_scratch_catalog(spark, data_dir), table="books_backup"
    )
    return catalog.last_written(BOOKS).selectExpr("source_id", *BOOK_COLUMNS)


def apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pending edits and return each book's editable columns and edit count."""
    updated_books = jobs.apply_updates(
        spark, data_dir, create_scratch_catalog(spark, data_dir)
    ).last_written(BOOKS)
    return updated_books.select("id", *EDITABLE_COLUMNS, "edits")


def refresh_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the books with empty fields filled from the current provider responses."""
    return jobs.refresh_catalog(
        spark, data_dir, create_scratch_catalog(spark, data_dir)
    ).last_written(BOOKS)


def book_shelf_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each book's shelf history from the edit log."""
    tables = InputTables(spark, data_dir)
    return edits.book_shelf_history(tables.books, tables.book_edits)


def books_exist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each legacy record matches a book on title and authors, and on any of ISBN, title or authors."""
    tables = InputTables(spark, data_dir)
    records = books.books_exist(
        imports.load_routed_records(tables),
        tables.books,
        _ALL_MATCH_COLUMNS,
        flag="exists_all",
    )
    records = books.books_exist(
        records, tables.books, _ANY_MATCH_COLUMNS, match_all=False, flag="exists_any"
    )
    return records.select(*RECORD_KEY, "exists_all", "exists_any")


def count_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the books matching each legacy record on title and authors, and on any of ISBN, title or authors."""
    tables = InputTables(spark, data_dir)
    records = imports.load_routed_records(tables)
    counts = books.count_matches(
        records,
        RECORD_KEY,
        tables.books,
        all_of=_ALL_MATCH_COLUMNS,
        any_of=_ANY_MATCH_COLUMNS,
    )
    return counts.selectExpr(
        "*", "all_matches > 0 AS exists_all", "any_matches > 0 AS exists_any"
    )


def first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the oldest catalog book matching each legacy edition on ISBN or title."""
    tables = InputTables(spark, data_dir)
    editions = tables.legacy_editions.withColumns(
        {"isbn": isbn.clean("isbn_nr"), "title": F.col("titel")}
    )
    return books.first_match(
        editions, ["edition_key"], tables.books, any_of=["isbn", "title"]
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return violations of the catalog's key, shelf id and column length constraints."""
    tables = InputTables(spark, data_dir)
    return catalog_reports.check_constraints(tables.books, tables.shelves)


def audit_book_isbns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid entries in the catalog's three ISBN columns."""
    return isbns.audit_book_isbns(InputTables(spark, data_dir).books)


def build_isbn_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each ISBN-13 to a book and count the books that share that ISBN."""
    return isbns.count_isbn_claims(InputTables(spark, data_dir).books)


def _run_backfill(
    spark: SparkSession, data_dir: str, isbn10: bool, isbn13: bool
) -> DataFrame:
    catalog = jobs.backfill_isbns(
        spark, create_scratch_catalog(spark, data_dir), isbn10=isbn10, isbn13=isbn13
    )
    return catalog.last_written(BOOKS).select("id", *ISBN_COLUMNS, "changed")
