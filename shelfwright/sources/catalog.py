"""Catalogue storage: books, shelves, the register of uncatalogued ISBNs and quarantined input."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from shelfwright import schemas
from shelfwright.operators.edits import apply_changes
from shelfwright.operators.register import load_register
from shelfwright.schemas import INT, LONG, TEXT, build_schema
from shelfwright.sources.versions import (
    TableAppends,
    Manifest,
    TableReplacements,
    JobStep,
    Table,
    VersionedFolder,
)

BOOKS = Table("books", schemas.BOOKS)
SHELVES = Table("shelves", schemas.SHELVES)
REJECTS = Table(
    "rejects",
    build_schema(stage=TEXT, ref=TEXT, reason=TEXT, raw=TEXT),
    key=("stage", "ref"),
)

# Lineage of each imported book: its legacy record and primary source.
ORIGINS = Table(
    "origins", build_schema(id=LONG, edition_key=LONG, title_key=LONG, source=TEXT)
)

# Streaming jobs store only the values they set, so a micro-batch never rewrites the books table.
BOOK_CHANGES = Table(
    "book_changes",
    build_schema(id=LONG, isbn_10=TEXT, isbn_13=TEXT, location=LONG, in_lib=INT),
    key=("id",),
    sparse=True,
)

# The register as imported, with ISBNs as they were entered, and as maintained from the first stock-take onwards.
UNKNOWN_ISBNS = Table("unknown_isbns", schemas.UNKNOWN_ISBNS)
REGISTER = Table(
    "register",
    build_schema(isbn13=TEXT, location=LONG, set_by_seq=LONG),
    key=("isbn13",),
    order=("isbn13",),
)

# Indexes that let streaming jobs avoid scanning books. A commit that writes books drops any index it does not update.
BOOK_ID_INDEX = Table("book_ids", build_schema(id=LONG), order=("id",))
BOOK_KEY_INDEX = Table("book_keys", build_schema(probe=TEXT), order=("probe",))
MAX_BOOK_ID = Table("highest_id", build_schema(id=LONG))


class Catalog(VersionedFolder):
    """A snapshot of a catalogue folder at one version."""

    @classmethod
    def existing(
        cls, spark: SparkSession, root: str, version: int | None = None
    ) -> Self:
        """Open an existing catalogue. Raises FileNotFoundError if there is none, to catch mistyped paths."""
        catalog = cls(spark, root, version)
        if not catalog.version:
            raise FileNotFoundError(
                f"{root} holds no catalogue; initialise one or adopt existing tables first."
            )
        return catalog

    @property
    def isbn_revision(self) -> int:
        """A counter incremented by every version that may have changed a book's ISBNs."""
        return self.next_step("isbns").number

    def stage(
        self,
        replace: TableReplacements = None,
        append: TableAppends = None,
        step: JobStep | None = None,
    ) -> Manifest:
        manifest = super().stage(replace, append, step)
        written_tables = {**(replace or {}), **(append or {})}
        changes = written_tables.get(BOOK_CHANGES)
        if BOOKS in written_tables or (
            changes is not None and set(changes.columns) & set(schemas.ISBN_COLUMNS)
        ):
            manifest.steps["isbns"] = self.isbn_revision
        for index_table in (BOOK_ID_INDEX, BOOK_KEY_INDEX, MAX_BOOK_ID):
            if BOOKS in written_tables and index_table not in written_tables:
                manifest.parts.pop(index_table.name, None)
        return manifest

    def books(self) -> DataFrame:
        """Return the books with changes from streaming jobs applied."""
        base_books = self.read(BOOKS)
        return (
            apply_changes(base_books, self.read(BOOK_CHANGES))
            if self.has(BOOK_CHANGES)
            else base_books
        )

    def shelves(self) -> DataFrame:
        return self.read(SHELVES)

    def register(self) -> DataFrame:
        """Return `(isbn13, location, set_by_seq)` for each uncatalogued ISBN; empty if none has been stored."""
        return (
            self.read(REGISTER)
            if self.has(REGISTER)
            else load_register(self.read(UNKNOWN_ISBNS))
        )

    def rejects(self) -> DataFrame:
        """Return every record quarantined by any job, with its latest rejection reason."""
        return self.read(REJECTS)


def rewritten(books: DataFrame) -> dict[Table, DataFrame | None]:
    """Return replacements that overwrite the books table and drop the changes already applied by `Catalog.books`."""
    return {BOOKS: books, BOOK_CHANGES: None}
