"""Read input tables from a folder."""

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfwright.primitives import files
from shelfwright.primitives.frames import empty_frame
from shelfwright.schemas import INPUT_TABLES
from shelfwright.sources.versions import Table, VersionedFolder

log = logging.getLogger(__name__)

# Tables that a library may not have yet.
OPTIONAL_TABLES = (
    "books",
    "provider_responses",
    "works",
    "work_editions",
    "scan_events",
    "unknown_isbns",
)


def _table_property(name: str) -> property:
    return property(lambda tables: tables.read(name), doc=f"The `{name}` table.")


@dataclass(frozen=True)
class InputTables:
    """Reads each table with its declared schema.

    Uses the table's latest committed version if there is one. Otherwise falls back to `<folder>/<name>.parquet`,
    which may be a file or a folder of files.
    """

    spark: SparkSession
    folder: str

    legacy_editions = _table_property("legacy_editions")
    legacy_titles = _table_property("legacy_titles")
    shelves = _table_property("shelves")
    books = _table_property("books")
    books_backup = _table_property("books_backup")
    book_edits = _table_property("book_edits")
    provider_responses = _table_property("provider_responses")
    works = _table_property("works")
    work_editions = _table_property("work_editions")
    scan_events = _table_property("scan_events")
    unknown_isbns = _table_property("unknown_isbns")
    manual_lists = _table_property("manual_lists")

    def has(self, name: str) -> bool:
        return files.exists(self.spark, self.paths(name)[0])

    def paths(self, name: str) -> list[str]:
        """Return the paths of a table's files or folders."""
        return self._versions.paths(get_input_table(name)) or [
            files.join(self.folder, f"{name}.parquet")
        ]

    def read(self, name: str) -> DataFrame:
        """Read a table by name. A missing table listed in `OPTIONAL_TABLES` is read as empty."""
        if self._versions.has(get_input_table(name)):
            return self._versions.read(get_input_table(name))
        if (
            name in OPTIONAL_TABLES
            and not self.has(name)
            and files.exists(self.spark, self.folder)
        ):
            log.warning("%s has no table %s; taking it as empty", self.folder, name)
            return empty_frame(self.spark, INPUT_TABLES[name])
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(*self.paths(name))

    @cached_property
    def _versions(self) -> VersionedFolder:
        return VersionedFolder(self.spark, self.folder)


def get_input_table(name: str) -> Table:
    """Return the `Table` definition used to commit an input table to a versioned folder."""
    return Table(name, INPUT_TABLES[name])
