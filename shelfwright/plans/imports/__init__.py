"""Queries on the records that the import pipeline merges, accepts, rejects and writes."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.jobs import cycle, imports
from shelfwright.operators import admission, books, merging
from shelfwright.operators.responses import read_answers
from shelfwright.operators.shelves import resolve_locations
from shelfwright.plans.trial import create_scratch_catalog, create_scratch_dir
from shelfwright.schemas import ISBN_COLUMNS, RECORD_FIELDS, RECORD_KEY
from shelfwright.sources.catalog import BOOKS, REJECTS
from shelfwright.sources.tables import InputTables


def import_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's books after importing the legacy tables."""
    return imports.import_catalog(spark, data_dir, create_scratch_dir(spark)).books()


def maintain_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the books after a full maintenance cycle: shelf setup, import, ISBN backfill and stocktake."""
    return cycle.maintain_catalog(spark, data_dir, create_scratch_dir(spark)).books()


def import_manual_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the manual entry lists and return the books added to the catalog."""
    added_books = imports.import_manual_entries(
        spark, data_dir, create_scratch_catalog(spark, data_dir)
    ).last_written(BOOKS)
    metadata_columns = [
        "title",
        "authors",
        "publish_date",
        "openlibrary_medcover_url",
        "openlibrary_preview_url",
    ]
    return added_books.selectExpr(
        "id",
        "list_id",
        "entry_no",
        *ISBN_COLUMNS,
        *metadata_columns,
        "description",
        "location"
    )


def skip_known_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy records not yet in the catalog, each routed to ISBN lookup or title search."""
    tables = InputTables(spark, data_dir)
    new_records = admission.skip_known_books(
        imports.load_routed_records(tables), tables.books
    )
    return new_records.select(*RECORD_KEY, "route", "isbn", "title", "authors")


def merge_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each legacy record with provider data field by field and report its primary source."""
    enriched = _load_enriched_records(InputTables(spark, data_dir))
    return enriched.selectExpr(
        *RECORD_KEY, "route", "source", "isbn", *RECORD_FIELDS, "shelf_label"
    )


def label_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each legacy record's lookup route and the highest-priority source with a match."""
    return _load_enriched_records(InputTables(spark, data_dir)).select(
        *RECORD_KEY, "route", "source"
    )


def to_book_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every merged record to the books table schema, before import filtering and id assignment."""
    tables = InputTables(spark, data_dir)
    return books.to_book_rows(
        resolve_locations(_load_enriched_records(tables), tables.shelves), RECORD_KEY
    ).drop("id")


def list_filled_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List values that Open Library lacks and other sources supply, to submit as corrections."""
    return merging.list_filled_fields(
        _load_enriched_records(InputTables(spark, data_dir))
    )


def provider_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the legacy records each provider can enrich, per shelf and language."""
    return merging.provider_coverage(
        _load_enriched_records(InputTables(spark, data_dir))
    )


def source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field-level conflicts between sources, which the priority-based merge would hide."""
    tables = InputTables(spark, data_dir)
    return merging.source_conflicts(
        imports.load_routed_records(tables), read_answers(tables.provider_responses)
    )


def dedupe_first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each legacy record is imported, with the reason if it is not."""
    tables = InputTables(spark, data_dir)
    provider_data = imports.build_provider_data(
        tables, imports.load_provider_responses(tables)
    )
    return admission.dedupe_first_wins(
        imports.load_routed_records(tables), provider_data, tables.books, tables.shelves
    )


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that the import cannot map, with their rejection reasons."""
    return (
        imports.quarantine_records(spark, data_dir, create_scratch_dir(spark))
        .read(REJECTS)
        .drop("raw")
    )


def write_import_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records in each of the import's seven audit outputs."""
    audit = imports.write_import_audit(spark, data_dir, create_scratch_dir(spark)).read(
        imports.AUDIT
    )
    return audit.select("bucket", *RECORD_KEY, "title", "authors", "publisher")


def build_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the submission feed of books confirmed missing from Open Library."""
    return imports.write_submissions(spark, data_dir, create_scratch_dir(spark)).read(
        imports.SUBMISSIONS
    )


def _load_enriched_records(tables: InputTables) -> DataFrame:
    provider_data = imports.build_provider_data(
        tables, imports.load_provider_responses(tables)
    )
    return merging.enrich(imports.load_routed_records(tables), provider_data)
