"""Batch stocktake queries on a stored scan log."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.jobs import stocktake as jobs
from shelfwright.operators import isbns, register, scans, sessions, stocktake_reports
from shelfwright.plans.trial import create_scratch_catalog
from shelfwright.sources.catalog import BOOKS, REGISTER
from shelfwright.sources.tables import InputTables


def match_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each scanned ISBN to a catalog book, if one exists."""
    tables = InputTables(spark, data_dir)
    return scans.match_scans(_load_labelled_events(tables), tables.books)


def apply_scan_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the decisions in the scan log and return each book's `in_lib` and shelf."""
    catalog = jobs.replay_scans(
        spark, data_dir, create_scratch_catalog(spark, data_dir), update_register=False
    )
    return catalog.last_written(BOOKS).select("id", "in_lib", "location", "scans")


def assign_scan_shelves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a shelf to each scan of an uncataloged ISBN based on its session's commands and user responses."""
    tables = InputTables(spark, data_dir)
    return register.assign_scan_shelves(
        _load_session_states(tables), register.load_register(tables.unknown_isbns)
    )


def apply_scan_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uncataloged ISBN that each correction command relocates."""
    return register.apply_scan_corrections(
        _load_session_states(InputTables(spark, data_dir))
    )


def update_unknown_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the scan log and return the updated register of uncataloged ISBNs."""
    catalog = jobs.replay_scans(
        spark, data_dir, create_scratch_catalog(spark, data_dir), update_books=False
    )
    return catalog.last_written(REGISTER)


def catalog_unknown_isbns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog the books found during the stocktake and return the outcome for each registered ISBN."""
    catalog = jobs.replay_scans(
        spark, data_dir, create_scratch_catalog(spark, data_dir), update_books=False
    )
    return jobs.catalog_unknown_isbns(spark, data_dir, catalog.root).read(
        jobs.REGISTER_OUTCOMES
    )


def list_unscanned_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the books not scanned during the stocktake, with a reason for each."""
    tables = InputTables(spark, data_dir)
    return stocktake_reports.list_unscanned_books(
        _load_labelled_events(tables), tables.books, tables.shelves
    )


def shelf_stocktake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report kept, removed, unchecked, moved and uncataloged books per shelf."""
    tables = InputTables(spark, data_dir)
    changes = register.build_register_changes(_load_session_states(tables))
    updated_register = register.update_unknown_register(
        changes, register.load_register(tables.unknown_isbns)
    )
    return stocktake_reports.shelf_stocktake_report(
        _load_labelled_events(tables), tables.books, tables.shelves, updated_register
    )


def scan_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for each scanner session to help detect device misreads and duplicate scans."""
    tables = InputTables(spark, data_dir)
    return stocktake_reports.scan_session_summary(
        _load_labelled_events(tables), isbns.build_isbn_index(tables.books)
    )


def approx_scan_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily and cumulative distinct counts of scanned ISBNs."""
    return stocktake_reports.approx_scan_coverage(
        _load_labelled_events(InputTables(spark, data_dir))
    )


def frequent_scanned_isbns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return barcodes that account for at least 0.1% of scans, such as placeholders."""
    tables = InputTables(spark, data_dir)
    frequent_isbns = stocktake_reports.frequent_scanned_isbns(
        _load_labelled_events(tables), isbns.build_isbn_index(tables.books)
    )
    return frequent_isbns.withColumnRenamed("scans", "estimated_scans")


def suggest_isbn_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for mistyped legacy ISBNs, using cataloged or scanned ISBNs as candidates."""
    tables = InputTables(spark, data_dir)
    isbn_index = isbns.build_isbn_index(tables.books)
    scan_counts = scans.count_scans(_load_labelled_events(tables))
    return isbns.suggest_isbn_repairs(tables.legacy_editions, isbn_index, scan_counts)


def _load_labelled_events(tables: InputTables) -> DataFrame:
    return scans.label_events(tables.scan_events)


def _load_session_states(tables: InputTables) -> DataFrame:
    return sessions.track_session_state(
        sessions.get_session_events(
            _load_labelled_events(tables), tables.books, tables.shelves
        )
    )
