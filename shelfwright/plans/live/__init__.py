"""Queries that run a streaming job over a stored log until all input is processed, then return its output."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.plans.trial import create_scratch_catalog, create_scratch_dir
from shelfwright.schemas import EDITABLE_COLUMNS, RECORD_KEY
from shelfwright.sources.catalog import ORIGINS, Catalog
from shelfwright.sources.tables import InputTables
from shelfwright.sources.versions import VersionedFolder
from shelfwright.streaming import monitors, responses, stocktake
from shelfwright.streaming.catalog import LAST_EDITS, follow_editions, follow_edits
from shelfwright.streaming.replay import replay_in_order


def stream_stocktake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream scan events in arrival order and return the final state of every book and uncataloged ISBN."""
    scan_paths = InputTables(spark, data_dir).paths("scan_events")
    catalog_dir = create_scratch_catalog(spark, data_dir)
    stocktake.run_stocktake(
        spark, scan_paths, catalog_dir, create_scratch_dir(spark)
    ).awaitTermination()
    catalog = Catalog(spark, catalog_dir)
    books = catalog.books().selectExpr(
        "'book' AS kind", "string(id) AS ref", "location", "in_lib"
    )
    unknown_isbns = catalog.register().selectExpr(
        "'unknown' AS kind", "isbn13 AS ref", "location"
    )
    return books.unionByName(unknown_isbns, allowMissingColumns=True)


def track_unknown_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incremental changes that scan sessions propose to the register of uncataloged ISBNs."""
    scan_paths = InputTables(spark, data_dir).paths("scan_events")
    state_dir = create_scratch_dir(spark)
    stocktake.track_unknown_scans(
        spark, scan_paths, create_scratch_catalog(spark, data_dir), state_dir
    ).awaitTermination()
    return (
        VersionedFolder(spark, state_dir)
        .read(stocktake.REGISTER_CHANGES)
        .filter(stocktake.IS_NOT_WITHDRAWN)
    )


def stream_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the legacy editions in micro-batches and return the added books with their source record keys."""
    feed_dir = create_scratch_dir(spark)
    catalog_dir = create_scratch_catalog(spark, data_dir)
    state_dir = create_scratch_dir(spark)
    editions = InputTables(spark, data_dir).legacy_editions
    replay_in_order(
        editions,
        "edition_key",
        feed_dir,
        lambda: follow_editions(spark, feed_dir, data_dir, catalog_dir, state_dir),
    )
    catalog = Catalog(spark, catalog_dir)
    added_books = catalog.books().join(catalog.read(ORIGINS), "id")
    return added_books.select(
        "id", *RECORD_KEY, "isbn", "title", "authors", "location", "source"
    )


def stream_book_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stream of edits, including late and duplicate events, and return the edited books."""
    edit_paths = InputTables(spark, data_dir).paths("book_edits")
    catalog_dir = create_scratch_catalog(spark, data_dir)
    follow_edits(
        spark, edit_paths, catalog_dir, create_scratch_dir(spark)
    ).awaitTermination()
    catalog = Catalog(spark, catalog_dir)
    return (
        catalog.books()
        .join(catalog.read(LAST_EDITS), "id")
        .select("id", *EDITABLE_COLUMNS, "last_edit_id")
    )


def read_scan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scanner and console events, deduplicated, decoded and labeled."""
    state_dir = create_scratch_dir(spark)
    monitors.label_feed(
        spark, InputTables(spark, data_dir).paths("scan_events"), state_dir
    ).awaitTermination()
    return monitors.read_labelled_events(spark, state_dir)


def stream_response_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest successful response for each lookup and the status of its last attempt."""
    response_paths = InputTables(spark, data_dir).paths("provider_responses")
    state_dir = create_scratch_dir(spark)
    responses.cache_responses(spark, response_paths, state_dir).awaitTermination()
    return VersionedFolder(spark, state_dir).read(responses.RESPONSE_CACHE)


def stream_identify_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each uncataloged scanned ISBN with a title and authors from provider responses."""
    tables = InputTables(spark, data_dir)
    catalog_dir = create_scratch_catalog(spark, data_dir)
    state_dir = create_scratch_dir(spark)
    scan_paths = tables.paths("scan_events")
    response_paths = tables.paths("provider_responses")
    monitors.identify_unknown_scans(
        spark, scan_paths, response_paths, catalog_dir, state_dir
    ).awaitTermination()
    return VersionedFolder(spark, state_dir).read(monitors.IDENTIFIED_ISBNS)


def stream_shelf_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stocktake progress for each shelf."""
    scan_paths = InputTables(spark, data_dir).paths("scan_events")
    state_dir = create_scratch_dir(spark)
    monitors.monitor_shelf_progress(
        spark, scan_paths, create_scratch_catalog(spark, data_dir), state_dir
    ).awaitTermination()
    return (
        VersionedFolder(spark, state_dir).read(monitors.SHELF_PROGRESS).drop("location")
    )


def stream_scan_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and misreads per hour and feed."""
    state_dir = create_scratch_dir(spark)
    monitors.monitor_scan_rates(
        spark, InputTables(spark, data_dir).paths("scan_events"), state_dir
    ).awaitTermination()
    return VersionedFolder(spark, state_dir).read(monitors.SCAN_RATES)
