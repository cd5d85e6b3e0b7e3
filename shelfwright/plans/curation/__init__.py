"""Catalog curation queries: holdings, authors, duplicates and misplaced books."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.jobs import exports, imports, models
from shelfwright.operators import authors, catalog_reports, duplicates
from shelfwright.plans.trial import create_scratch_catalog, create_scratch_dir
from shelfwright.sources.tables import InputTables


def profile_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and value lengths of each text column."""
    return catalog_reports.profile_catalog(InputTables(spark, data_dir).books)


def holdings_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up holdings by category, shelf and decade, with subtotals."""
    tables = InputTables(spark, data_dir)
    return catalog_reports.holdings_rollup(tables.books, tables.shelves)


def export_shelf_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return a sorted, numbered checklist for each shelf."""
    output = exports.export_shelf_lists(
        spark, create_scratch_catalog(spark, data_dir), create_scratch_dir(spark)
    )
    return output.read(exports.SHELF_LISTS).select(
        "label_name", "line_no", "id", "authors", "title", "isbn"
    )


def list_misplaced_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """List books with no shelf, no region, or a shelf that differs from the legacy tables."""
    tables = InputTables(spark, data_dir)
    return catalog_reports.list_misplaced_books(
        tables.books, tables.shelves, imports.load_routed_records(tables)
    )


def author_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index of authors with their spelling variants, books and years."""
    return authors.author_index(InputTables(spark, data_dir).books)


def unify_author_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose a canonical name among each author's spelling variants."""
    return authors.unify_author_names(author_index(spark, data_dir))


def cluster_duplicate_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each book to a cluster of books linked by a shared identifier or the same title and authors."""
    return duplicates.cluster_duplicate_books(InputTables(spark, data_dir).books)


def consolidate_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each cluster of duplicates into one record, giving older entries priority."""
    output = exports.propose_merges(
        spark, create_scratch_catalog(spark, data_dir), create_scratch_dir(spark)
    )
    return output.read(exports.MERGED_BOOKS)


def near_duplicate_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of books with nearly identical titles and authors."""
    return duplicates.near_duplicate_books(InputTables(spark, data_dir).books)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster books with nearly identical titles and authors, returning one row per book rather than per pair."""
    return duplicates.cluster_near_duplicates(InputTables(spark, data_dir).books)


def predict_missing_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each legacy guide's region using a model trained on the labeled guides."""
    predictions = models.predict_regions(
        spark, data_dir, create_scratch_dir(spark)
    ).read(models.PREDICTIONS)
    return predictions.selectExpr(
        "title_key", "split", "predicted AS predicted_region", "confidence"
    )


def suggest_book_shelves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each book's shelf using a model trained on the shelved books."""
    output = models.suggest_shelves(
        spark, create_scratch_catalog(spark, data_dir), create_scratch_dir(spark)
    )
    predictions = output.read(models.PREDICTIONS)
    return predictions.selectExpr(
        "id", "split", "predicted AS predicted_label", "confidence"
    )
