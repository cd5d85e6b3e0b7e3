"""Jobs that export reports from a catalogue without modifying it."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shelfwright.operators import catalog_reports, duplicates
from shelfwright.primitives.scratch import materialize, scratch_scope
from shelfwright.sources.catalog import Catalog
from shelfwright.sources.versions import Table, VersionedFolder

CHANGES = Table("changes")
SHELF_LISTS = Table("shelf_lists", partition_by=("shelf",))
MERGED_BOOKS = Table("merged_books")
SURVIVORS = Table("survivors")


def diff_catalogs(
    spark: SparkSession,
    old_dir: str,
    new_dir: str,
    output_dir: str,
    *,
    old_version: int | None = None,
    new_version: int | None = None,
) -> VersionedFolder:
    """Diff the books in two catalogue versions and write the old-to-new change set to `changes`.

    The two directories may be the same. Each version defaults to the latest in its directory.
    """
    old = Catalog.existing(spark, old_dir, old_version)
    new = Catalog.existing(spark, new_dir, new_version)
    changes = catalog_reports.diff_catalogs(old.books(), new.books())
    return VersionedFolder(spark, output_dir).commit(replace={CHANGES: changes})


def export_shelf_lists(
    spark: SparkSession, catalog_dir: str, output_dir: str
) -> VersionedFolder:
    """Write `shelf_lists` partitioned by shelf, with files and rows sorted by line number."""
    catalog = Catalog.existing(spark, catalog_dir)
    with scratch_scope(spark):
        # Keep the label in the data files too, since partition directory names cannot distinguish all strings.
        shelf_lists = catalog_reports.build_shelf_lists(
            catalog.books(), catalog.shelves()
        )
        sorted_lists = (
            shelf_lists.withColumn("shelf", F.col("label_name"))
            .repartitionByRange("shelf", "line_no")
            .sortWithinPartitions("shelf", "line_no")
        )
        return VersionedFolder(spark, output_dir).commit(
            replace={SHELF_LISTS: sorted_lists}
        )


def propose_merges(
    spark: SparkSession, catalog_dir: str, output_dir: str
) -> VersionedFolder:
    """Write `merged_books` (one row per duplicate cluster) and `survivors` (each member's proposed surviving id)."""
    books = Catalog.existing(spark, catalog_dir).books()
    with scratch_scope(spark):
        members = materialize(duplicates.find_duplicate_members(books))
        return VersionedFolder(spark, output_dir).commit(
            replace={
                MERGED_BOOKS: duplicates.consolidate_duplicates(books, members),
                SURVIVORS: members.selectExpr("id", "cluster_id AS surviving_id"),
            }
        )
