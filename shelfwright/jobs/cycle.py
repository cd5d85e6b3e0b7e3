"""Run the full maintenance cycle as one resumable job."""

from functools import partial

from pyspark.sql import SparkSession

from shelfwright.codes import STANDARD_CODES, CodeLists
from shelfwright.jobs.catalog import adopt_catalog, backfill_isbns, init_catalog
from shelfwright.jobs.imports import import_catalog
from shelfwright.jobs.stocktake import replay_scans
from shelfwright.sources.catalog import Catalog


def maintain_catalog(
    spark: SparkSession,
    input_dir: str,
    catalog_dir: str,
    *,
    codes: CodeLists = STANDARD_CODES
) -> Catalog:
    """Initialize shelves, import books, backfill ISBNs and replay the stocktake, committing after each step.

    Each version records the job that produced it. If the previous cycle was interrupted, resume from its first
    incomplete job; otherwise start a new cycle.
    """
    jobs = [
        partial(init_catalog, spark, catalog_dir, codes=codes),
        partial(import_catalog, spark, input_dir, catalog_dir, codes=codes),
        partial(backfill_isbns, spark, catalog_dir),
        partial(replay_scans, spark, input_dir, catalog_dir),
    ]
    catalog = adopt_catalog(spark, input_dir, catalog_dir)
    num_completed = catalog.next_step("maintenance").number % len(jobs)
    for job in jobs[num_completed:]:
        catalog = job(step=catalog.next_step("maintenance"))
    return catalog
