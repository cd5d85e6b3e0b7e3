"""Scratch directories that let queries run jobs without modifying a real catalog."""

from pyspark.sql import SparkSession

from shelfwright.jobs.catalog import adopt_catalog
from shelfwright.primitives.scratch import new_scratch_path


def create_scratch_catalog(spark: SparkSession, data_dir: str) -> str:
    """Create a scratch catalog seeded with the books, shelves and register in `data_dir` and return its path."""
    return adopt_catalog(spark, data_dir, new_scratch_path(spark, "catalog")).root


def create_scratch_dir(spark: SparkSession) -> str:
    """Return the path of a new, empty scratch directory for a job's output or state."""
    return new_scratch_path(spark, "output")
