"""The shelf table: its standard rows, and lookups between shelf labels and shelf ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.codes import STANDARD_CODES, CodeLists
from shelfwright.primitives.frames import get_max_id, lookup_join


def build_standard_shelves(
    spark: SparkSession, codes: CodeLists = STANDARD_CODES
) -> DataFrame:
    """Build the standard shelves with the ids they are assigned in a new catalogue."""
    labels, names = zip(*codes.standard_shelves)
    return spark.sql(
        """SELECT bigint(pos + 1) AS id, label_name, get(:names, pos) AS full_name
           FROM posexplode(:labels) AS standard(pos, label_name)""",
        args={
            "labels": list(labels),
            "names": [name for name in names if name is not None],
        },
    )


def add_missing_shelves(
    shelves: DataFrame, codes: CodeLists = STANDARD_CODES
) -> DataFrame:
    """Append any missing standard shelves, flagged as `added`, with ids continuing from the current maximum."""
    missing = build_standard_shelves(shelves.sparkSession, codes).join(
        shelves, "label_name", "left_anti"
    )
    # The unpartitioned window is safe because it only covers the code list.
    added = missing.withColumn(
        "id", get_max_id(shelves) + F.expr("row_number() OVER (ORDER BY id)")
    )
    return shelves.selectExpr("*", "false AS added").unionByName(
        added.selectExpr("*", "true AS added")
    )


def resolve_locations(
    df: DataFrame,
    shelves: DataFrame,
    label_column: str = "shelf_label",
    location_column: str = "location",
) -> DataFrame:
    """Add the id of the shelf whose label matches exactly, or null. Duplicate labels resolve to the lowest id."""
    shelf_ids = (
        shelves.groupBy("label_name")
        .agg(F.min("id"))
        .toDF(label_column, location_column)
    )
    return lookup_join(df, shelf_ids, label_column)


def add_shelf_names(df: DataFrame, shelves: DataFrame) -> DataFrame:
    """Add `label_name` and `full_name` of the shelf in `location`; null if there is no such shelf."""
    return lookup_join(
        df, shelves.selectExpr("id AS location", "label_name", "full_name"), "location"
    )
