"""Queries on the legacy database and manual entry lists, before provider enrichment."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.functions import isbn
from shelfwright.jobs import imports
from shelfwright.operators import isbns, legacy, shelves
from shelfwright.plans.trial import create_scratch_dir
from shelfwright.primitives import files
from shelfwright.primitives.frames import union_all
from shelfwright.schemas import RECORD_KEY
from shelfwright.sources import legacy_csv
from shelfwright.sources.tables import InputTables


def read_legacy_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both legacy tables after a CSV round trip, which must be lossless."""
    tables = InputTables(spark, data_dir)
    export_dir = create_scratch_dir(spark)
    dfs = []
    for source, key_column in [("editions", "edition_key"), ("titles", "title_key")]:
        table_name = f"legacy_{source}"
        path = files.join(export_dir, source)
        legacy_csv.write_export(tables.read(table_name), table_name, path)
        df = legacy_csv.read_export(spark, table_name, path).withColumnRenamed(
            key_column, "row_key"
        )
        dfs.append(df.selectExpr(f"'{source}' AS source", "*"))
    return union_all(dfs)


def join_editions_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each edition to its matching title rows and fill in the defaults that the import expects."""
    tables = InputTables(spark, data_dir)
    joined = legacy.join_editions_titles(tables.legacy_editions, tables.legacy_titles)
    return legacy.fill_legacy_defaults(joined).selectExpr(
        *RECORD_KEY, "* EXCEPT (edition_key, title_key)"
    )


def fill_legacy_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns that have defaults for each edition-title pair, with the number of nulls filled."""
    tables = InputTables(spark, data_dir)
    null_count_expr = " + ".join(
        f"int({column} IS NULL)" for column in legacy.DEFAULTED_COLUMNS
    )
    joined = legacy.join_editions_titles(tables.legacy_editions, tables.legacy_titles)
    return legacy.fill_legacy_defaults(
        joined.selectExpr(
            *RECORD_KEY, *legacy.DEFAULTED_COLUMNS, f"{null_count_expr} AS filled"
        )
    )


def audit_title_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles whose rows the title join would drop or duplicate."""
    tables = InputTables(spark, data_dir)
    return legacy.audit_title_join(tables.legacy_editions, tables.legacy_titles)


def normalize_isbns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edition's raw ISBN and the normalized ISBN used as a join key."""
    editions = InputTables(spark, data_dir).legacy_editions
    return editions.select(
        "edition_key", "isbn_nr", isbn.clean("isbn_nr").alias("isbn")
    )


def classify_isbns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edition's normalized ISBN, its classification and its ISBN-13 equivalent."""
    classified = isbns.classify_isbns(
        InputTables(spark, data_dir).legacy_editions, "isbn_nr"
    )
    return classified.select("edition_key", "isbn", "kind", "isbn13")


def normalize_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's authors as an ordered list of names in "First Last" format."""
    normalized = legacy.normalize_authors(InputTables(spark, data_dir).legacy_titles)
    return normalized.select("title_key", "names", "primary_author", "authors")


def translate_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's language name in Danish and English."""
    translated = legacy.translate_languages(InputTables(spark, data_dir).legacy_titles)
    return translated.select("title_key", "sprog", "language")


def classify_shelves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's shelf label, or an error if it cannot be classified."""
    classified = legacy.classify_shelves(InputTables(spark, data_dir).legacy_titles)
    return classified.select("title_key", "shelf_label", "error")


def list_code_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the language, category and region values in use, and whether each appears in the code lists."""
    return legacy.list_code_values(InputTables(spark, data_dir).legacy_titles)


def map_legacy_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned legacy records. Records with an unknown category or region are quarantined."""
    return imports.clean_legacy_tables(spark, data_dir, create_scratch_dir(spark)).read(
        imports.RECORDS
    )


def route_by_isbn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each legacy record to ISBN lookup or title search."""
    return imports.load_routed_records(InputTables(spark, data_dir)).select(
        *RECORD_KEY, "isbn", "route"
    )


def resolve_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each legacy record's shelf label to a shelf id and name, or null if the shelf does not exist."""
    tables = InputTables(spark, data_dir)
    with_locations = shelves.resolve_locations(
        imports.load_routed_records(tables), tables.shelves
    )
    with_shelf_names = shelves.add_shelf_names(with_locations, tables.shelves)
    return with_shelf_names.select(*RECORD_KEY, "shelf_label", "location", "full_name")


def read_manual_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all manual list entries, with an error for each invalid one."""
    entries = imports.check_manual_lists(
        spark, data_dir, create_scratch_dir(spark)
    ).read(imports.RECORDS)
    return entries.drop("raw", "location")
