"""Transform the legacy editions and titles tables into clean book records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.codes import STANDARD_CODES, CodeLists
from shelfwright.functions import legacy_codes, text
from shelfwright.operators.isbns import with_isbn_columns
from shelfwright.primitives.frames import evaluate_once
from shelfwright.schemas import RECORD_KEY

# Book fields sourced from the legacy database, in addition to `isbn` and the shelf.
LEGACY_FIELDS = (
    "isbn_10",
    "isbn_13",
    "title",
    "authors",
    "publisher",
    "publish_date",
    "number_of_pages",
    "subjects",
    "language",
)
DEFAULTED_COLUMNS = ("forfatter", "sideantal", "isbn_nr")


def join_editions_titles(editions: DataFrame, titles: DataFrame) -> DataFrame:
    """Inner join each edition to every title row with exactly the same title. Null titles never match."""
    return editions.join(titles, "titel")


def fill_legacy_defaults(df: DataFrame) -> DataFrame:
    """Fill null authors, page counts and ISBNs with ''. A null region is preserved, as it marks a misplaced book."""
    return df.fillna("", DEFAULTED_COLUMNS)


def normalize_authors(titles: DataFrame) -> DataFrame:
    """Add the parsed author `names` (first name first), the `primary_author` and the delimited `authors` string."""
    return titles.withColumn("names", text.parse_author_names("forfatter")).withColumns(
        {"primary_author": F.expr("names[0]"), "authors": text.join_list("names")}
    )


def translate_languages(
    titles: DataFrame, codes: CodeLists = STANDARD_CODES
) -> DataFrame:
    """Add `language`, the English name of the legacy language value."""
    return titles.withColumn("language", legacy_codes.decode_language("sprog", codes))


def classify_shelves(titles: DataFrame, codes: CodeLists = STANDARD_CODES) -> DataFrame:
    """Derive `shelf_label` from category and region, or set `error` if no label can be derived."""
    labelled = evaluate_once(
        titles, shelf_label=legacy_codes.shelf_label("beskrivelse", "land", codes)
    )
    return labelled.withColumn(
        "error", legacy_codes.shelf_error("shelf_label", "beskrivelse", codes)
    )


def map_legacy_records(
    editions: DataFrame, titles: DataFrame, codes: CodeLists = STANDARD_CODES
) -> DataFrame:
    """Return one cleaned record, without nulls, per edition-title pair that has a shelf label.

    Both sides are cleaned before the join, so each title is decoded once rather than once per edition. Rejected
    pairs are reported by `quarantine.legacy_rejects`.
    """
    clean_editions = with_isbn_columns(editions, "isbn_nr").selectExpr(
        "edition_key",
        "titel",
        "isbn",
        "isbn_10",
        "isbn_13",
        "coalesce(forlag, '') AS publisher",
        "coalesce(aarstal, '') AS publish_date",
        "coalesce(sideantal, '') AS number_of_pages",
    )
    shelved_titles = classify_shelves(titles, codes).filter("shelf_label IS NOT NULL")
    clean_titles = translate_languages(
        normalize_authors(shelved_titles), codes
    ).selectExpr(
        "title_key",
        "titel",
        "authors",
        "beskrivelse AS subjects",
        "language",
        "shelf_label",
    )
    return (
        join_editions_titles(clean_editions, clean_titles)
        .withColumnRenamed("titel", "title")
        .selectExpr(*RECORD_KEY, "isbn", *LEGACY_FIELDS, "shelf_label")
    )


def route_by_isbn(records: DataFrame) -> DataFrame:
    """Add `route`: 'isbn' for records that can be looked up by a valid ISBN, otherwise 'search'."""
    return records.withColumn(
        "route", F.expr("if(isbn_10 = '' AND isbn_13 = '', 'search', 'isbn')")
    )


def audit_title_join(editions: DataFrame, titles: DataFrame) -> DataFrame:
    """Report titles whose rows the title join drops or fans out, using key counts instead of running the join."""
    join_keys = editions.selectExpr("titel", "true AS is_edition").union(
        titles.selectExpr("titel", "false")
    )
    problem_expr = """CASE
        WHEN titel IS NULL THEN 'null_title'
        WHEN title_rows = 0 THEN 'no_title_row'
        WHEN edition_rows = 0 THEN 'no_edition'
        WHEN title_rows > 1 THEN 'multiplied'
    END AS problem"""
    joined_rows_expr = "if(titel IS NULL, 0, edition_rows * title_rows) AS joined_rows"
    return (
        join_keys.groupBy("titel")
        .agg(
            F.expr("count_if(is_edition) AS edition_rows"),
            F.expr("count_if(NOT is_edition) AS title_rows"),
        )
        .selectExpr(
            "titel", problem_expr, "edition_rows", "title_rows", joined_rows_expr
        )
        .filter("problem IS NOT NULL")
    )


def list_code_values(titles: DataFrame, codes: CodeLists = STANDARD_CODES) -> DataFrame:
    """List each distinct language, category and region with its frequency and whether it is in the code lists."""
    field, value = F.col("field"), F.col("value")
    is_known_code = (
        F.when(field == "sprog", value.isin(*codes.languages))
        .when(field == "land", value.isin(*codes.regions))
        .otherwise(value.isin(*codes.categories))
    )
    is_nullable = field != "beskrivelse"
    return (
        titles.unpivot("title_key", ["sprog", "beskrivelse", "land"], "field", "value")
        .groupBy("field", "value")
        .agg(
            F.expr("count(*) AS title_rows"),
            F.expr("min(title_key) AS first_title_key"),
        )
        .withColumn("listed", F.coalesce(is_known_code, is_nullable))
    )
