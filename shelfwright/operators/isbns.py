"""DataFrame operators to classify, index, backfill, audit and repair ISBNs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions import isbn, text
from shelfwright.primitives.frames import evaluate_once, lookup_join, union_all
from shelfwright.schemas import ISBN_COLUMNS


def with_isbn13(
    df: DataFrame, raw_col: str, cleaned_col: str | None = None
) -> DataFrame:
    """Add `isbn13`, converted from `raw_col` (null if invalid), and optionally the cleaned text as `cleaned_col`."""
    name = cleaned_col or "_cleaned"
    return evaluate_once(
        df.withColumn(name, isbn.clean(raw_col)), isbn13=isbn.to_isbn13(name)
    ).drop("_cleaned")


def classify_isbns(df: DataFrame, raw_col: str) -> DataFrame:
    """Add the cleaned `isbn`, its ISBN-13 form `isbn13` and its `kind`."""
    return with_isbn13(df, raw_col, "isbn").withColumn(
        "kind", isbn.classify("isbn", "isbn13")
    )


def with_isbn_columns(df: DataFrame, raw_col: str) -> DataFrame:
    """Populate the three ISBN columns from `raw_col`. An invalid ISBN is kept in `isbn` only."""
    return (
        with_isbn13(df, raw_col, "isbn")
        .withColumns(isbn.split_by_type("isbn", "isbn13"))
        .drop("isbn13")
    )


def explode_isbns(books: DataFrame) -> DataFrame:
    """Return `(id, isbn13)` for every valid entry in the three ISBN columns. The result may contain duplicates."""
    entries = text.split_non_empty(F.concat_ws(text.LIST_SEPARATOR, *ISBN_COLUMNS))
    exploded = books.select("id", F.explode(F.array_distinct(entries)).alias("entry"))
    return (
        with_isbn13(exploded, "entry")
        .filter("isbn13 IS NOT NULL")
        .select("id", "isbn13")
    )


def build_isbn_index(books: DataFrame) -> DataFrame:
    """Build the `(isbn13, book_id)` barcode lookup table. A shared ISBN maps to the oldest book (lowest id)."""
    return explode_isbns(books).groupBy("isbn13").agg(F.expr("min(id) AS book_id"))


def count_isbn_claims(books: DataFrame) -> DataFrame:
    """Return the ISBN index with `book_count`, the number of distinct books that list each ISBN."""
    return (
        explode_isbns(books)
        .groupBy("isbn13")
        .agg(F.expr("min(id) AS book_id"), F.expr("count(DISTINCT id) AS book_count"))
    )


def backfill_isbn10(books: DataFrame) -> DataFrame:
    """Copy `isbn`, as stored, into an empty `isbn_10` if it is a valid ISBN-10."""
    validated = with_isbn13(
        books.withColumn("_source", _isbn10_source()), "_source", "_code"
    )
    backfill_expr = F.expr(
        "if(isbn13 IS NOT NULL AND length(_code) = 10, isbn, isbn_10)"
    )
    return validated.withColumn("isbn_10", backfill_expr).drop(
        "_source", "_code", "isbn13"
    )


def backfill_isbn13(books: DataFrame) -> DataFrame:
    """Fill an empty `isbn_13` by converting the valid entries of `isbn_10`, or of `isbn` if `isbn_10` is empty."""
    entries = books.withColumn("_entries", text.split_list(_isbn13_source()))
    converted = evaluate_once(
        entries, _forms=text.join_list(isbn.to_isbn13_array("_entries"))
    )
    backfill_expr = F.expr("if(_forms = '', isbn_13, _forms)")
    return converted.withColumn("isbn_13", backfill_expr).drop("_entries", "_forms")


def backfill_isbns(
    books: DataFrame, isbn10: bool = True, isbn13: bool = True
) -> DataFrame:
    """Run the enabled backfills, ISBN-10 first, and flag the updated books as `changed`."""
    backfilled = books.selectExpr("*", "array(isbn_10, isbn_13) AS _before")
    if isbn10:
        backfilled = backfill_isbn10(backfilled)
    if isbn13:
        backfilled = backfill_isbn13(backfilled)
    return backfilled.selectExpr(
        "*", "NOT _before <=> array(isbn_10, isbn_13) AS changed"
    ).drop("_before")


def find_invalid_backfill_values(
    books: DataFrame, isbn10: bool = True, isbn13: bool = True
) -> DataFrame:
    """Return `(id, target, value)` for each invalid ISBN that could not be used to backfill the `target` column."""
    candidates = []
    if isbn10:
        source = books.select(
            "id", F.lit("isbn_10").alias("target"), _isbn10_source().alias("value")
        )
        candidates.append(source.filter("value <> ''"))
    if isbn13:
        entry = F.explode(text.split_list(_isbn13_source()))
        candidates.append(
            books.select("id", F.lit("isbn_13").alias("target"), entry.alias("value"))
        )
    return (
        with_isbn13(union_all(candidates), "value")
        .filter("isbn13 IS NULL")
        .drop("isbn13")
    )


def _isbn10_source() -> Column:
    return F.expr("if(coalesce(isbn_10, '') = '', isbn, NULL)")


def _isbn13_source() -> Column:
    return F.expr(
        "if(coalesce(isbn_13, '') = '', coalesce(nullif(isbn_10, ''), isbn), NULL)"
    )


def audit_book_isbns(books: DataFrame) -> DataFrame:
    """Return the ISBN entries that are invalid, in the wrong column, duplicated or not normalized."""
    isbn_lists = (
        books.unpivot("id", list(ISBN_COLUMNS), "field", "stored")
        .filter("stored <> ''")
        .select("id", "field", text.split_list("stored").alias("entries"))
    )
    entries = (
        evaluate_once(isbn_lists, codes=isbn.clean_array("entries"))
        .selectExpr("id", "field", "codes", "posexplode(entries) AS (pos, entry)")
        .selectExpr("*", "codes[pos] AS code")
    )
    problem_expr = """CASE
        WHEN isbn13 IS NULL THEN 'invalid'
        WHEN field = if(length(code) = 10, 'isbn_13', 'isbn_10') THEN 'wrong_column'
        WHEN array_position(codes, code) <= pos THEN 'repeated'
        WHEN entry <> code THEN 'unclean'
    END AS problem"""
    return (
        evaluate_once(entries, isbn13=isbn.to_isbn13("code"))
        .selectExpr("id", "field", "pos", "entry", problem_expr)
        .filter("problem IS NOT NULL")
    )


def suggest_isbn_repairs(
    editions: DataFrame, isbn_index: DataFrame, scan_counts: DataFrame
) -> DataFrame:
    """For each invalid legacy ISBN, suggest valid ISBNs one typo away that are catalogued or were scanned."""
    invalid_isbns = with_isbn13(editions, "isbn_nr", "isbn").filter(
        "isbn <> '' AND isbn13 IS NULL"
    )
    variants = invalid_isbns.select(
        "edition_key",
        "isbn",
        F.explode(isbn.single_typo_variants("isbn")).alias("candidate"),
    )
    candidates = with_isbn13(variants, "candidate").filter("isbn13 IS NOT NULL")
    return lookup_join(
        candidates, isbn_index.join(scan_counts, "isbn13", "full"), "isbn13", "inner"
    ).selectExpr(
        "edition_key", "isbn", "candidate", "book_id", "coalesce(scans, 0) AS scans"
    )
