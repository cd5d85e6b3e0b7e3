"""Catalogue reports: diffs, constraint violations, column profiles and holdings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.codes import STANDARD_CODES, CodeLists
from shelfwright.functions import sketches, text
from shelfwright.operators.shelves import add_shelf_names
from shelfwright.primitives.frames import lookup_join, union_all
from shelfwright.primitives.ordering import add_group_row_numbers
from shelfwright.schemas import BOOK_COLUMNS, BOOK_TEXT_COLUMNS, BOOK_COLUMN_WIDTHS

_NOT_REMOVED = "NOT in_lib <=> 0"


def diff_catalogs(old_books: DataFrame, new_books: DataFrame) -> DataFrame:
    """Return the change set between two catalogues: one row per inserted or updated value, one per deleted book."""
    row_struct = f"struct({', '.join(BOOK_COLUMNS)})"
    stack_args = ", ".join(
        f"'{name}', string(before.{name}), string(after.{name})"
        for name in BOOK_COLUMNS
    )
    return (
        old_books.selectExpr("id", f"{row_struct} AS before")
        .join(new_books.selectExpr("id", f"{row_struct} AS after"), "id", "full")
        .filter("NOT before <=> after")
        .selectExpr(
            "id",
            "CASE WHEN before IS NULL THEN 'insert' WHEN after IS NULL THEN 'delete' ELSE 'update' END change",
            f"stack({len(BOOK_COLUMNS)}, {stack_args}) AS (field, old_value, new_value)",
        )
        .filter("if(change = 'delete', field = 'id', NOT old_value <=> new_value)")
        .select("id", "field", "change", "old_value", "new_value")
    )


def check_constraints(books: DataFrame, shelves: DataFrame) -> DataFrame:
    """Return `(rule, field, ref)` for each missing shelf, value over its length limit, and null or duplicate key."""
    foreign_key_violations = lookup_join(
        books.filter("location IS NOT NULL"),
        shelves.selectExpr("id AS location"),
        "location",
        "left_anti",
    ).selectExpr(
        "'missing_shelf' AS rule", "'books.location' AS field", "string(id) AS ref"
    )

    length_checks = ", ".join(
        f"if(length({name}) > {width}, 'books.{name}', NULL)"
        for name, width in BOOK_COLUMN_WIDTHS.items()
    )
    length_violations = books.selectExpr(
        "'too_long' AS rule",
        f"explode(array({length_checks})) AS field",
        "string(id) AS ref",
    ).filter("field IS NOT NULL")

    key_violations = [
        df.groupBy(key)
        .count()
        .filter(f"count > 1 OR {key} IS NULL")
        .selectExpr(
            "'bad_key' AS rule", f"'{table}.{key}' AS field", f"string({key}) AS ref"
        )
        for table, df, key in [
            ("books", books, "id"),
            ("shelves", shelves, "id"),
            ("shelves", shelves, "label_name"),
        ]
    ]
    return union_all([foreign_key_violations, length_violations, *key_violations])


def profile_catalog(books: DataFrame) -> DataFrame:
    """Profile each text column: exact counts and maximum length, approximate distinct count and length quantiles."""
    column_stats = (
        books.unpivot([], list(BOOK_TEXT_COLUMNS), "field", "value")
        .selectExpr("*", "nullif(length(value), 0) AS size")
        .groupBy("field")
        .agg(
            F.expr("count_if(value IS NULL) AS null_count"),
            F.expr("count_if(value = '') AS empty_count"),
            F.expr("count(size) AS filled_count"),
            F.expr("max(size) AS max_length"),
            sketches.distinct_sketch(F.expr("nullif(value, '')")).alias("sketch"),
            F.expr("percentile_approx(size, array(0.5, 0.95), 10000) AS quantiles"),
        )
    )
    fields = books.sparkSession.range(1).selectExpr(
        f"explode(array{BOOK_TEXT_COLUMNS}) AS field"
    )
    return fields.join(column_stats, "field", "left").selectExpr(
        "field",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("null_count", "empty_count", "filled_count")
        ),
        "max_length",
        "coalesce(hll_sketch_estimate(sketch), 0) AS distinct_values",
        "quantiles[0] AS median_length",
        "quantiles[1] AS p95_length",
    )


def holdings_rollup(books: DataFrame, shelves: DataFrame) -> DataFrame:
    """Roll up counts of books not marked removed by category, shelf and decade. Level 0 is the grand total."""
    decade = F.when(
        text.is_year("publish_date"), F.expr("concat(left(publish_date, 3), '0')")
    )
    location_counts = (
        books.filter(_NOT_REMOVED)
        .groupBy("location", decade.otherwise("unknown").alias("decade"))
        .agg(
            F.expr("count(*) AS book_count"),
            F.expr("count_if(in_lib = 1) AS confirmed"),
        )
    )
    return (
        add_shelf_names(location_counts, shelves)
        .selectExpr("*", "coalesce(label_name, 'none') AS shelf")
        .selectExpr("*", "substring_index(shelf, '.', 1) AS category")
        .rollup("category", "shelf", "decade")
        .agg(
            F.expr("3 - bit_count(grouping_id()) AS level"),
            F.expr("sum(book_count) AS book_count"),
            F.expr("sum(confirmed) AS confirmed"),
        )
        .select("level", "category", "shelf", "decade", "book_count", "confirmed")
    )


def build_shelf_lists(books: DataFrame, shelves: DataFrame) -> DataFrame:
    """List the books expected on each shelf, with a `line_no` ordered by authors, title and id."""
    shelved_books = add_shelf_names(books.filter(_NOT_REMOVED), shelves).filter(
        "label_name IS NOT NULL"
    )
    lines = shelved_books.select("label_name", "id", "authors", "title", "isbn").fillna(
        ""
    )
    return add_group_row_numbers(
        lines, ["label_name"], ["authors", "title", "id"], "line_no"
    )


def list_misplaced_books(
    books: DataFrame,
    shelves: DataFrame,
    records: DataFrame,
    codes: CodeLists = STANDARD_CODES,
) -> DataFrame:
    """List books with no shelf, guides with no region, and books whose shelf differs from the routed legacy records."""
    legacy_shelves = (
        records.filter("route = 'isbn'")
        .groupBy("isbn")
        .agg(F.expr("min_by(shelf_label, (edition_key, title_key)) AS legacy_label"))
    )
    label = F.col("label_name")
    legacy_label = F.col("legacy_label")
    reason = (
        F.when(label.isNull(), "no_shelf")
        .when(label == codes.no_region_label, "no_region")
        .when(
            (legacy_label != codes.no_region_label) & (legacy_label != label), "differs"
        )
    )
    return (
        lookup_join(add_shelf_names(books, shelves), legacy_shelves, "isbn")
        .select("id", label, legacy_label, reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )
