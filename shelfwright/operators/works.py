"""Match and aggregate Open Library works and editions to find records for books without an ISBN."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions import text
from shelfwright.operators.legacy import normalize_authors
from shelfwright.operators.responses import records_by_key
from shelfwright.primitives.frames import evaluate_once, lookup_join
from shelfwright.schemas import IDENTIFIER_FIELDS, RECORD_FIELDS


def title_forms(titles: DataFrame) -> DataFrame:
    """Normalize each title and its primary author for search, returning `(title_key, title_form, author_form)`."""
    return evaluate_once(
        normalize_authors(titles),
        title_form=text.search_form("titel"),
        author_form=text.search_form("primary_author"),
    ).select("title_key", "title_form", "author_form")


def work_forms(works: DataFrame) -> DataFrame:
    """Normalize each work's title and non-empty authors, returning `(work_olid, title_form, author_forms)`."""
    author_forms = F.array_remove(
        F.array_distinct(F.transform("authors", text.search_form)), ""
    )
    return evaluate_once(
        works,
        title_form=text.search_form("title"),
        author_forms=F.coalesce(author_forms, F.array()),
    ).select("work_olid", "title_form", "author_forms")


def match_works(titles: DataFrame, works: DataFrame) -> DataFrame:
    """Normalize the raw legacy titles and works, then match them with `match_forms`."""
    return match_forms(title_forms(titles), work_forms(works))


def match_forms(title_forms: DataFrame, work_forms: DataFrame) -> DataFrame:
    """Match on normalized title and author, adding the lowest matching `work_olid` and the number of `candidates`.

    A title without an author matches by title alone. Works are aggregated to one row per join key
    first, so a title that is common on both sides cannot cause join fan-out.
    """
    work_index = (
        work_forms.filter("title_form <> ''")
        .selectExpr(
            "work_olid",
            "title_form",
            "explode(array_append(author_forms, '')) AS author_form",
        )
        .groupBy("title_form", "author_form")
        .agg(F.expr("min(work_olid) AS work_olid"), F.expr("count(*) AS candidates"))
    )
    return lookup_join(title_forms, work_index, ["title_form", "author_form"]).fillna(
        0, ["candidates"]
    )


def expand_work_editions(works: DataFrame, work_editions: DataFrame) -> DataFrame:
    """Expand work ids (suffix W) to their editions, map edition ids (M) to themselves and flag others as errors."""
    work_ids = works.select("work_olid")
    distinct_editions = work_editions.select(
        "work_olid", "pos", "edition_olid"
    ).distinct()
    matched_editions = lookup_join(
        distinct_editions,
        work_ids.filter("endswith(work_olid, 'W')"),
        "work_olid",
        "left_semi",
    )
    non_work_rows = work_ids.filter("NOT endswith(work_olid, 'W')").selectExpr(
        "work_olid",
        "bigint(0) AS pos",
        "if(endswith(work_olid, 'M'), work_olid, NULL) AS edition_olid",
        "if(endswith(work_olid, 'M'), NULL, 'bad_olid') AS error",
    )
    return matched_editions.unionByName(non_work_rows, allowMissingColumns=True)


def fold_editions(editions: DataFrame, responses: DataFrame) -> DataFrame:
    """Aggregate the Open Library records of the expanded `editions` into one record per work.

    All descriptive fields come from the last matched edition, so they never mix editions. Each
    identifier field takes its last non-empty value.
    """
    edition_records = lookup_join(
        editions.filter("edition_olid IS NOT NULL"),
        records_by_key(responses, "openlibrary", "OLID", "edition_olid"),
        "edition_olid",
        "inner",
    )
    work_records = edition_records.groupBy("work_olid").agg(
        F.expr("count(*) AS editions_found"),
        F.expr("max_by(struct(edition_olid, openlibrary.*), pos) AS last_found"),
        *(
            F.expr(
                f"max_by(openlibrary.{field}, pos) FILTER (WHERE openlibrary.{field} <> '') AS {field}"
            )
            for field in IDENTIFIER_FIELDS
        ),
    )
    field_exprs = [
        (
            f"coalesce({field}, '') AS {field}"
            if field in IDENTIFIER_FIELDS
            else f"last_found.{field}"
        )
        for field in RECORD_FIELDS
    ]
    return work_records.selectExpr(
        "work_olid",
        "editions_found",
        "last_found.edition_olid AS last_edition",
        *field_exprs,
    )


def summarize_editions(work_editions: DataFrame) -> DataFrame:
    """Return the title, publish date, authors and publishers for each edition of a work."""
    return work_editions.select(
        "work_olid",
        "pos",
        "edition_olid",
        text.compose_title("edition.title", "edition.subtitle").alias("title"),
        "edition.publish_date",
        F.expr("coalesce(array_compact(edition.authors.name), array()) AS authors"),
        F.expr("coalesce(array_compact(edition.publishers), array()) AS publishers"),
    ).distinct()


def compose_titles(work_editions: DataFrame) -> DataFrame:
    """Return each distinct edition title and subtitle with the combined `full_title`."""
    title_parts = (
        work_editions.select("edition.title", "edition.subtitle")
        .filter("title IS NOT NULL")
        .distinct()
    )
    return title_parts.withColumn("full_title", text.compose_title("title", "subtitle"))


def extract_years(work_editions: DataFrame) -> DataFrame:
    """Count `editions` per publish date and extract the year using both the Open Library and Google rules."""
    date_counts = work_editions.groupBy("edition.publish_date").agg(
        F.expr("count(DISTINCT edition_olid) AS editions")
    )
    return date_counts.withColumns(
        {
            "openlibrary_year": text.extract_embedded_year("publish_date"),
            "google_year": text.extract_leading_year("publish_date"),
        }
    )


def group_books_by_work(
    books: DataFrame, work_editions: DataFrame, works: DataFrame
) -> DataFrame:
    """Count total editions, held editions and books for each work in the library's holdings.

    Books with the same set of editions are pre-aggregated to avoid join fan-out when an edition
    has many copies and is listed under many works.
    """
    holdings = (
        books.groupBy(
            F.array_sort(F.array_distinct(text.split_non_empty("olid"))).alias("held")
        )
        .agg(F.expr("min(id) AS first_id"), F.expr("count(*) AS copies"))
        .selectExpr("first_id", "copies", "explode(held) AS edition_olid")
    )
    work_edition_pairs = work_editions.select("work_olid", "edition_olid").distinct()
    work_holdings = work_edition_pairs.join(holdings, "edition_olid")
    book_counts = (
        work_holdings.select("work_olid", "first_id", "copies")
        .distinct()
        .groupBy("work_olid")
        .agg(
            F.expr("sum(copies) AS book_count"),
            F.expr("min(first_id) AS first_book_id"),
        )
    )
    edition_counts = (
        lookup_join(
            work_edition_pairs,
            holdings.selectExpr("edition_olid", "true AS is_held").distinct(),
            "edition_olid",
        )
        .groupBy("work_olid")
        .agg(F.expr("count(*) AS editions"), F.expr("count(is_held) AS editions_held"))
    )
    return (
        edition_counts.join(book_counts, "work_olid")
        .join(works, "work_olid", "left")
        .select(
            "work_olid",
            "title",
            "editions",
            "editions_held",
            "book_count",
            "first_book_id",
        )
    )
