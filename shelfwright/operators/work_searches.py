"""Build requests and parse responses for Open Library's title and author search and its paginated edition lists.

They are logged like lookups, under the key types 'SEARCH' and 'EDITIONS' and with the request path as the key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions import openlibrary, strict_json, text
from shelfwright.operators.responses import get_latest_responses
from shelfwright.primitives.frames import evaluate_once, first_per_group, lookup_join
from shelfwright.primitives.ordering import add_group_row_numbers

_RESULT_LIST_FIELDS = {"SEARCH": "docs", "EDITIONS": "entries"}
_OFFSET_PATTERN = "'(?<=[?&]offset=)[0-9]{1,9}(?=&|$)'"


def to_requests(df: DataFrame, key_type: str) -> DataFrame:
    """Build one request for each distinct `path`."""
    constants = [
        "'openlibrary' AS provider",
        f"'{key_type}' AS key_type",
        "CAST(NULL AS string) AS error",
    ]
    return (
        df.select("path")
        .distinct()
        .selectExpr(*constants, "path AS lookup_key", "path")
    )


def filter_valid_responses(log: DataFrame, key_type: str) -> DataFrame:
    """Return the logged responses of `key_type` whose body is valid JSON with the expected result list.

    A malformed response is not a miss. It counts as a failed call and is retried on the next run.
    """
    has_list = F.get_json_object(
        "body", f"$.{_RESULT_LIST_FIELDS[key_type]}"
    ).startswith("[")
    is_valid = has_list & strict_json.parse("body").isNotNull()
    # A plain filter would be pushed down below any join that narrows the log, so every body would be parsed.
    return (
        evaluate_once(log.filter(F.col("key_type") == key_type), is_sound=is_valid)
        .filter("is_sound")
        .drop("is_sound")
    )


def with_search_paths(searches: DataFrame) -> DataFrame:
    """Add the search request `path` for each `title` and `primary_author`."""
    path = F.format_string(
        openlibrary.SEARCH_PATH, _url_encode("title"), _url_encode("primary_author")
    )
    return searches.withColumn("path", path)


def parse_search_results(log: DataFrame) -> DataFrame:
    """Return `(path, work_olid, title, authors)` per search response; only `path` is set if nothing was found."""
    top_hits = _parse_responses(log, "SEARCH", openlibrary.SEARCH_SCHEMA).selectExpr(
        "path", "get(answer.docs, 0) AS found"
    )
    return top_hits.selectExpr(
        "path",
        f"{_olid_sql('found')} AS work_olid",
        "found.title",
        "found.author_name AS authors",
    )


def to_work_rows(results: DataFrame) -> DataFrame:
    """Convert the output of `parse_search_results` to deduplicated rows of the `works` table."""
    return first_per_group(
        results.filter("work_olid IS NOT NULL"), ["work_olid"], ["path"]
    ).drop("path")


def build_first_pages(results: DataFrame) -> DataFrame:
    """Return `(work_olid, page, path)` for each work's first page of editions. Standalone editions are skipped."""
    works = results.filter("endswith(work_olid, 'W')").select("work_olid").distinct()
    path = F.format_string(openlibrary.EDITIONS_PATH, _url_encode("work_olid"))
    return works.select("work_olid", F.lit(0).alias("page"), path.alias("path"))


def read_pages(pages: DataFrame, log: DataFrame) -> DataFrame:
    """Add each page's `entries`, null if it has no valid response, and the path of the `next` page if there is one."""
    responses = _parse_responses(log, "EDITIONS", openlibrary.EDITIONS_SCHEMA)
    return pages.join(
        responses.select("path", "answer.entries", "answer.links.next"), "path", "left"
    )


def filter_reachable_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return `(work_olid, page, path, next, streak)` for the pages reachable through the provider's `next` links.

    Keeps each work's first page in `parsed_pages` and all pages that follow it in an unbroken chain of links.
    `streak` is the 1-based position in that chain.
    """
    window = "OVER (PARTITION BY work_olid ORDER BY page)"
    chain_exprs = [
        f"row_number() {window} AS streak",
        f"lag(next) {window} <=> path AS follows",
    ]
    annotated = parsed_pages.selectExpr(
        "work_olid", "page", "path", "next", *chain_exprs
    )
    reachable_pages = annotated.selectExpr(
        "*", f"min(streak = 1 OR follows) {window} AS is_linked"
    ).filter("is_linked")
    return reachable_pages.drop("follows", "is_linked")


def build_next_pages(reachable_pages: DataFrame, prefetch: bool = False) -> DataFrame:
    """Return the pages that `reachable_pages` link to and that are not already among them.

    With `prefetch`, a link that has an offset is extrapolated at its stride, to twice as many pages as the last chain.
    """
    page_key = ["work_olid", "path"]
    stride = f"{_offset_sql('next')} - coalesce({_offset_sql('path')}, 0) AS stride"
    links = reachable_pages.filter("next IS NOT NULL").selectExpr(
        "work_olid", "page", "next AS path", "streak", stride
    )
    steps = f"explode(sequence(0, if({prefetch} AND stride > 0, 2 * streak - 1, 0))) AS step"
    path = f"if(step = 0, path, regexp_replace(path, {_OFFSET_PATTERN}, string({_offset_sql('path')} + step * stride))) AS path"
    next_pages = links.join(reachable_pages, page_key, "left_anti").selectExpr(
        "*", steps
    )
    return next_pages.selectExpr("work_olid", "page + 1 + step AS page", path).join(
        reachable_pages, page_key, "left_anti"
    )


def to_edition_rows(parsed_pages: DataFrame) -> DataFrame:
    """Build `work_editions` rows, in the provider's order, for works whose pages were all fetched successfully."""
    entries = parsed_pages.join(
        parsed_pages.filter("entries IS NULL"), "work_olid", "left_anti"
    ).selectExpr("work_olid", "page", "posexplode(entries) AS (place, entry)")
    numbered = add_group_row_numbers(
        entries.filter("entry.key IS NOT NULL"),
        ["work_olid"],
        ["page", "place"],
        "number",
    )
    edition = """struct(
        entry.title, entry.subtitle, entry.publish_date, CAST(NULL AS array<struct<name string>>) AS authors,
        entry.publishers)"""
    return numbered.selectExpr(
        "work_olid",
        "number - 1 AS pos",
        f"{_olid_sql('entry')} AS edition_olid",
        f"{edition} AS edition",
    )


def classify_searches(
    searches: DataFrame,
    results: DataFrame,
    parsed_pages: DataFrame,
    editions: DataFrame,
) -> DataFrame:
    """Return each search's `outcome` ('hit', 'miss' or 'failed'), the `work_olid` found and a hit's `edition_olids`."""
    incomplete_works = (
        parsed_pages.filter("entries IS NULL")
        .selectExpr("work_olid", "true AS broken")
        .distinct()
    )
    edition_lists = editions.groupBy("work_olid").agg(
        F.expr("sort_array(collect_list((pos, edition_olid))) AS listed")
    )
    with_results = searches.join(
        results.selectExpr("path", "work_olid", "true AS answered"), "path", "left"
    )
    return lookup_join(
        lookup_join(with_results, incomplete_works, "work_olid"),
        edition_lists,
        "work_olid",
    ).selectExpr(
        "title",
        "primary_author",
        "if(answered IS NULL OR broken, 'failed', nvl2(work_olid, 'hit', 'miss')) AS outcome",
        "work_olid",
        "if(endswith(work_olid, 'M'), array(work_olid), coalesce(listed.edition_olid, array())) AS edition_olids",
    )


def _parse_responses(log: DataFrame, key_type: str, schema: str) -> DataFrame:
    latest = get_latest_responses(
        filter_valid_responses(log, key_type)
    ).withColumnRenamed("lookup_key", "path")
    return evaluate_once(latest, answer=F.from_json("body", schema))


def _olid_sql(record: str) -> str:
    """Return SQL that extracts the id from a key such as '/works/OL1W'."""
    return f"regexp_replace({record}.key, '^/[a-z]+/', '')"


def _offset_sql(path: str) -> str:
    """Return SQL that extracts the `offset` query parameter from a page's path, or null if it has none."""
    return f"bigint(regexp_substr({path}, {_OFFSET_PATTERN}))"


def _url_encode(value: text.ColumnOrName) -> Column:
    return F.replace(F.url_encode(value), F.lit("+"), F.lit("%20"))
