"""Quarantine invalid input as `(stage, ref, reason, raw)` rows instead of raising exceptions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.codes import STANDARD_CODES, CodeLists
from shelfwright.operators.legacy import classify_shelves, join_editions_titles
from shelfwright.operators.responses import UNUSABLE_OUTCOMES
from shelfwright.operators.shelves import resolve_locations


def legacy_rejects(
    editions: DataFrame,
    titles: DataFrame,
    shelves: DataFrame | None,
    codes: CodeLists = STANDARD_CODES,
) -> DataFrame:
    """Return edition-title pairs with an unknown category, region or (if `shelves` is given) shelf."""
    validated_titles = classify_shelves(titles, codes)
    if shelves is not None:
        error = F.expr("coalesce(error, if(location IS NULL, 'unknown_shelf', NULL))")
        validated_titles = resolve_locations(validated_titles, shelves).withColumn(
            "error", error
        )
    invalid_titles = validated_titles.filter("error IS NOT NULL").select(
        *titles.columns, "error"
    )
    return join_editions_titles(editions, invalid_titles).selectExpr(
        "'legacy' AS stage",
        "concat(edition_key, '/', title_key) AS ref",
        "error AS reason",
        "to_json(struct(* EXCEPT (error))) AS raw",
    )


def response_rejects(parsed_responses: DataFrame) -> DataFrame:
    """Return the latest responses that are malformed or lack a title or identifiers. Misses are not rejected."""
    return parsed_responses.filter(f"outcome IN {UNUSABLE_OUTCOMES}").selectExpr(
        "'response' AS stage",
        "string(response_id) AS ref",
        "outcome AS reason",
        "rejected_body AS raw",
    )


def work_rejects(works: DataFrame) -> DataFrame:
    """Return search results whose id is neither a work id nor an edition id."""
    return works.filter("right(work_olid, 1) NOT IN ('W', 'M')").selectExpr(
        "'work' AS stage",
        "work_olid AS ref",
        "'bad_olid' AS reason",
        "to_json(struct(*)) AS raw",
    )


def manual_rejects(entries: DataFrame) -> DataFrame:
    """Return the invalid entries of manually entered lists, with their raw text."""
    return entries.filter("error IS NOT NULL").selectExpr(
        "'manual' AS stage",
        "concat(list_id, '/', entry_no) AS ref",
        "error AS reason",
        "raw",
    )


def export_rejects(rows: DataFrame) -> DataFrame:
    """Return the CSV export rows that failed validation, identified by file and line."""
    invalid_rows = rows.filter("reason IS NOT NULL")
    return invalid_rows.selectExpr(
        "'export' AS stage", "concat(file, ':', line) AS ref", "reason", "raw"
    )


def dump_rejects(lines: DataFrame) -> DataFrame:
    """Return the distinct malformed lines of a dump, identified by content hash as there are no line numbers."""
    malformed_lines = lines.filter("reason IS NOT NULL")
    return malformed_lines.selectExpr(
        "'dump' AS stage", "sha1(raw) AS ref", "reason", "raw"
    ).distinct()
