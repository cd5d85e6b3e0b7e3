"""Enrich legacy records from the providers and merge the sources field by field.

Each source is represented as a struct column of the record fields, null where the source has no record.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions import text
from shelfwright.operators.legacy import LEGACY_FIELDS
from shelfwright.operators.responses import PROVIDERS, records_by_isbn
from shelfwright.operators.works import expand_work_editions, fold_editions, match_works
from shelfwright.primitives.frames import lookup_join, filter_by_keys, union_all
from shelfwright.primitives.scratch import materialize
from shelfwright.schemas import RECORD_FIELDS, RECORD_KEY, RECORD_STRUCT

SOURCES = (*PROVIDERS, "legacy")
COMPARED_FIELDS = ("title", "authors", "publisher", "publish_date", "number_of_pages")


@dataclass(frozen=True)
class ProviderData:
    """Provider lookup tables, ready to be joined to legacy records.

    `work_matches` maps `title_key` to `work_olid`. `records` holds the `openlibrary` and `google`
    structs, keyed by `route` and `provider_key` (an ISBN or a work id).
    """

    work_matches: DataFrame
    records: DataFrame

    @classmethod
    def prepare(
        cls,
        parsed_responses: DataFrame,
        titles: DataFrame,
        works: DataFrame,
        editions: DataFrame,
        target_records: DataFrame | None = None,
    ) -> Self:
        """Match legacy titles to works, merge the editions of each work, and index the ISBN responses.

        If `target_records` (materialized routed records) is given, process only their titles, works and ISBNs.
        """
        if target_records is None:
            matches = _get_matched_works(titles, works)
            isbn_responses = parsed_responses
        else:
            search_titles = filter_by_keys(
                titles, target_records.filter("route = 'search'"), "title_key"
            )
            matches = materialize(_get_matched_works(search_titles, works))
            works = filter_by_keys(works, matches, "work_olid")
            editions = filter_by_keys(editions, matches, "work_olid")
            isbn_responses = filter_by_keys(
                parsed_responses,
                target_records.selectExpr("isbn AS lookup_key"),
                "lookup_key",
            )
        return cls(
            matches,
            _index_records(
                isbn_responses, expand_work_editions(works, editions), parsed_responses
            ),
        )

    @classmethod
    def of_matches(
        cls, work_matches: DataFrame, editions: DataFrame, parsed_responses: DataFrame
    ) -> Self:
        """Build the lookup tables from works matched by the provider's search and their expanded `editions`."""
        return cls(
            work_matches, _index_records(parsed_responses, editions, parsed_responses)
        )


def _index_records(
    isbn_responses: DataFrame, editions: DataFrame, edition_responses: DataFrame
) -> DataFrame:
    by_isbn = records_by_isbn(isbn_responses).selectExpr(
        "'isbn' AS route", "isbn AS provider_key", *PROVIDERS
    )
    by_work = fold_editions(editions, edition_responses).selectExpr(
        "'search' AS route",
        "work_olid AS provider_key",
        f"{RECORD_STRUCT} AS openlibrary",
    )
    return union_all([by_isbn, by_work])


def _get_matched_works(titles: DataFrame, works: DataFrame) -> DataFrame:
    return (
        match_works(titles, works)
        .filter("work_olid IS NOT NULL")
        .select("title_key", "work_olid")
    )


def attach_sources(records: DataFrame, provider_data: ProviderData) -> DataFrame:
    """Add `work_olid` and the `openlibrary`, `google` and `legacy` structs to routed legacy records.

    Records with a valid ISBN are joined to both providers on that ISBN. All others get the merged editions
    of the work that matches their title, and no Google data.
    """
    keyed_records = lookup_join(
        records, provider_data.work_matches, "title_key"
    ).withColumn("provider_key", F.expr("if(route = 'isbn', isbn, work_olid)"))
    return _pack_legacy(
        lookup_join(
            keyed_records, provider_data.records, ["route", "provider_key"]
        ).drop("provider_key")
    )


def _pack_legacy(records: DataFrame) -> DataFrame:
    fields = ", ".join(
        field if field in LEGACY_FIELDS else f"'' AS {field}" for field in RECORD_FIELDS
    )
    return records.selectExpr("*", f"struct({fields}) AS legacy").drop(*LEGACY_FIELDS)


def merge_sources(df: DataFrame, sources: Sequence[str] = SOURCES) -> DataFrame:
    """Add each record field with its first non-empty value among `sources`. Lists are not combined."""

    def first_non_empty_sql(field: str) -> str:
        when_clauses = " ".join(
            f"WHEN {source}.{field} <> '' THEN {source}.{field}" for source in sources
        )
        return f"CASE {when_clauses} ELSE '' END AS {field}"

    return df.selectExpr("*", *map(first_non_empty_sql, RECORD_FIELDS))


def label_provenance(df: DataFrame, sources: Sequence[str] = SOURCES) -> DataFrame:
    """Add `source`, the first of the `sources` that has a record."""
    when_clauses = " ".join(
        f"WHEN {source} IS NOT NULL THEN '{source}'" for source in sources
    )
    return df.selectExpr("*", f"CASE {when_clauses} END AS source")


def enrich(records: DataFrame, provider_data: ProviderData) -> DataFrame:
    """Add the source structs, merged fields and provenance label to routed legacy records."""
    return label_provenance(merge_sources(attach_sources(records, provider_data)))


def list_filled_fields(enriched_records: DataFrame) -> DataFrame:
    """Return the values that are missing from an Open Library record and filled from another source."""
    field_values = _unpivot_fields(
        enriched_records.filter("openlibrary IS NOT NULL"), RECORD_FIELDS
    )
    return field_values.filter(
        "openlibrary_value = '' AND (google_value <> '' OR legacy_value <> '')"
    ).selectExpr(
        *RECORD_KEY,
        "field",
        "if(google_value <> '', google_value, legacy_value) AS value",
        "if(google_value <> '', 'google', 'legacy') AS supplied_by",
        "openlibrary.olid",
    )


def source_conflicts(records: DataFrame, parsed_responses: DataFrame) -> DataFrame:
    """Return the fields that differ across sources for records with an ISBN, ignoring case and punctuation."""
    value_columns = [f"{source}_value" for source in SOURCES]
    matched_records = lookup_join(
        records.filter("route = 'isbn'"),
        records_by_isbn(parsed_responses),
        "isbn",
        "inner",
    )
    distinct_values = F.array_distinct(F.array(*value_columns))
    normalized_values = F.array_remove(
        F.array_distinct(F.transform(distinct_values, text.search_form)), ""
    )
    return (
        _unpivot_fields(_pack_legacy(matched_records), COMPARED_FIELDS)
        .filter(F.size(normalized_values) > 1)
        .selectExpr(*RECORD_KEY, "field", "isbn", *value_columns)
    )


def _unpivot_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Unpivot to one row per record and field, adding `field` and a `<source>_value` column per source."""
    stack_args = ", ".join(
        ", ".join([f"'{field}'", *(f"{source}.{field}" for source in SOURCES)])
        for field in fields
    )
    aliases = ", ".join(f"{source}_value" for source in SOURCES)
    return df.selectExpr(
        "*", f"stack({len(fields)}, {stack_args}) AS (field, {aliases})"
    )


def provider_coverage(enriched_records: DataFrame) -> DataFrame:
    """Count the records that each provider can enrich, grouped by shelf and legacy language."""
    conditions = {
        "records": "true",
        "with_isbn": "route = 'isbn'",
        "in_both": "in_openlibrary AND in_google",
        "openlibrary_only": "in_openlibrary AND NOT in_google",
        "google_only": "in_google AND NOT in_openlibrary",
        "in_neither": "NOT in_openlibrary AND NOT in_google",
    }
    return (
        # Every record has a title, and testing one field lets Spark prune the others.
        enriched_records.selectExpr(
            "shelf_label",
            "legacy.language",
            "route",
            "openlibrary.title IS NOT NULL AS in_openlibrary",
            "google.title IS NOT NULL AS in_google",
        )
        .groupBy("shelf_label", "language")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            )
        )
        .selectExpr("*", "(records - in_neither) / records AS enriched_share")
    )
