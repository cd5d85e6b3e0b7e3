"""Parse the provider response log into book records.

A lookup may have several attempts. Only its latest HTTP 200 response is parsed.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions import clock, google, openlibrary, strict_json, text
from shelfwright.operators.isbns import with_isbn13
from shelfwright.primitives.frames import evaluate_once, lookup_join
from shelfwright.schemas import (
    IDENTIFIER_FIELDS,
    RECORD_FIELDS,
    RECORD_STRUCT,
    REQUEST_KEY,
)

# Maps each provider, in priority order, to the module that defines its response format.
PROVIDER_FORMATS = {"openlibrary": openlibrary, "google": google}
PROVIDERS = tuple(PROVIDER_FORMATS)

UNUSABLE_OUTCOMES = ("malformed", "no_title", "no_identifiers")

_LAST_ENTRY_PER_SCHEME = """map_from_entries(filter(entries, (entry, i) ->
    NOT array_contains(slice(entries.scheme, i + 2, size(entries)), entry.scheme)))"""


def normalize_key_types(responses: DataFrame) -> DataFrame:
    """Uppercase `key_type`, which is case-insensitive and may be logged in any case."""
    return responses.withColumn("key_type", F.upper("key_type"))


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the `response_id` and `body` of the latest HTTP 200 response for each lookup that has one."""
    latest_expr = (
        "max_by(struct(response_id, body), struct(fetched_at, response_id)) AS newest"
    )
    return (
        normalize_key_types(responses.filter("status = 200"))
        # Aggregating strings uses a sort-based aggregate, which is faster with the highest-cardinality key first.
        .groupBy(*reversed(REQUEST_KEY))
        .agg(F.expr(latest_expr))
        .selectExpr(*REQUEST_KEY, "newest.*")
    )


def read_answers(
    responses: DataFrame, providers: Sequence[str] = PROVIDERS
) -> DataFrame:
    """Parse the latest successful response for each lookup in a log. See `parse_answers`."""
    return parse_answers(get_latest_responses(responses), providers)


def parse_answers(
    latest_responses: DataFrame, providers: Sequence[str] = PROVIDERS
) -> DataFrame:
    """Parse each response and add its `outcome`: 'hit', 'miss' or one of `UNUSABLE_OUTCOMES`.

    A hit has `identifiers`, a map from scheme to values, and every record field, with '' for missing values.
    An unusable response keeps its body in `rejected_body`.
    """
    records = _parse_bodies(
        latest_responses.filter(F.col("provider").isin(*providers)), providers
    )
    outcome_clauses = " ".join(f"""WHEN {name} IS NOT NULL THEN CASE
            WHEN {name}.title IS NULL THEN 'no_title'
            WHEN {name}.{PROVIDER_FORMATS[name].IDENTIFIERS_MEMBER} IS NULL THEN 'no_identifiers'
            ELSE 'hit'
        END""" for name in providers)
    normalized_records = records.withColumns(
        {
            "outcome": F.expr(
                f"CASE WHEN is_json IS NOT TRUE THEN 'malformed' {outcome_clauses} ELSE 'miss' END"
            ),
            "entries": F.coalesce(
                *(PROVIDER_FORMATS[name].list_identifiers(name) for name in providers)
            ),
            "described": F.coalesce(
                *(
                    F.when(F.isnotnull(name), PROVIDER_FORMATS[name].describe(name))
                    for name in providers
                )
            ),
        }
    )
    return normalized_records.selectExpr(
        "*", f"{_LAST_ENTRY_PER_SCHEME} AS identifiers"
    ).selectExpr(
        *(name for name in latest_responses.columns if name != "body"),
        "outcome",
        f"if(outcome IN {UNUSABLE_OUTCOMES}, body, NULL) AS rejected_body",
        "identifiers",
        *map(_record_field_sql, RECORD_FIELDS),
    )


def _parse_bodies(responses: DataFrame, providers: Sequence[str]) -> DataFrame:
    """Add `is_json` and parse each body into a typed record, in a column named after the row's provider.

    A body that matches the expected schema is parsed once. Any other is checked only for valid JSON syntax,
    and its record is extracted as text first, so that one field of the wrong type does not null out the rest.
    """
    typed_bodies, records = {}, {}
    for name in providers:
        provider_format = PROVIDER_FORMATS[name]
        body_column = f"{name}_body"
        is_provider = F.col("provider") == name
        typed_bodies[body_column] = F.when(
            is_provider,
            strict_json.parse(
                "body", provider_format.BODY_SCHEMA, provider_format.BODY_EXAMPLE
            ),
        )
        record_json = provider_format.record_text()
        records[name] = F.when(
            F.isnotnull(body_column), provider_format.record_in(f"{body_column}[0]")
        ).when(
            is_provider & record_json.startswith("{"),
            F.from_json(record_json, provider_format.RECORD_SCHEMA),
        )
    is_json = reduce(
        operator.or_, map(F.isnotnull, [*typed_bodies, strict_json.parse("body")])
    )
    return evaluate_once(
        evaluate_once(responses, **typed_bodies), is_json=is_json, **records
    )


def _record_field_sql(field: str) -> str:
    if field not in IDENTIFIER_FIELDS:
        return f"coalesce(described.{field}, '') AS {field}"
    scheme_clauses = " ".join(
        f"WHEN '{name}' THEN '{provider_format.SCHEMES[field]}'"
        for name, provider_format in PROVIDER_FORMATS.items()
        if field in provider_format.SCHEMES
    )
    return f"concat_ws('{text.LIST_SEPARATOR}', identifiers[CASE provider {scheme_clauses} END]) AS {field}"


def filter_hits(
    parsed_responses: DataFrame, provider: str, key_type: str | None = None
) -> DataFrame:
    """Return a provider's responses that contain a usable record, optionally filtered by key type."""
    hits = parsed_responses.filter(f"provider = '{provider}' AND outcome = 'hit'")
    return hits.filter(F.col("key_type") == key_type) if key_type else hits


def records_by_key(
    parsed_responses: DataFrame, provider: str, key_type: str, key_column: str
) -> DataFrame:
    """Return the records of one key type as two columns: `key_column` and a struct named after the provider."""
    return filter_hits(parsed_responses, provider, key_type).selectExpr(
        f"lookup_key AS {key_column}", f"{RECORD_STRUCT} AS {provider}"
    )


def records_by_isbn(parsed_responses: DataFrame) -> DataFrame:
    """Return `(isbn, openlibrary, google)` for each ISBN, exactly as requested, with a hit from either provider."""
    return _pivot_by_provider(_filter_isbn_hits(parsed_responses), "isbn")


def records_by_isbn13(parsed_responses: DataFrame) -> DataFrame:
    """Return `(isbn13, openlibrary, google)`, using each provider's lowest key when several share an ISBN-13."""
    return _pivot_by_provider(
        with_isbn13(_filter_isbn_hits(parsed_responses), "isbn").filter(
            "isbn13 IS NOT NULL"
        ),
        "isbn13",
    )


def _filter_isbn_hits(parsed_responses: DataFrame) -> DataFrame:
    return parsed_responses.filter(
        "key_type = 'ISBN' AND outcome = 'hit'"
    ).withColumnRenamed("lookup_key", "isbn")


def _pivot_by_provider(isbn_hits: DataFrame, key_column: str) -> DataFrame:
    agg_exprs = [
        f"min_by({RECORD_STRUCT}, isbn) FILTER (WHERE provider = '{name}') AS {name}"
        for name in PROVIDERS
    ]
    return isbn_hits.groupBy(key_column).agg(*map(F.expr, agg_exprs))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Return the attempt count, latest successful response id and outcome of each lookup."""
    attempt_counts = (
        normalize_key_types(responses.filter(f"provider IN {PROVIDERS}"))
        .groupBy(*REQUEST_KEY)
        .agg(F.expr("count(DISTINCT response_id) AS attempts"))
    )
    return attempt_counts.join(
        read_answers(responses), list(REQUEST_KEY), "left"
    ).selectExpr(
        *REQUEST_KEY,
        "attempts",
        "response_id",
        "coalesce(outcome, 'failed') AS outcome",
    )


def normalize_identifiers(parsed_responses: DataFrame) -> DataFrame:
    """Build a crosswalk from each lookup key to every identifier that the provider returns for it."""
    return (
        parsed_responses.filter("outcome = 'hit'")
        .selectExpr(*REQUEST_KEY, "explode_outer(identifiers) AS (scheme, listed)")
        .selectExpr(*REQUEST_KEY, "scheme", "posexplode(listed) AS (pos, value)")
    )


def check_isbn_consistency(parsed_responses: DataFrame) -> DataFrame:
    """Return Google hits that have an ISBN-13 but do not list the requested ISBN.

    `same_book` is true if both normalize to the same ISBN-13.
    """
    google_hits = evaluate_once(
        filter_hits(parsed_responses, "google", "ISBN").withColumnRenamed(
            "lookup_key", "requested_isbn"
        ),
        returned_isbn_13=F.expr("identifiers['isbn_13'][0]"),
        is_listed=F.expr(
            "array_contains(flatten(map_values(identifiers)), requested_isbn)"
        ),
    )
    mismatches = google_hits.filter("returned_isbn_13 IS NOT NULL AND NOT is_listed")
    normalized_mismatches = with_isbn13(mismatches, "requested_isbn").withColumnRenamed(
        "isbn13", "requested_isbn13"
    )
    return with_isbn13(normalized_mismatches, "returned_isbn_13").selectExpr(
        "requested_isbn",
        "returned_isbn_13",
        "coalesce(isbn13 = requested_isbn13, false) AS same_book",
    )


def provider_health(responses: DataFrame) -> DataFrame:
    """Count attempts by result, and those a response cache would have avoided, per provider and UTC day."""
    attempts = normalize_key_types(responses).selectExpr(
        *REQUEST_KEY, "fetched_at", "response_id", "status"
    )
    first_successes = (
        attempts.filter("status = 200")
        .groupBy(*REQUEST_KEY)
        .agg(F.expr("min(struct(fetched_at, response_id)) AS first_answer"))
    )
    conditions = {
        "attempts": "true",
        "answered": "status = 200",
        "rate_limited": "status = 429",
        "no_reply": "status IS NULL",
        "other_errors": "status NOT IN (200, 429)",
    }
    request_metrics = (
        lookup_join(attempts.distinct(), first_successes, REQUEST_KEY)
        .groupBy(*REQUEST_KEY, clock.utc_day("fetched_at").alias("day"))
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            ),
            F.expr(
                "count_if(first_answer < struct(fetched_at, response_id)) AS needless"
            ),
        )
    )
    return request_metrics.groupBy("provider", "day").agg(
        *(F.expr(f"sum({name}) AS {name}") for name in conditions),
        F.expr("count(*) AS requests"),
        F.expr("sum(needless) AS needless"),
    )
