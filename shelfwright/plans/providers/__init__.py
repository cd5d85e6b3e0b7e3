"""Queries on Open Library and Google Books requests and responses."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.jobs import fetch, imports
from shelfwright.operators import admission, refresh, requests, responses
from shelfwright.plans.trial import create_scratch_dir
from shelfwright.schemas import EXTERNAL_ID_COLUMNS
from shelfwright.sources.tables import InputTables

_OUTPUT_FIELDS = ("title", "authors", "publisher", "publish_date")


def build_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one request per provider and key, with an error for key types that Open Library does not support."""
    tables = InputTables(spark, data_dir)
    return requests.build_lookup_requests(tables.legacy_editions, tables.books)


def build_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build title-and-author search requests for new legacy records without a valid ISBN."""
    tables = InputTables(spark, data_dir)
    new_records = admission.skip_known_books(
        imports.load_routed_records(tables), tables.books
    )
    return requests.build_search_requests(new_records, tables.legacy_titles)


def build_edition_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build edition lookup requests for each work matched to a new legacy record without an ISBN."""
    return fetch.edition_requests(InputTables(spark, data_dir)).drop("error")


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each lookup's current response as a hit, a miss, a failure or unusable."""
    return responses.classify_responses(InputTables(spark, data_dir).provider_responses)


def map_google_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map Google responses to book records. Unusable responses are quarantined."""
    records = imports.map_provider_records(
        spark, data_dir, create_scratch_dir(spark), "google"
    ).read(imports.RECORDS)
    isbn_records = records.filter("key_type = 'ISBN'").withColumnRenamed(
        "lookup_key", "isbn"
    )
    return isbn_records.drop("key_type", *EXTERNAL_ID_COLUMNS)


def map_openlibrary_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map Open Library responses of any key type to book records. Unusable responses are quarantined."""
    output = imports.map_provider_records(
        spark, data_dir, create_scratch_dir(spark), "openlibrary"
    )
    return output.read(imports.RECORDS)


def normalize_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a crosswalk from each lookup key to every identifier that the providers return for it."""
    return responses.normalize_identifiers(
        responses.read_answers(InputTables(spark, data_dir).provider_responses)
    )


def check_isbn_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Google responses that contain an ISBN-13 but do not list the requested ISBN."""
    google_responses = responses.read_answers(
        InputTables(spark, data_dir).provider_responses, ["google"]
    )
    return responses.check_isbn_consistency(google_responses)


def provider_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each provider's daily attempts, failures and calls that a cache would have avoided."""
    return responses.provider_health(InputTables(spark, data_dir).provider_responses)


def enrich_openlibrary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each catalog book with the Open Library record for its first matching lookup key."""
    tables = InputTables(spark, data_dir)
    openlibrary_responses = responses.read_answers(
        tables.provider_responses, ["openlibrary"]
    )
    output_columns = [f"openlibrary.{field}" for field in ("olid", *_OUTPUT_FIELDS)]
    return refresh.enrich_openlibrary(tables.books, openlibrary_responses).select(
        "id", "key_type", "lookup_key", *output_columns
    )


def enrich_google(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each catalog book with the Google record for its ISBN, keeping unmatched books."""
    tables = InputTables(spark, data_dir)
    google_responses = responses.read_answers(tables.provider_responses, ["google"])
    output_columns = [f"google.{field}" for field in _OUTPUT_FIELDS]
    return refresh.enrich_google(tables.books, google_responses).select(
        "id", "isbn", *output_columns
    )
