"""Open Library API: request paths, response schemas and field mapping."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwright.functions import text

# Supported key types, and the request path template with %s for the key type and the key.
KEY_TYPES = ("ISBN", "LCCN", "OCLC", "OLID")
BOOKS_PATH = "/api/books?bibkeys=%s:%s&format=json&jscmd=data"

# Request paths and response schemas for the top work by title and author, and the first page of a work's editions.
SEARCH_PATH = "/search.json?title=%s&author=%s&fields=key,title,author_name&limit=1"
SEARCH_SCHEMA = (
    "struct<docs array<struct<key string, title string, author_name array<string>>>>"
)
EDITIONS_PATH = "/works/%s/editions.json?limit=1000"
EDITIONS_SCHEMA = """struct<
    entries array<struct<key string, title string, subtitle string, publish_date string, publishers array<string>>>,
    links struct<next string>
>"""

# Keep identifiers as raw JSON to distinguish malformed values from missing ones.
RECORD_SCHEMA = """struct<
    title string, subtitle string, authors array<struct<name string>>, publishers array<struct<name string>>,
    publish_date string, language string, cover struct<medium string>, number_of_pages string,
    description string, subjects array<struct<name string>>, ebooks array<struct<preview_url string>>,
    identifiers string
>"""
BODY_SCHEMA = f"map<string, {RECORD_SCHEMA}>"
BODY_EXAMPLE = '{"%s":null}'
IDENTIFIERS_MEMBER = "identifiers"

# Maps each book identifier column to the provider's identifier scheme.
SCHEMES = {
    "isbn_10": "isbn_10",
    "isbn_13": "isbn_13",
    "olid": "openlibrary",
    "goodreads": "goodreads",
    "lccn": "lccn",
    "oclc": "oclc",
}


def record_in(parsed_body: str) -> Column:
    """Extract the record keyed by the `key_type` and `lookup_key` columns from a parsed response body."""
    return F.expr(f"{parsed_body}[concat(key_type, ':', lookup_key)]")


def record_text() -> Column:
    """Extract the requested record as a JSON string from the raw `body` column."""
    return record_in("from_json(body, 'map<string, string>')")


def list_identifiers(record: str) -> Column:
    """Return a record's identifiers as `(scheme, listed)` structs in response order.

    A single non-array value makes the whole map fail to parse, so the fallback parses each value separately.
    """
    return F.expr(
        f"""transform(
        coalesce(
            map_entries(from_json({record}.identifiers, 'map<string, array<string>>')),
            transform(map_entries(from_json({record}.identifiers, 'map<string, string>')),
                      raw -> named_struct('key', raw.key, 'value', from_json(raw.value, 'array<string>')))),
        given -> named_struct('scheme', lower(given.key), 'listed', array_compact(given.value)))"""
    )


def describe(record: str) -> Column:
    """Map a provider record to a struct of book metadata fields."""
    return F.struct(
        text.compose_title(f"{record}.title", f"{record}.subtitle").alias("title"),
        text.join_list(f"{record}.authors.name").alias("authors"),
        F.expr(f"get({record}.publishers, 0).name AS publisher"),
        text.extract_embedded_year(f"{record}.publish_date").alias("publish_date"),
        f"{record}.number_of_pages",
        F.expr(f"get({record}.subjects, 0).name AS subjects"),
        F.expr(f"{record}.cover.medium AS openlibrary_medcover_url"),
        F.expr(f"get({record}.ebooks, 0).preview_url AS openlibrary_preview_url"),
        f"{record}.language",
        f"{record}.description",
    )
