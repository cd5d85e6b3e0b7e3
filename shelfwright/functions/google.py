"""Google Books API: ISBN request path, response schema and field mapping."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwright.functions import text

# Request path template, with %s for the ISBN. Requests a single volume and only the fields we use.
VOLUMES_PATH = (
    "/books/v1/volumes?q=isbn:%s&fields=items/volumeInfo(title,subtitle,authors,publisher,publishedDate,"
    "language,industryIdentifiers,previewLink,pageCount,imageLinks.thumbnail,categories,description)"
    "&maxResults=1"
)

# Keep identifiers as raw JSON to distinguish malformed values from missing ones.
RECORD_SCHEMA = """struct<
    title string, subtitle string, authors array<string>, publisher string, publishedDate string,
    language string, pageCount string, previewLink string, description string, categories array<string>,
    imageLinks struct<thumbnail string>, industryIdentifiers string
>"""
BODY_SCHEMA = f"struct<items array<struct<volumeInfo {RECORD_SCHEMA}>>>"
BODY_EXAMPLE = '{"items":[{"volumeInfo":{"title":"%s"}}]}'
IDENTIFIERS_MEMBER = "industryIdentifiers"

# Maps each book identifier column to the provider's identifier scheme.
SCHEMES = {"isbn_10": "isbn_10", "isbn_13": "isbn_13"}


def record_in(parsed_body: str) -> Column:
    """Extract the first volume from a response body parsed with `BODY_SCHEMA`."""
    return F.expr(f"get({parsed_body}.items, 0).volumeInfo")


def record_text() -> Column:
    """Extract the first volume as a JSON string from the raw `body` column."""
    return F.get_json_object("body", "$.items[0].volumeInfo")


def list_identifiers(record: str) -> Column:
    """Return a record's identifiers as `(scheme, listed)` structs in response order, skipping incomplete ones."""
    return F.expr(
        f"""transform(
        filter(from_json({record}.industryIdentifiers, 'array<struct<type string, identifier string>>'),
               given -> given.type IS NOT NULL AND given.identifier IS NOT NULL),
        given -> named_struct('scheme', lower(given.type), 'listed', array(given.identifier)))"""
    )


def describe(record: str) -> Column:
    """Map a provider record to a struct of book metadata fields."""
    return F.struct(
        text.compose_title(f"{record}.title", f"{record}.subtitle").alias("title"),
        text.join_list(f"{record}.authors").alias("authors"),
        F.btrim(f"{record}.publisher", F.lit('"')).alias("publisher"),
        text.extract_leading_year(f"{record}.publishedDate").alias("publish_date"),
        F.expr(f"{record}.pageCount AS number_of_pages"),
        text.join_list(f"{record}.categories").alias("subjects"),
        F.expr(f"{record}.imageLinks.thumbnail AS openlibrary_medcover_url"),
        F.expr(f"{record}.previewLink AS openlibrary_preview_url"),
        f"{record}.language",
        f"{record}.description",
    )
