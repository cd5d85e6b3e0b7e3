"""Input table schemas and book column groups."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
INT = IntegerType()
FLAG = BooleanType()
DOUBLE, TIME = DoubleType(), TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Declared widths of the book text columns, in code points. Longer values are reported, not truncated.
BOOK_COLUMN_WIDTHS = {
    "isbn": 20,
    "isbn_10": 20,
    "isbn_13": 20,
    "olid": 20,
    "goodreads": 20,
    "lccn": 20,
    "oclc": 20,
    "title": 200,
    "authors": 200,
    "publisher": 50,
    "publish_date": 30,
    "number_of_pages": 10,
    "subjects": 5000,
    "openlibrary_medcover_url": 500,
    "openlibrary_preview_url": 500,
    "dewey_decimal_class": 50,
    "language": 50,
    "description": 5000,
}
BOOK_TEXT_COLUMNS = tuple(BOOK_COLUMN_WIDTHS)
BOOKS = build_schema(
    id=LONG, **dict.fromkeys(BOOK_TEXT_COLUMNS, TEXT), location=LONG, in_lib=INT
)
BOOK_COLUMNS = tuple(BOOKS.fieldNames())

ISBN_COLUMNS = ("isbn", "isbn_10", "isbn_13")
EXTERNAL_ID_COLUMNS = ("olid", "goodreads", "lccn", "oclc")
EDITABLE_COLUMNS = ("isbn_10", "isbn_13", "location", "in_lib")

# Book fields that a source (a provider or the legacy database) can populate. Missing values are ''.
RECORD_FIELDS = tuple(
    name for name in BOOK_TEXT_COLUMNS if name not in ("isbn", "dewey_decimal_class")
)
RECORD_STRUCT = f"struct({', '.join(RECORD_FIELDS)})"
IDENTIFIER_FIELDS = ("isbn_10", "isbn_13", *EXTERNAL_ID_COLUMNS)

# Composite keys for a legacy record (also its import sort order) and for a provider lookup.
RECORD_KEY = ("edition_key", "title_key")
REQUEST_KEY = ("provider", "key_type", "lookup_key")

SHELVES = build_schema(id=LONG, label_name=TEXT, full_name=TEXT)
LEGACY_EDITIONS = build_schema(
    edition_key=LONG,
    titel=TEXT,
    isbn_nr=TEXT,
    forlag=TEXT,
    aarstal=TEXT,
    sideantal=TEXT,
)
LEGACY_TITLES = build_schema(
    title_key=LONG, titel=TEXT, forfatter=TEXT, sprog=TEXT, beskrivelse=TEXT, land=TEXT
)
BOOK_EDITS = build_schema(
    edit_id=LONG,
    book_id=LONG,
    edited_at=TIME,
    isbn_10=TEXT,
    isbn_13=TEXT,
    location=LONG,
    in_lib=INT,
)
PROVIDER_RESPONSES = build_schema(
    response_id=LONG,
    provider=TEXT,
    key_type=TEXT,
    lookup_key=TEXT,
    fetched_at=TIME,
    status=INT,
    body=TEXT,
    error=TEXT,
)
WORKS = build_schema(work_olid=TEXT, title=TEXT, authors=ArrayType(TEXT))
WORK_EDITIONS = build_schema(
    work_olid=TEXT,
    pos=LONG,
    edition_olid=TEXT,
    edition=build_schema(
        title=TEXT,
        subtitle=TEXT,
        publish_date=TEXT,
        authors=ArrayType(build_schema(name=TEXT)),
        publishers=ArrayType(TEXT),
    ),
)
SCAN_EVENTS = build_schema(
    seq=LONG,
    session_id=LONG,
    scanned_at=TIME,
    feed=TEXT,
    payload=BinaryType(),
    answer=TEXT,
    shelf=TEXT,
)
UNKNOWN_ISBNS = build_schema(isbn=TEXT, location=LONG, seq=LONG)
MANUAL_LISTS = build_schema(list_id=LONG, file_name=TEXT, content=TEXT)

INPUT_TABLES = {
    "legacy_editions": LEGACY_EDITIONS,
    "legacy_titles": LEGACY_TITLES,
    "shelves": SHELVES,
    "books": BOOKS,
    "books_backup": BOOKS,
    "book_edits": BOOK_EDITS,
    "provider_responses": PROVIDER_RESPONSES,
    "works": WORKS,
    "work_editions": WORK_EDITIONS,
    "scan_events": SCAN_EVENTS,
    "unknown_isbns": UNKNOWN_ISBNS,
    "manual_lists": MANUAL_LISTS,
}
