"""Parse hand-written YAML book lists. Lists are split in Spark first, so a syntax error affects only one entry."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions import text
from shelfwright.operators.isbns import with_isbn_columns
from shelfwright.operators.shelves import resolve_locations
from shelfwright.schemas import FLAG, INT, LONG, TEXT, build_schema

try:
    import yaml
except ImportError:
    yaml = None

# Maps YAML entry keys to output column names.
ENTRY_COLUMNS = {
    "author": "author",
    "title": "title",
    "year": "year",
    "isbn": "isbn",
    "location": "shelf_label",
    "frontpage": "frontpage",
    "description": "description",
    "url": "url",
}


def read_manual_entries(book_lists: DataFrame, shelves: DataFrame) -> DataFrame:
    """Return one row per entry with its string values, its `location` and, if invalid, its `error` and `raw` text."""
    # Prepend a newline so that any text before the first entry is always at index 0.
    split_expr = (
        r"posexplode(split(concat('\n', content), '(?<=\n)(?=- )')) AS (entry_no, raw)"
    )
    entries = (
        book_lists.selectExpr("list_id", split_expr)
        .filter("entry_no > 0")
        .hint("rebalance")
    )
    error = (
        F.when(F.expr("NOT is_mapping"), "syntax")
        .when(text.is_empty("title"), "no_title")
        .when(F.isnull("location"), "bad_shelf")
        .when(~text.is_year("year"), "bad_year")
    )
    validated = resolve_locations(_parse_entries(entries), shelves).withColumn(
        "error", error
    )
    return validated.withColumn("raw", F.expr("nvl2(error, raw, NULL)")).drop(
        "is_mapping"
    )


def to_manual_records(entries: DataFrame) -> DataFrame:
    """Convert valid entries to book records, keyed by `list_id` and `entry_no`."""
    records = entries.filter("error IS NULL").selectExpr(
        "list_id",
        "entry_no",
        "isbn AS typed_isbn",
        "title",
        "author AS authors",
        "year AS publish_date",
        "frontpage AS openlibrary_medcover_url",
        "url AS openlibrary_preview_url",
        "description",
        "location",
    )
    return with_isbn_columns(records.fillna(""), "typed_isbn").drop("typed_isbn")


def _parse_entries(entries: DataFrame) -> DataFrame:
    if yaml is None:
        raise ImportError("Reading hand-written lists needs PyYAML.")

    def parse_mapping(raw: str) -> dict[str, str | None] | None:
        """Parse an entry without type coercion. Return None unless it is a single flat mapping."""
        try:
            events = list(
                yaml.parse(raw, getattr(yaml, "CBaseLoader", yaml.BaseLoader))
            )
        except yaml.YAMLError:
            return None
        # The stream, document, sequence and mapping each emit a start event and an end event.
        if not isinstance(events[3], yaml.MappingStartEvent):
            return None
        scalars, anchors = [], {}
        for event in events[4:-4]:
            scalar = (
                anchors.get(event.anchor)
                if isinstance(event, yaml.AliasEvent)
                else event
            )
            if not isinstance(scalar, yaml.ScalarEvent):
                return None
            anchors[scalar.anchor] = scalar
            scalars.append(scalar)
        return {
            key.value: (
                None if not value.style and value.value in ("", "~") else value.value
            )
            for key, value in zip(scalars[::2], scalars[1::2])
        }

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mappings = [parse_mapping(raw) for raw in batch["raw"].to_pylist()]
            batch = batch.append_column(
                "is_mapping", pa.array([mapping is not None for mapping in mappings])
            )
            for key, column in ENTRY_COLUMNS.items():
                values = [(mapping or {}).get(key) for mapping in mappings]
                batch = batch.append_column(column, pa.array(values, batch["raw"].type))
            yield batch

    column_types = dict.fromkeys(ENTRY_COLUMNS.values(), TEXT)
    return entries.mapInArrow(
        parse_batches,
        build_schema(
            list_id=LONG, entry_no=INT, raw=TEXT, is_mapping=FLAG, **column_types
        ),
    )
