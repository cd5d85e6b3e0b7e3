"""Test data builders and result comparison helpers. All books, names and numbers are synthetic."""

import json
import unicodedata
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shelfwright.codes import STANDARD_CODES
from shelfwright.plans.specification import load_spec_sql
from shelfwright.schemas import INPUT_TABLES

GUIDE_CATEGORY = STANDARD_CODES.guide_category
START_TIME = datetime(2024, 3, 1, tzinfo=UTC)
SHELVES = [
    {"id": shelf_id, "label_name": label, "full_name": name}
    for shelf_id, (label, name) in enumerate(STANDARD_CODES.standard_shelves, 1)
]
SHELF_IDS = {shelf["label_name"]: shelf["id"] for shelf in SHELVES}


def isbn10(number):
    body = f"87{number:07d}"
    return (
        body
        + "0123456789X"[
            sum(weight * int(digit) for weight, digit in enumerate(body, 1)) % 11
        ]
    )


def isbn13(number):
    body = f"97887{number:07d}"
    return body + str(
        -sum(int(digit) * (3 if i % 2 else 1) for i, digit in enumerate(body)) % 10
    )


def edition(key, title, isbn=None, **others):
    return {"edition_key": key, "titel": title, "isbn_nr": isbn, **others}


def title_row(key, title, author="Berg, Ida", category="Fiktion", **others):
    return {
        "title_key": key,
        "titel": title,
        "forfatter": author,
        "beskrivelse": category,
        **others,
    }


def response(number, provider, key, body, key_type="ISBN", status=200, minute=None):
    return {
        "response_id": number,
        "provider": provider,
        "key_type": key_type,
        "lookup_key": key,
        "fetched_at": START_TIME
        + timedelta(minutes=number if minute is None else minute),
        "status": status,
        "body": body,
    }


def make_openlibrary_hit(number, key, key_type="ISBN", **record):
    body = json.dumps({f"{key_type.upper()}:{key}": {"identifiers": {}, **record}})
    return response(number, "openlibrary", key, body, key_type)


def make_google_hit(number, key, **record):
    body = json.dumps(
        {"items": [{"volumeInfo": {"industryIdentifiers": [], **record}}]}
    )
    return response(number, "google", key, body)


def make_scan_event(seq, line, answer=None, shelf=None, session=1, feed="serial"):
    return {
        "seq": seq,
        "session_id": session,
        "scanned_at": START_TIME + timedelta(minutes=seq),
        "feed": feed,
        "payload": line if isinstance(line, bytes) else f"{line}\r\n".encode(),
        "answer": answer,
        "shelf": shelf,
    }


def write_table(path, name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[name])), path
    )


def write_tables(folder, **rows_by_table):
    for name in INPUT_TABLES:
        write_table(Path(folder) / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(folder)


def read_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(sql, data_dir):
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def run_reference_sql(name, data_dir):
    """Run the named reference SQL file in DuckDB against the tables in `data_dir`."""
    return run_sql(load_spec_sql(name), data_dir)


def to_multiset(table):
    """Return the rows of a DataFrame or Arrow table as a Counter, normalized for comparison across engines."""

    def normalize_value(value):
        if isinstance(value, float):
            return f"{value:.9f}"
        return tuple(value) if isinstance(value, list) else value

    table = table if isinstance(table, pa.Table) else table.toArrow()
    return Counter(
        zip(*(map(normalize_value, column.to_pylist()) for column in table.columns))
    )


def rows(df, *columns):
    """Collect a DataFrame's rows as tuples, sorted by all selected columns."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def normalize_search_text(text):
    def is_letter_or_digit(character):
        return unicodedata.category(character) in ("Lu", "Ll", "Lt", "Lm", "Lo", "Nd")

    return " ".join(
        "".join(
            char if is_letter_or_digit(char) else " " for char in (text or "").lower()
        ).split()
    )


def trigram_set(text):
    return {text[i : i + 3] for i in range(len(text) - 2)}


def jaccard(left, right):
    intersection_size = len(left & right)
    return (
        intersection_size / (len(left) + len(right) - intersection_size)
        if intersection_size
        else 0.0
    )


@contextmanager
def settings(spark, values):
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
