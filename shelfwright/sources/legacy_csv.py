"""Lossless reading and writing of CSV exports from the legacy database.

The dialect is RFC 4180 in UTF-8: quotes are escaped by doubling, backslashes are literal, text is not trimmed, an empty
field is null and a quoted empty field is ''. The readers also accept blank lines, spaces around a key, and quotes in a
field that is not fully quoted, as in `The 12" rope`. The same grammar applies regardless of file size.

Desktop databases export using their locale settings, which in Denmark means semicolons, CRLF and Windows-1252. The
readers therefore accept `line_end`, `separator` and `encoding`, so files need no prior conversion on a single machine.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.primitives.frames import evaluate_once
from shelfwright.schemas import INPUT_TABLES
from shelfwright.sources import csv_records

# The column headers of the legacy database, in the order of each table's declared schema.
HEADERS = {
    "legacy_editions": (
        "edition_key",
        "Titel",
        "ISBN-nr",
        "Forlag",
        "Årstal",
        "Sideantal",
    ),
    "legacy_titles": (
        "title_key",
        "Titel",
        "Forfatter",
        "Sprog",
        "Beskrivelse",
        "Land",
    ),
}

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_export(df: DataFrame, table: str, path: str) -> None:
    """Export `legacy_editions` or `legacy_titles` as CSV to a new folder."""
    df.select(*INPUT_TABLES[table].fieldNames()).toDF(*HEADERS[table]).write.options(
        **_CSV_OPTIONS
    ).csv(path)


def read_export(
    spark: SparkSession,
    table: str,
    path: str,
    line_end: str = "\n",
    separator: str = ",",
    encoding: str = "utf-8",
) -> DataFrame:
    """Read an export using the table's declared column names. A header mismatch or malformed row fails the load."""
    error = F.format_string("Broken row (%s)", "reason")
    is_valid = csv_records.raise_if_invalid(F.lit(True), F.isnull("reason"), error)
    validated = validate_export(spark, table, path, line_end, separator, encoding)
    return validated.filter(is_valid).select(*INPUT_TABLES[table].fieldNames())


def validate_export(
    spark: SparkSession,
    table: str,
    path: str,
    line_end: str = "\n",
    separator: str = ",",
    encoding: str = "utf-8",
) -> DataFrame:
    """Return every export row with its `file` and `line`. Only a header mismatch or unclosed quote fails the load.

    Malformed rows have their `raw` text and a `reason`: 'bad_encoding', 'bad_quoting', 'wrong_field_count' or 'bad_key'.
    """
    key_column, *text_columns = INPUT_TABLES[table].fieldNames()
    text, is_decodable = csv_records.decode(F.col("record"), encoding)
    records = csv_records.read_records(spark, path, line_end, separator)
    record, values = F.col("text"), F.col("values")
    decoded = evaluate_once(records, text=text, is_decodable=is_decodable)
    parsed = evaluate_once(decoded, values=csv_records.parse_fields(record, separator))
    matches_header = F.transform(values, F.lower) == F.lit(
        [header.lower() for header in HEADERS[table]]
    )
    is_data_row = ~F.col("is_header")
    parsed_key = F.get(values, 0).try_cast("bigint")
    reason = (
        F.when(~F.col("is_decodable"), "bad_encoding")
        .when(~csv_records.has_valid_quoting(record, separator), "bad_quoting")
        .when(F.size(values) != len(HEADERS[table]), "wrong_field_count")
        .when(F.get(values, 0).isNotNull() & parsed_key.isNull(), "bad_key")
    )
    data_rows = parsed.filter(
        csv_records.raise_if_invalid(
            is_data_row, is_data_row | matches_header, F.lit("Wrong header")
        )
    )
    return evaluate_once(data_rows, reason=reason).select(
        parsed_key.alias(key_column),
        *(
            F.get(values, index).alias(name)
            for index, name in enumerate(text_columns, 1)
        ),
        "file",
        "line",
        "reason",
        F.when(F.isnotnull("reason"), record).alias("raw"),
    )
