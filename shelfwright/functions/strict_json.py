"""Strict JSON parsing that rejects non-standard input."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'flaw')"
_TOKEN = f"t{secrets.token_hex(8)}"


def parse(column: str, schema: str = "string", example: str = '"%s"') -> Column:
    """Parse a column into a one-element array, or null unless it holds exactly one JSON value matching `schema`.

    The schema `string` accepts any value. `example` must match `schema` and have a `%s` placeholder inside a string.

    Spark ignores trailing content after the first JSON value. To detect it, the input is wrapped in a two-element
    array with the example as a sentinel, which must be parsed as the second element. The array's key and the sentinel
    contain a random token, so input that closes the array early cannot forge the sentinel or reopen the array.
    """
    envelope = f"""concat('{{"{_TOKEN}":[', {column}, ',{example % _TOKEN}]}}')"""
    items = f"parsed.{_TOKEN}"
    is_valid = f"parsed.flaw IS NULL AND size({items}) = 2 AND contains(string(get({items}, 1)), '{_TOKEN}')"
    return F.expr(f"""transform(
        array(from_json({envelope}, '{_TOKEN} array<{schema}>, flaw string', {_OPTIONS})),
        parsed -> if({is_valid}, slice({items}, 1, 1), NULL))[0]""")
