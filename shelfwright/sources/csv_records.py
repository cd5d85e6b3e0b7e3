"""Parallel reader for CSV files with multiline values.

Spark's built-in reader processes each multiline file in a single task. This module reads each split as lines, and a
line break ends a record unless it is inside a quoted value. Only a quote at the start of a field opens a quoted value,
so counting quotes is not enough. Instead, each line's ending quote state (inside or outside) is computed for both
possible starting states. These transitions are composed within a split by a window, and across a file by a window over
one summary row per split. The result is therefore independent of file size and split boundaries.
"""

import codecs

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.primitives.scratch import materialize

# Fail the load if a quote is still open after this many lines, before the rest of the file is collected in one task.
MAX_RECORD_LINES = 100_000

# In these patterns, a comma is a placeholder for the file's separator.
_OPEN_QUOTE_PATTERN = '"(?:[^"]++|"")*+'
_FIELD_PATTERN = f'(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+'
_ENDS_IN_QUOTES_PATTERN = rf"\A(?:{_FIELD_PATTERN},)*+{_OPEN_QUOTE_PATTERN}\z"
# Text may follow a closing quote only in a single-line field. Otherwise, a stray quote has merged several records.
_VALID_FIELD_PATTERN = (
    rf'(?:{_OPEN_QUOTE_PATTERN}"(?![^,])|(?:"(?:[^"\r\n]++|"")*+"|(?!"))[^,]*+)'
)
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_QUOTE_STATES = ("outside", "inside")


def read_records(
    spark: SparkSession, path: str, line_end: str = "\n", separator: str = ","
) -> DataFrame:
    """Return `(file, line, is_header, record)` for each non-blank record. `line` is its 1-based starting line."""
    lines = materialize(
        _read_split_lines(spark.read.text(path, lineSep=line_end), separator)
    )
    resolved_lines = lines.join(
        _compute_split_start_states(lines), ["file", "split"]
    ).selectExpr(
        "file",
        "value",
        "header_line",
        "lines_before + line AS own_line",
        "coalesce(lines_before + if(inside, begun_if_inside, begun_if_outside), carried_line) AS line",
        "if(inside, ends_inside_if_inside, ends_inside_if_outside) AS goes_on",
    )
    record_keys = ["file", "line", F.expr("line = header_line AS is_header")]
    is_single_line = F.expr("own_line = line AND NOT goes_on")
    line_text = raise_if_invalid(
        F.col("value"),
        F.expr(f"own_line - line < {MAX_RECORD_LINES}"),
        F.lit("Unclosed quote"),
    )
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("own_line", line_text.alias("value")))
    )
    multiline_records = (
        resolved_lines.filter(~is_single_line)
        .groupBy(*record_keys)
        .agg(F.array_join(sorted_lines["value"], line_end).alias("record"))
    )
    return multiline_records.union(
        resolved_lines.filter(is_single_line)
        .filter("value <> ''")
        .select(*record_keys, "value")
    )


def decode(record: Column, encoding: str) -> tuple[Column, Column]:
    """Return a record's decoded text and whether all its bytes are valid. Invalid bytes are replaced with U+FFFD.

    The encoding must be UTF-8 or an ASCII-compatible code page, so that a line end or quote is one byte in any split.
    """
    if codecs.lookup(encoding).name.startswith("utf-8"):
        return F.make_valid_utf8(record), F.is_valid_utf8(record)
    latin1, code_page = (
        bytes(range(256)).decode(name, "replace") for name in ("latin-1", encoding)
    )
    if len(code_page) != len(latin1) or code_page[:128] != latin1[:128]:
        raise ValueError(
            f"{encoding} is neither UTF-8 nor an extension of ASCII with one byte per character."
        )
    text = F.translate(
        F.decode(record.cast("binary"), "ISO-8859-1"), latin1[128:], code_page[128:]
    )
    return text, ~text.contains("\ufffd")


def parse_fields(record: Column, separator: str = ",") -> Column:
    """Parse a record into an array of values. Empty fields become null; other fields are unchanged unless fully quoted."""

    def parse_field(field: Column) -> Column:
        unquoted = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(
            field.startswith('"') & field.rlike(rf'\A{_OPEN_QUOTE_PATTERN}"\z'),
            unquoted,
        ).when(field != "", field)

    field_pattern = F.lit(_substitute_separator(separator, rf"\G({_FIELD_PATTERN}),"))
    return F.transform(
        F.regexp_extract_all(F.concat(record, F.lit(separator)), field_pattern, 1),
        parse_field,
    )


def has_valid_quoting(record: Column, separator: str = ",") -> Column:
    """Check that every quoted field is closed, and that no text follows the closing quote of a multiline field."""
    return ~record.contains('"') | record.rlike(
        _substitute_separator(
            separator, rf"\A{_VALID_FIELD_PATTERN}(?:,{_VALID_FIELD_PATTERN})*+\z"
        )
    )


def raise_if_invalid(result: Column, is_sound: Column, error: Column) -> Column:
    """Return `result` if `is_sound` is true; otherwise raise `error` with the row's `file` and `line`."""
    message = F.format_string("%s at line %d of %s", error, "line", "file")
    return F.when(is_sound, result).otherwise(F.raise_error(message))


def _substitute_separator(separator: str, pattern: str) -> str:
    if len(separator) != 1 or not separator.isascii() or separator in '"\r\n':
        raise ValueError(
            "The separator must be one ASCII character other than a quote or a line end."
        )
    return pattern.replace(",", rf"\x{ord(separator):02x}")


def _read_split_lines(text: DataFrame, separator: str) -> DataFrame:
    """Number the lines in each split and compute their parser state for both starting quote states of the split.

    The state is whether the line ends inside quotes and, if its record starts in this split, on which line.
    """
    value = F.col("value")
    has_quote = F.col("value").contains('"')
    ends_inside_pattern = _substitute_separator(separator, _ENDS_IN_QUOTES_PATTERN)
    lines = text.select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("turn"),
        (has_quote & value.rlike(ends_inside_pattern)).alias("opens"),
        (~has_quote | F.concat(F.lit('"'), value).rlike(ends_inside_pattern)).alias(
            "stays_open"
        ),
    )
    split_window = "PARTITION BY file, split ORDER BY turn"
    lines = _with_start_quote_states(
        lines.selectExpr("*", f"row_number() OVER ({split_window}) AS line"),
        split_window,
    )
    end_state_exprs = (
        f"if(inside_if_{state}, stays_open, opens) AS ends_inside_if_{state}"
        for state in _QUOTE_STATES
    )
    start_line_exprs = (
        f"max(if(inside_if_{state}, NULL, line)) OVER ({split_window}) AS begun_if_{state}"
        for state in _QUOTE_STATES
    )
    return lines.selectExpr(
        "file", "split", "line", "value", *end_state_exprs, *start_line_exprs
    )


def _compute_split_start_states(lines: DataFrame) -> DataFrame:
    """Return each split's starting quote state, line offset, and the start lines of the preceding record and header."""
    agg_exprs = [
        "count(*) AS lines",
        "min(line) FILTER (WHERE value <> '') AS first_filled",
        "max_by(ends_inside_if_outside, line) AS opens",
        "max_by(ends_inside_if_inside, line) AS stays_open",
        *(f"max(begun_if_{state}) AS begun_if_{state}" for state in _QUOTE_STATES),
    ]
    file_window = "PARTITION BY file ORDER BY split"
    splits = _with_start_quote_states(
        lines.groupBy("file", "split").agg(*map(F.expr, agg_exprs)), file_window
    )
    with_offsets = splits.selectExpr(
        "*",
        "inside_if_outside AS inside",
        f"sum(lines) OVER ({file_window}) - lines lines_before",
    )
    return with_offsets.selectExpr(
        "file",
        "split",
        "inside",
        "lines_before",
        f"max(lines_before + if(inside, begun_if_inside, begun_if_outside)) OVER ({file_window} {_PRECEDING_ROWS_FRAME}) carried_line",
        "min(lines_before + first_filled) OVER (PARTITION BY file) AS header_line",
    )


def _with_start_quote_states(segments: DataFrame, window: str) -> DataFrame:
    """Add whether each segment (line or split) starts inside quotes, for both initial states of its window partition.

    `opens` and `stays_open` say whether a segment ends inside quotes when it starts outside and inside, respectively.
    Each segment therefore preserves the state, toggles it, or sets it unconditionally. The starting state is the last
    one set, with all subsequent toggles applied.
    """
    over_preceding = f"OVER ({window} {_PRECEDING_ROWS_FRAME})"
    with_parity = segments.selectExpr(
        "*", f"count_if(opens AND NOT stays_open) {over_preceding} % 2 = 1 AS flipped"
    )
    anchor_expr = "if(opens = stays_open, opens <> flipped, NULL)"
    with_anchor = with_parity.selectExpr(
        "*", f"last({anchor_expr}, true) {over_preceding} AS anchor"
    )
    start_state_exprs = (
        f"coalesce(anchor, {state == 'inside'}) <> flipped AS inside_if_{state}"
        for state in _QUOTE_STATES
    )
    return with_anchor.selectExpr("*", *start_state_exprs)
