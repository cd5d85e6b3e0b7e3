"""ISBN cleaning, validation and conversion according to ISO 2108.

These functions take column names and reference each argument several times, so pass a precomputed column
rather than an expensive expression.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISBN_PATTERN = r"r'\A(?:[0-9]{13}|[0-9]{9}[0-9X])\z'"


def clean(raw: str) -> Column:
    """Strip all but digits and X from a raw ISBN. Return '' if the result is not in ISBN-10 or ISBN-13 format."""
    return F.expr(_clean_sql(raw))


def to_isbn13(cleaned: str) -> Column:
    """Convert a cleaned ISBN of either type to ISBN-13, or null if it is invalid."""
    return F.expr(_isbn13_sql(cleaned))


def clean_array(raw_isbns: str) -> Column:
    """Apply `clean` to each element of an array of raw ISBNs."""
    return F.expr(f"transform({raw_isbns}, raw -> {_clean_sql('raw')})")


def to_isbn13_array(raw_isbns: str) -> Column:
    """Convert an array of raw ISBNs to ISBN-13, with null for each invalid element."""
    cleaned = f"transform({raw_isbns}, raw -> {_clean_sql('raw')})"
    return F.expr(f"transform({cleaned}, code -> {_isbn13_sql('code')})")


def classify(cleaned: str, isbn13: str) -> Column:
    """Classify a cleaned ISBN as 'isbn_10', 'isbn_13' or 'invalid', given its ISBN-13 form."""
    return F.expr(
        f"if({isbn13} IS NULL, 'invalid', if(length({cleaned}) = 10, 'isbn_10', 'isbn_13'))"
    )


def split_by_type(cleaned: str, isbn13: str) -> dict[str, Column]:
    """Return `isbn_10` and `isbn_13` columns, each holding the cleaned ISBN if valid for that type, otherwise ''."""
    return {
        f"isbn_{size}": F.expr(
            f"if({isbn13} IS NOT NULL AND length({cleaned}) = {size}, {cleaned}, '')"
        )
        for size in (10, 13)
    }


def single_typo_variants(cleaned: str) -> Column:
    """Generate all single-character substitutions and adjacent transpositions of a non-empty ISBN."""
    return F.expr(f"""
        array_distinct(flatten(transform(sequence(1, length({cleaned})), i -> array_append(
            transform(split('0123456789X', ''), digit -> overlay({cleaned}, digit, i)),
            overlay({cleaned}, reverse(substr({cleaned}, i, 2)), i)))))
    """)


def _clean_sql(raw: str) -> str:
    """Build the cleaning SQL, with a fast path because most values, including all scans, are already clean."""
    stripped = (
        f"replace(regexp_replace(coalesce({raw}, ''), '[^0-9Xx]+', ''), 'x', 'X')"
    )
    return f"if({raw} RLIKE {_ISBN_PATTERN}, {raw}, regexp_extract({stripped}, {_ISBN_PATTERN}, 0))"


def _isbn13_sql(isbn: str) -> str:
    prefix = f"concat('978', left({isbn}, 9))"
    check_digit = f"pmod(-{_ean_checksum_sql(f'concat({prefix}, 0)')}, 10)"
    return f"""CASE length({isbn})
        WHEN 13 THEN if(left({isbn}, 3) IN ('978', '979') AND {_ean_checksum_sql(isbn)} % 10 = 0, {isbn}, NULL)
        WHEN 10 THEN if({isbn} <> '0000000000' AND {_is_isbn10_sql(isbn)}, concat({prefix}, {check_digit}), NULL)
    END"""


# Parsing the digits as a base-b number weights the k-th digit from the right by b^k. Each checksum combines two
# such conversions, which is several times faster than extracting the digits one by one.


def _ean_checksum_sql(digits: str) -> str:
    """Build the EAN-13 checksum SQL. Modulo 10, 2 * 11^k - 19^k yields the weights 1, 3, 1, 3 and so on."""
    return f"(2 * {_parse_base_sql(digits, 11)} - {_parse_base_sql(digits, 19)})"


def _is_isbn10_sql(isbn: str) -> str:
    """Build the SQL predicate that validates an ISBN-10 checksum.

    Modulo 11 * 11, 10 * 12^k + 23^k yields 11 times the weights 1, 2, 3 and so on. X becomes A, the digit for ten.
    """
    digits = f"replace({isbn}, 'X', 'A')"
    return f"(10 * {_parse_base_sql(digits, 12)} + {_parse_base_sql(digits, 23)}) % 121 = 0"


def _parse_base_sql(digits: str, base: int) -> str:
    return f"bigint(conv({digits}, {base}, 10))"
