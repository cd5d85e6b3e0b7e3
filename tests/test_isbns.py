import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwright.jobs import catalog as jobs
from shelfwright.operators import isbns
from shelfwright.sources.catalog import BOOKS
from tests.support import to_multiset, isbn10, isbn13, rows


def classify_values(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "number int, raw string")
    return [
        row[1:]
        for row in rows(
            isbns.classify_isbns(df, "raw"), "number", "isbn", "kind", "isbn13"
        )
    ]


def reference_classify_isbn(raw):
    code = re.sub("[^0-9xX]", "", raw).upper()
    if not re.fullmatch("[0-9]{9}[0-9X]|[0-9]{13}", code):
        return "", "invalid", None
    digits = ["0123456789X".index(char) for char in code]
    if (
        len(code) == 10
        and any(digits)
        and sum((10 - i) * digit for i, digit in enumerate(digits)) % 11 == 0
    ):
        isbn13_body = [9, 7, 8, *digits[:9]]
        return (
            code,
            "isbn_10",
            f"978{code[:9]}{-(sum(isbn13_body[::2]) + 3 * sum(isbn13_body[1::2])) % 10}",
        )
    if (
        len(code) == 13
        and code[:3] in ("978", "979")
        and (sum(digits[::2]) + 3 * sum(digits[1::2])) % 10 == 0
    ):
        return code, "isbn_13", code
    return code, "invalid", None


def test_classifies_known_examples(spark):
    examples = {
        "0-306-40615-2": ("0306406152", "isbn_10", "9780306406157"),
        "ISBN 080442957x\n": ("080442957X", "isbn_10", "9780804429573"),
        "978-0-306-40615-7": ("9780306406157", "isbn_13", "9780306406157"),
        "9780306406157\n": ("9780306406157", "isbn_13", "9780306406157"),
        "9791090636071": ("9791090636071", "isbn_13", "9791090636071"),
        "9999999999": ("9999999999", "isbn_10", "9789999999991"),
        "0306406153": ("0306406153", "invalid", None),
        "4006381333931": ("4006381333931", "invalid", None),
        "0000000000": ("0000000000", "invalid", None),
        "12X4567890": ("", "invalid", None),
        "٠٣٠٦٤٠٦١٥٢": ("", "invalid", None),
        None: ("", "invalid", None),
    }
    assert classify_values(spark, examples) == list(examples.values())


@settings(max_examples=6, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 10**9 - 1), min_size=40, max_size=40),
    st.lists(st.text(max_size=20)),
)
def test_checksums_match_reference_implementation(spark, bodies, random_strings):
    values = [
        f"{prefix}{body:09d}{check_digit}"
        for body in bodies
        for prefix in ("", "978", "979")
        for check_digit in "0123456789x"
    ]
    assert classify_values(spark, values + random_strings) == [
        reference_classify_isbn(value) for value in values + random_strings
    ]


@pytest.fixture
def gappy_catalog(spark, tables, folder):
    books = [
        {"id": 1, "isbn": "0-306-40615-2", "title": "Kept as it is"},
        {"id": 2, "isbn": isbn13(2), "isbn_10": ""},
        {
            "id": 3,
            "isbn_10": f"{isbn10(3)}; 0306406153; {isbn10(4)}; {isbn10(3)}",
            "isbn_13": "",
        },
        {"id": 4, "isbn": "n/a"},
        {"id": 5, "isbn": isbn10(5), "isbn_10": "junk", "isbn_13": "junk"},
    ]
    return jobs.adopt_catalog(spark, tables(books=books), folder("catalog")).root


def test_backfill_fills_only_missing_isbns_and_reports_invalid_values(
    spark, gappy_catalog
):
    catalog = jobs.backfill_isbns(spark, gappy_catalog)
    assert rows(catalog.books(), "id", "isbn_10", "isbn_13", "title") == [
        (1, "0-306-40615-2", "9780306406157", "Kept as it is"),
        (2, "", isbn13(2), None),
        (
            3,
            f"{isbn10(3)}; 0306406153; {isbn10(4)}; {isbn10(3)}",
            f"{isbn13(3)}; {isbn13(4)}; {isbn13(3)}",
            None,
        ),
        (4, None, None, None),
        (5, "junk", "junk", None),
    ]
    assert rows(catalog.read(jobs.INVALID_ISBNS)) == [
        (3, "isbn_13", "0306406153"),
        (4, "isbn_10", "n/a"),
        (4, "isbn_13", "n/a"),
    ]


def test_backfill_passes_can_run_separately_and_are_idempotent(spark, gappy_catalog):
    jobs.backfill_isbns(spark, gappy_catalog, isbn13=False)
    backfilled = jobs.backfill_isbns(spark, gappy_catalog, isbn10=False)
    rerun = jobs.backfill_isbns(spark, gappy_catalog)
    assert to_multiset(rerun.books()) == to_multiset(backfilled.books())
    assert rerun.last_written(BOOKS).filter("changed").isEmpty()
