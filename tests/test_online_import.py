"""Tests for the online import, using a fake service with no network access."""

import json
import math
import re

from shelfwright.jobs.online import fetch_and_import, get_last_import_outcomes
from shelfwright.sources.catalog import Catalog
from tests.support import (
    SHELVES,
    edition,
    isbn10,
    make_openlibrary_hit,
    rows,
    title_row,
)


def make_library_service(log_path, failing_calls):
    """Build a fake service that logs each call's short name to a file and times out on those in `failing_calls`."""

    def make_book_body(key, title, olid):
        return {key: {"title": title, "identifiers": {"openlibrary": [olid]}}}

    bodies = {
        "search Sne": {
            "docs": [{"key": "/works/OL1W", "title": "Found under another title"}]
        },
        "search Hagl": {"docs": [{"key": "/works/OL2W"}]},
        "search Dis": {"docs": [{"key": "/authors/OL9A"}]},
        "editions OL1W": {
            "entries": [{"key": f"/books/OL{number}M"} for number in (1, 2, 1)]
        },
        "editions OL2W": {"entries": []},
        "openlibrary OL1M": make_book_body("OLID:OL1M", "Snow", "OL1M"),
        "openlibrary OL2M": {"OLID:OL2M": {"identifiers": {}}},
        f"openlibrary {isbn10(2)}": make_book_body(f"ISBN:{isbn10(2)}", "Ice", "OL7M"),
        f"openlibrary {isbn10(3)}": make_book_body(f"ISBN:{isbn10(3)}", "Ice", "OL8M"),
    }

    def call(provider, path):
        endpoint = {"search": "search", "works/": "editions"}.get(path[1:7], provider)
        call_name = f"{endpoint} {re.search(r'(?:title=|works/|:)(\w+)', path)[1]}"
        with open(log_path, "a") as log_file:
            log_file.write(f"{call_name}\n")
        if call_name in failing_calls:
            raise TimeoutError("timed out")
        return 200, json.dumps(bodies.get(call_name, {"docs": []})), None

    return call


def test_records_with_failed_calls_are_deferred_and_retried_on_next_run(
    spark, tables, folder, tmp_path
):
    titles = ["Stored", "Is", "Sne", "Regn", "Hagl", "Dis"]
    edition_rows = [
        ("Stored", isbn10(1)),
        *(("Is", isbn10(number)) for number in (2, 3, 3)),
        *zip(["Sne", *titles[2:]]),
    ]
    data_dir = tables(
        shelves=SHELVES,
        books=[{"id": 10, "isbn": isbn10(1)}],
        legacy_titles=[title_row(key, title) for key, title in enumerate(titles)],
        legacy_editions=[edition(key, *row) for key, row in enumerate(edition_rows)],
        provider_responses=[
            make_openlibrary_hit(1, isbn10(3), title="Never fetched by this job")
        ],
    )

    def run_import(run_name, failing_calls):
        log_path = tmp_path / run_name
        log_path.touch()
        service = make_library_service(log_path, failing_calls)
        catalog = fetch_and_import(
            spark,
            data_dir,
            folder("catalog"),
            service=service,
            calls_per_second=math.inf,
        )
        outcomes = rows(
            get_last_import_outcomes(catalog),
            "edition_key",
            "lookups",
            "outcome",
            "id",
            "olid",
            "title",
        )
        return outcomes, sorted(log_path.read_text().splitlines())

    failing_calls = ["editions OL2W", f"google {isbn10(2)}", "search Regn"]
    outcomes, calls = run_import("first", failing_calls)
    assert outcomes == [
        (1, 2, "deferred", None, None, None),
        (2, 2, "inserted", 11, "OL8M", "Ice"),
        (3, 2, "known", None, None, None),
        (4, 2, "inserted", 12, "OL1M", "Snow"),
        (5, 2, "duplicate", None, None, None),
        (6, 0, "deferred", None, None, None),
        (7, 0, "deferred", None, None, None),
        (8, 0, "inserted", 13, "", "Dis"),
    ]
    assert len(calls) == len(set(calls)) == 12 and not any(
        isbn10(1) in call for call in calls
    )
    rejects_df = Catalog(spark, folder("catalog")).rejects()
    assert rows(rejects_df, "stage", "reason") == [
        ("response", "no_title"),
        ("work", "bad_olid"),
    ]

    outcomes, calls = run_import("second", failing_calls[-1:])
    assert calls == failing_calls
    assert [(key, outcome, book_id) for key, _, outcome, book_id, *_ in outcomes] == [
        (1, "duplicate", None),
        (4, "duplicate", None),
        (5, "duplicate", None),
        (6, "deferred", None),
        (7, "inserted", 14),
    ]
    assert rows(Catalog(spark, folder("catalog"), version=1).books(), "id") == [(10,)]
