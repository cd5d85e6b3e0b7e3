"""Tests comparing named queries on small synthetic inputs with hand-computed results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from typing import NamedTuple

import pytest

from shelfwright.plans.directory import discover_queries
from tests.support import (
    GUIDE_CATEGORY,
    START_TIME,
    edition,
    make_google_hit,
    isbn10,
    isbn13,
    make_openlibrary_hit,
    response,
    make_scan_event,
    title_row,
    write_tables,
)


class Example(NamedTuple):
    tables: dict
    expected: list
    columns: tuple = ("*",)


def timestamp_at(minute):
    return START_TIME + timedelta(minutes=minute)


def listed(work_olid, pos, edition_olid, **details):
    return {
        "work_olid": work_olid,
        "pos": pos,
        "edition_olid": edition_olid,
        "edition": details or None,
    }


def edit(edit_id, book_id, location):
    return {
        "edit_id": edit_id,
        "book_id": book_id,
        "location": location,
        "edited_at": timestamp_at(edit_id),
    }


def make_google_isbn_hit(response_id, lookup_key, *isbns):
    identifiers = [{"type": f"ISBN_{len(isbn)}", "identifier": isbn} for isbn in isbns]
    return make_google_hit(
        response_id, lookup_key, title="Is", industryIdentifiers=identifiers
    )


SHELVES = [
    {"id": shelf_id, "label_name": label}
    for shelf_id, label in enumerate(["3", "2.1", "2.10", "2.21"], 1)
]

LOOKUP_TABLES = {
    "legacy_titles": [
        title_row(1, "Is"),
        title_row(2, "Sne", None),
        title_row(3, "Ny", None),
    ],
    "legacy_editions": [
        edition(1, "Is", isbn10(1)),
        edition(2, "Sne"),
        edition(3, "Ny"),
        edition(4, "Ny", isbn10(1)),
    ],
    "books": [
        {"id": 5, "title": "is", "isbn": isbn10(1)},
        {"id": 6, "title": "Is", "authors": "Ida Berg", "isbn": isbn10(1)},
        {"id": 7, "title": "Sne", "isbn": ""},
        {"id": 8, "title": "Sne", "authors": ""},
        {"id": 9, "authors": "Ida Berg"},
    ],
}

ENRICHMENT_TABLES = {
    "legacy_titles": [title_row(1, "Is", sprog="Dansk"), title_row(2, "Sne")],
    "legacy_editions": [
        edition(1, "Is", isbn10(1), forlag="Gammel", aarstal="1975"),
        edition(2, "Is", isbn10(2)),
        edition(3, "Is"),
        edition(4, "Is", isbn10(4)),
        edition(5, "Sne"),
    ],
    "books": [
        {"id": 1, "isbn": isbn10(1), "title": " ", "lccn": "77"},
        {"id": 2, "isbn": isbn10(2), "olid": "OL0M", "lccn": "66; 77", "authors": ""},
        {"id": 3, "isbn": "", "publisher": ""},
    ],
    "provider_responses": [
        make_openlibrary_hit(
            1,
            isbn10(1),
            title="IS!",
            publish_date="May 1976",
            identifiers={"openlibrary": ["OL1M"]},
        ),
        make_google_hit(2, isbn10(1), title="Is", publisher="Fjeld"),
        make_google_hit(3, isbn10(2), title="Ice", authors=["Ida Berg"]),
        make_openlibrary_hit(4, "77", "lccn", title="By number"),
    ],
}

EDITION_TABLES = {
    "work_editions": [
        *[
            listed(
                "A",
                0,
                "OL1M",
                title="Is : ø",
                subtitle="N : S",
                publish_date="ca. 1962",
                publishers=["P", "P"],
            )
        ]
        * 2,
        listed(
            "A",
            2,
            "OL2M",
            subtitle="Sub",
            publish_date="199",
            authors=[{"name": "Bo"}, {}, None, {"name": "Ida"}],
        ),
        listed("B", 0, "OL2M"),
    ],
    "works": [{"work_olid": "A", "title": "Is"}],
    "books": [
        {"id": 4, "olid": "OL2M; OL2M"},
        {"id": 3, "olid": "OL9M; OL2M", "in_lib": 0},
        {"id": 2, "olid": "ol1m"},
    ],
}

STOCKTAKE_TABLES = {
    "shelves": SHELVES,
    "books": [
        {"id": 1, "isbn": isbn10(1), "location": 1},
        {"id": 2, "isbn_13": isbn13(1), "location": 1},
        {"id": 3, "isbn": isbn10(3), "location": 99, "in_lib": 1},
        {"id": 4, "isbn": "n/a", "location": 2},
        {"id": 5, "in_lib": 0},
    ],
    "unknown_isbns": [{"isbn": isbn10(7), "location": 4, "seq": 1}],
    "scan_events": [
        make_scan_event(1, "loc", shelf="2.1"),
        make_scan_event(2, isbn13(6)),
        make_scan_event(3, "batch"),
        make_scan_event(4, isbn13(1), "c", "2.10"),
        make_scan_event(5, "junk"),
        *[make_scan_event(6, isbn10(1), "y")] * 2,
        make_scan_event(7, isbn13(7)),
        make_scan_event(8, isbn13(8)),
        make_scan_event(9, isbn13(8), shelf="3", session=2),
    ],
    # The first two ISBNs are one typo away from a cataloged ISBN and a scanned ISBN, respectively.
    "legacy_editions": [
        edition(1, "Is", "78" + isbn10(3)[2:]),
        edition(2, "Is", isbn13(6).replace("97887", "97886")),
        edition(3, "Is", isbn10(3)),
    ],
}

AUTHOR_TABLES = {
    "books": [
        {"id": 1, "authors": "Ida Berge; IDA BERGE; Bo Dal", "publish_date": "1975"},
        {"id": 2, "authors": "Ida Berge; ?", "publish_date": "1962"},
        {"id": 3, "authors": "Ida Berg; Bo Dahl", "publish_date": "ca. 1950"},
        {"id": 4, "authors": "Ada Berg"},
    ]
}

EXAMPLES = {
    "books_exist": Example(
        LOOKUP_TABLES,
        [
            (1, 1, True, True),
            (2, 2, True, True),
            (3, 3, False, False),
            (4, 3, False, True),
        ],
    ),
    "count_matches": Example(
        LOOKUP_TABLES,
        [(1, 1, 3), (2, 2, 2), (3, 0, 0), (4, 0, 2)],
        ("edition_key", "all_matches", "any_matches"),
    ),
    "first_match": Example(
        LOOKUP_TABLES,
        [(1, 5, "is"), (2, 7, "Sne"), (4, 5, "is")],
        ("edition_key", "id", "title"),
    ),
    "check_constraints": Example(
        {
            "shelves": [*SHELVES, {"id": 5, "label_name": "3"}, {"label_name": "9"}],
            "books": [
                {"id": 1, "location": 9, "olid": "𝔸" * 20},
                {"id": 2, "number_of_pages": "1" * 11},
                {"id": 2},
            ],
        },
        [
            ("missing_shelf", "books.location", "1"),
            ("too_long", "books.number_of_pages", "2"),
            ("bad_key", "books.id", "2"),
            ("bad_key", "shelves.id", None),
            ("bad_key", "shelves.label_name", "3"),
        ],
    ),
    "check_isbn_consistency": Example(
        {
            "provider_responses": [
                make_google_isbn_hit(1, isbn10(1), isbn13(1)),
                make_google_isbn_hit(2, isbn10(2), isbn13(9)),
                make_google_isbn_hit(3, isbn10(3), isbn13(9), isbn10(3)),
                make_google_isbn_hit(4, isbn10(4), isbn10(9)),
            ]
        },
        [(isbn10(1), isbn13(1), True), (isbn10(2), isbn13(9), False)],
    ),
    "list_filled_fields": Example(
        ENRICHMENT_TABLES,
        [
            (1, 1, "isbn_10", isbn10(1), "legacy", "OL1M"),
            (1, 1, "authors", "Ida Berg", "legacy", "OL1M"),
            (1, 1, "publisher", "Fjeld", "google", "OL1M"),
            (1, 1, "subjects", "Fiktion", "legacy", "OL1M"),
            (1, 1, "language", "Danish", "legacy", "OL1M"),
        ],
    ),
    "provider_coverage": Example(
        ENRICHMENT_TABLES,
        [("3", "Danish", 4, 3, 1, 0, 1, 2, 0.5), ("3", "", 1, 0, 0, 0, 0, 1, 0)],
    ),
    "source_conflicts": Example(
        ENRICHMENT_TABLES,
        [
            (1, 1, "publisher", isbn10(1), "", "Fjeld", "Gammel"),
            (1, 1, "publish_date", isbn10(1), "1976", "", "1975"),
            (2, 1, "title", isbn10(2), None, "Ice", "Is"),
        ],
    ),
    "enrich_openlibrary": Example(
        ENRICHMENT_TABLES,
        [
            (1, "ISBN", isbn10(1), "OL1M", "IS!", "", "", "1976"),
            (2, "LCCN", "77", "", "By number", "", "", ""),
            (3, *[None] * 7),
        ],
    ),
    "enrich_google": Example(
        ENRICHMENT_TABLES,
        [
            (1, isbn10(1), "Is", "", "Fjeld", ""),
            (2, isbn10(2), "Ice", "Ida Berg", "", ""),
            (3, "", *[None] * 4),
        ],
    ),
    "refresh_catalog": Example(
        ENRICHMENT_TABLES,
        [
            (1, " ", None, "Fjeld", "OL1M", 3),
            (2, "By number", "Ida Berg", None, "OL0M", 2),
            (3, None, None, "", None, 0),
        ],
        ("id", "title", "authors", "publisher", "olid", "filled"),
    ),
    "build_search_requests": Example(
        {
            "legacy_titles": [
                title_row(1, "Is", "Berg, Ida og Bo Dal"),
                title_row(2, "Is"),
                title_row(3, "Sne", None),
            ],
            "legacy_editions": [
                edition(2, "Is", forlag="Senere"),
                edition(1, "Is", "n/a", aarstal="1975"),
                edition(3, "Is", isbn10(1)),
                edition(4, "Sne"),
            ],
            "books": [{"id": 1, "title": "Sne"}],
        },
        [("Is", "Ida Berg", 4, "Ida Berg; Bo Dal", "", "", "1975")],
    ),
    "summarize_editions": Example(
        EDITION_TABLES,
        [
            ("A", 0, "OL1M", "Is: ø - N : S", "ca. 1962", [], ["P", "P"]),
            ("A", 2, "OL2M", None, "199", ["Bo", "Ida"], []),
            ("B", 0, "OL2M", None, None, [], []),
        ],
    ),
    "flatten_lists": Example(
        EDITION_TABLES,
        [("", "P; P"), ("Bo; Ida", ""), ("", "")],
        ("authors", "publishers"),
    ),
    "extract_years": Example(
        EDITION_TABLES,
        [("ca. 1962", 1, "1962", "ca. "), ("199", 1, "", ""), (None, 1, "", "")],
    ),
    "group_books_by_work": Example(
        EDITION_TABLES, [("A", "Is", 2, 1, 2, 3), ("B", None, 1, 1, 2, 3)]
    ),
    "assign_scan_shelves": Example(
        STOCKTAKE_TABLES,
        [
            (2, 1, isbn13(6), False, 2, True, None),
            (7, 1, isbn13(7), True, 2, False, None),
            (8, 1, isbn13(8), True, 2, True, 2),
            (9, 2, isbn13(8), False, 1, False, 1),
        ],
    ),
    "list_unscanned_books": Example(
        STOCKTAKE_TABLES,
        [(2, "3", "shadowed"), (3, None, "not_seen"), (4, "2.1", "no_isbn")],
        ("id", "label_name", "reason"),
    ),
    "shelf_stocktake_report": Example(
        STOCKTAKE_TABLES,
        [
            ("3", 2, 1, 0, 1, 0, 0, 1, 1),
            ("2.1", 1, 1, 0, 0, 0, 0, 1, 0),
            ("2.10", 0, 1, 1, 0, 1, 0, 0, 0),
            ("2.21", 0, 0, 0, 0, 0, 0, 0, 1),
            (None, 2, 2, 0, 0, 1, 1, 0, 1),
        ],
    ),
    "scan_session_summary": Example(
        STOCKTAKE_TABLES,
        [
            (1, 8, 2, 1, 2, 3, 4, 1, timestamp_at(1), timestamp_at(8)),
            (2, 1, 0, 0, 0, 1, 1, 0, timestamp_at(9), timestamp_at(9)),
        ],
    ),
    "suggest_isbn_repairs": Example(
        STOCKTAKE_TABLES,
        [(1, isbn10(3), 3, 0), (2, isbn13(6), None, 1)],
        ("edition_key", "candidate", "book_id", "scans"),
    ),
    "frequent_scanned_isbns": Example(
        {
            "books": [{"id": 1, "isbn": isbn10(2)}],
            "scan_events": [
                make_scan_event(seq, isbn13(0 if seq == 0 else 1 if seq < 4 else 2))
                for seq in [0, 0, *range(3000)]
            ],
        },
        [(isbn13(1), 3, None), (isbn13(2), 2996, 1)],
    ),
    "book_shelf_history": Example(
        {
            "books": [{"id": 1, "location": 5}, {"id": 2}],
            "book_edits": [
                edit(5, 1, 5),
                edit(1, 1, 5),
                *[edit(2, 1, 6)] * 2,
                edit(3, 1, None),
                edit(4, 9, 1),
            ],
        },
        [
            (1, 0, 5, None, None, timestamp_at(2), False),
            (1, 1, 6, 2, timestamp_at(2), timestamp_at(5), False),
            (1, 2, 5, 5, timestamp_at(5), None, True),
            (2, 0, None, None, None, None, True),
        ],
    ),
    "audit_book_isbns": Example(
        {
            "books": [
                {
                    "id": 1,
                    "isbn": "",
                    "isbn_10": f"{isbn10(1)}; ; {isbn10(1)} ; -{isbn10(2)}; {isbn13(3)}",
                }
            ]
        },
        [(1, "invalid"), (2, "repeated"), (3, "unclean"), (4, "wrong_column")],
        ("pos", "problem"),
    ),
    "audit_title_join": Example(
        {
            "legacy_editions": [
                edition(*row)
                for row in enumerate([None, "is", "Sne", "Sne", "Sne", "Fin"])
            ],
            "legacy_titles": [
                title_row(*row) for row in enumerate([None, "Is", "Sne", "Sne", "Fin"])
            ],
        },
        [
            (None, "null_title", 1, 1, 0),
            ("is", "no_title_row", 1, 0, 0),
            ("Is", "no_edition", 0, 1, 0),
            ("Sne", "multiplied", 3, 2, 6),
        ],
    ),
    "list_code_values": Example(
        {
            "legacy_titles": [
                title_row(2, "Is", sprog="Dansk"),
                title_row(1, "Is", category=None, sprog="dansk"),
            ]
        },
        [
            ("sprog", "Dansk", 1, 2, True),
            ("sprog", "dansk", 1, 1, False),
            ("beskrivelse", "Fiktion", 1, 2, True),
            ("beskrivelse", None, 1, 1, False),
            ("land", None, 2, 1, True),
        ],
    ),
    "provider_health": Example(
        {
            "provider_responses": [
                *[response(1, "google", "a", None, status=429)] * 2,
                response(2, "google", "a", "{}", "isbn"),
                response(3, "google", "b", None, status=None),
                response(4, "google", "a", None, status=500, minute=24 * 60),
            ]
        },
        [
            ("google", date(2024, 3, 1), 3, 1, 1, 1, 0, 2, 0),
            ("google", date(2024, 3, 2), 1, 0, 0, 0, 1, 1, 1),
        ],
    ),
    "holdings_rollup": Example(
        {
            "shelves": SHELVES,
            "books": [
                {"id": 1, "location": 2, "publish_date": "1975", "in_lib": 1},
                {"id": 2, "location": 3, "publish_date": "ca. 1975"},
                {"id": 3, "location": 99, "publish_date": "2004"},
                {"id": 4, "location": 1, "in_lib": 0},
            ],
        },
        [
            (3, "2", "2.1", "1970", 1, 1),
            (3, "2", "2.10", "unknown", 1, 0),
            (3, "none", "none", "2000", 1, 0),
            (2, "2", "2.1", None, 1, 1),
            (2, "2", "2.10", None, 1, 0),
            (2, "none", "none", None, 1, 0),
            (1, "2", None, None, 2, 1),
            (1, "none", None, None, 1, 0),
            (0, None, None, None, 3, 1),
        ],
    ),
    "list_misplaced_books": Example(
        {
            "shelves": SHELVES,
            "legacy_titles": [
                title_row(1, "Is"),
                title_row(2, "Ø", category=GUIDE_CATEGORY),
            ],
            "legacy_editions": [
                edition(1, "Is", isbn10(1)),
                edition(2, "Ø", isbn10(1)),
                edition(3, "Ø", isbn10(2)),
            ],
            "books": [
                {"id": 1, "isbn": isbn10(1), "location": 2},
                {"id": 2, "isbn": isbn10(1), "location": 1},
                {"id": 3, "isbn": isbn10(2), "location": 2},
                {"id": 4, "location": 4},
                {"id": 5, "isbn": isbn10(1), "location": 99},
            ],
        },
        [
            (1, "2.1", "3", "differs"),
            (4, "2.21", None, "no_region"),
            (5, None, "3", "no_shelf"),
        ],
    ),
    "author_index": Example(
        AUTHOR_TABLES,
        [
            ("ida berge", "Ida Berge", 2, 2, 1, 1962, 1975),
            ("ida berg", "Ida Berg", 1, 1, 3, None, None),
            ("ada berg", "Ada Berg", 1, 1, 4, None, None),
            ("bo dal", "Bo Dal", 1, 1, 1, 1975, 1975),
            ("bo dahl", "Bo Dahl", 1, 1, 3, None, None),
        ],
    ),
    "unify_author_names": Example(
        AUTHOR_TABLES,
        [
            *((key, "ida berge", 3) for key in ("ida berge", "ida berg", "ada berg")),
            *((key, key, 1) for key in ("bo dal", "bo dahl")),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently, since query planning dominates the runtime on tiny tables."""

    def run_example(name, data_dir):
        result_df = discover_queries()[name](
            spark, write_tables(data_dir, **EXAMPLES[name].tables)
        )
        return [
            tuple(row.values())
            for row in result_df.select(*EXAMPLES[name].columns).toArrow().to_pylist()
        ]

    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
        for name in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    actual = results[name].result()
    expected = EXAMPLES[name].expected
    assert (
        [row for row in actual if row not in expected]
        == [row for row in expected if row not in actual]
        == []
    )
    assert len(actual) == len(expected)
