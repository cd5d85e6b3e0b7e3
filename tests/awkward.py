"""Synthetic tables sampled from small pools of edge-case values, so that collisions and edge cases are common.

The malformed JSON, undecodable bytes and mistyped ISBNs are deliberate.
"""

import json
import random
from datetime import timedelta

from tests.support import GUIDE_CATEGORY, SHELVES, START_TIME, isbn10, isbn13

TITLES = [
    None,
    "",
    " ",
    "?",
    "Is",
    "is",
    "Is ",
    "Is : sne",
    "Å̊",
    "𝔸lps",
    'a,"b"\\\r\nc',
    "Sne" * 90,
] + [f"Bog {number}" for number in range(25)]
NAMES = [
    None,
    "",
    "Ida Berg",
    "ida  berg",
    "Ida Berge",
    "Ada Berge",
    "Ida Bærge",
    "Bo Dal",
    "Bo Dahl",
    "A&B",
    "?",
]
LEGACY_NAMES = [
    *NAMES,
    "Berg, Ida",
    "Berg, Ida & Dal, Bo",
    " og Bo Dal",
    "Berg, Ida, Jr.",
    "Ida og og Bo",
    "Dal, ",
]
YEARS = [
    None,
    "",
    "1975",
    "1975\n",
    "ca. 1962",
    "199",
    "2004-05-01",
    "١٩٧٥",
    "0999",
    "191975",
]
LABELS = [
    None,
    "",
    "2.1",
    "2.10",
    "2.10 ",
    "3",
    "5",
    "2.18",
    "2.21",
    "nowhere",
    "a/b=%c",
]
LOCATIONS = [None, 1, 3, 8, 17, 25, 28, 40, 99]
NUMBERS = range(14)
EDITION_IDS = [f"OL{number}M" for number in range(10)]
WORK_IDS = [f"OL{number}{suffix}" for number in range(1, 13) for suffix in "WM"] + [
    "OL1A",
    "OL2w",
    "",
    "W",
]


def make_edge_case_tables(seed):
    generator = _RandomRowGenerator(seed)
    return {
        "shelves": [shelf for shelf in SHELVES if shelf["label_name"] != "2.18"]
        + [{"id": 40, "label_name": "a/b=%c"}],
        "legacy_editions": [generator.edition(key) for key in generator.keys(120)],
        "legacy_titles": [generator.title_row(key) for key in generator.keys(60)],
        "books": [generator.book(key) for key in generator.keys(30)],
        "books_backup": [generator.book(key) for key in generator.keys(30)],
        "book_edits": generator.redelivered(
            [generator.edit(key) for key in generator.keys(150)]
        ),
        "provider_responses": generator.redelivered(
            [generator.response(key) for key in generator.keys(260)]
        ),
        "works": [
            {
                "work_olid": key,
                "title": generator.choice(TITLES[:18]),
                "authors": generator.some(NAMES),
            }
            for key in WORK_IDS
        ],
        "work_editions": generator.redelivered(
            [generator.work_edition(key) for key in generator.keys(70)]
        ),
        "scan_events": generator.redelivered(
            [generator.event(key * 2**50) for key in generator.keys(500)]
        ),
        "unknown_isbns": [
            {"isbn": isbn, "location": generator.choice(LOCATIONS), "seq": seq}
            for seq, isbn in enumerate(
                sorted({generator.isbn(range(30)) or "" for _ in range(25)})
            )
        ],
    }


class _RandomRowGenerator(random.Random):
    def keys(self, count):
        return self.sample(range(-count // 2, count), count)

    def some(self, pool):
        return self.choice(
            [None, [], *(self.choices(pool, k=size) for size in (1, 1, 2, 3))]
        )

    def listed(self, pool):
        items = self.some(pool)
        return None if items is None else "; ".join(item or "" for item in items)

    def redelivered(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def moment(self):
        return START_TIME + timedelta(minutes=20 * self.randrange(200))

    def isbn(self, numbers=NUMBERS):
        isbn_10, isbn_13 = (
            make_isbn(self.choice(numbers)) for make_isbn in (isbn10, isbn13)
        )
        formatted = [
            f"ISBN {isbn_10[:2]}-{isbn_10[2:].lower()}",
            f"{isbn_13[:3]}-{isbn_13[3:]}",
        ]
        mistyped = [
            isbn_10[1::-1] + isbn_10[2:],
            isbn_13[:5] + "9" + isbn_13[6:],
            "0000000000",
            "4006381333931",
            "n/a",
        ]
        return self.choice(
            [
                isbn_10,
                isbn_10,
                isbn_13,
                isbn_13,
                self.choice(formatted),
                self.choice(mistyped),
                "",
                None,
            ]
        )

    def edition(self, key):
        return {
            "edition_key": key,
            "titel": self.choice(TITLES),
            "isbn_nr": self.isbn(),
            "forlag": self.choice(NAMES),
            "aarstal": self.choice(YEARS),
            "sideantal": self.choice([None, "", "212", " 007"]),
        }

    def title_row(self, key):
        return {
            "title_key": key,
            "titel": self.choice(TITLES),
            "forfatter": self.choice(LEGACY_NAMES),
            "sprog": self.choice([None, "", "Dansk", "dansk", "Engelsk++"]),
            "beskrivelse": self.choice(
                [
                    None,
                    "fiktion",
                    "Fiktion",
                    "Fiktion",
                    GUIDE_CATEGORY,
                    GUIDE_CATEGORY,
                    GUIDE_CATEGORY,
                ]
            ),
            "land": self.choice([None, "", "Europa", "Storbritanien", "Balkan"]),
        }

    def book(self, key):
        stored_isbns = [self.isbn(range(5)) for _ in range(2)] + ["", "n/a", "n/a"]
        return {
            "id": key,
            "isbn": self.choice([*stored_isbns, self.listed(stored_isbns)]),
            "isbn_10": self.listed(stored_isbns),
            "isbn_13": self.listed(stored_isbns),
            "olid": self.choice([None, self.listed(EDITION_IDS)]),
            **{
                name: self.choice([None, "", "", "; ", str(key % 17)])
                for name in ("goodreads", "lccn", "oclc")
            },
            "title": self.choice(TITLES),
            "authors": self.listed(NAMES),
            "publisher": self.choice([None, "", " ", "𝔸" * 50, "x" * 51]),
            "publish_date": self.choice(YEARS),
            "location": self.choice(LOCATIONS),
            "in_lib": self.choice([None, 0, 1, 2]),
        }

    def edit(self, key):
        return {
            "edit_id": key,
            "book_id": self.choice([3, self.randrange(-15, 30)]),
            "edited_at": self.moment(),
            "isbn_10": self.choice([None, None, "", "x"]),
            "isbn_13": self.choice([None, None, "y"]),
            "location": self.choice([None, 1, 3, 99]),
            "in_lib": self.choice([None, 0, 1]),
        }

    def work_edition(self, position):
        edition = {
            "title": self.choice(TITLES),
            "subtitle": self.choice([None, "", "Nord : syd"]),
            "publish_date": self.choice(YEARS),
            "authors": self.some([None, *({"name": name} for name in NAMES)]),
            "publishers": self.some(NAMES),
        }
        return {
            "work_olid": self.choice([*WORK_IDS, "OL99W"]),
            "pos": position,
            "edition_olid": self.choice(EDITION_IDS),
            "edition": self.choice([None, edition, edition]),
        }

    def event(self, seq):
        line = self.choice(
            [
                "loc",
                "batch",
                "c",
                " c",
                "LOC",
                *(self.isbn(range(40)) or "" for _ in range(9)),
            ]
        )
        line_ending = self.choice(["", "\n", "\r\n", " \u2003\x85\n"])
        return {
            "seq": seq,
            "session_id": self.choice([1, self.randrange(12)]),
            "scanned_at": self.choice([None, self.moment(), self.moment()]),
            "feed": self.choice(["serial", "console"]),
            "payload": self.choice([b""] * 20 + [b"\xff", b"\xed\xa0\x80"])
            + (line + line_ending).encode(),
            "answer": self.choice([None, "", "y", "Y", "n", "c", "l", "d"]),
            "shelf": self.choice([None, self.choice(LABELS)]),
        }

    def response(self, response_id):
        provider, key_type = self.choice(
            [
                ("google", "ISBN"),
                ("google", "isbn"),
                ("google", "OLID"),
                ("other", "ISBN"),
                ("openlibrary", "lccn"),
            ]
            + [("openlibrary", kind) for kind in ("ISBN", "Isbn", "OLID")]
        )
        keys_by_type = {
            "ISBN": [isbn10(self.choice(NUMBERS)), isbn13(self.choice(NUMBERS))],
            "OLID": EDITION_IDS,
        }
        key = self.choice(keys_by_type.get(key_type.upper(), "123456"))
        if provider == "google":
            payload = {
                "items": [
                    {"volumeInfo": self.google_record()},
                    {"volumeInfo": {"title": "Second"}},
                ]
            }
        else:
            payload = {
                "note": "x",
                f"{key_type.upper()}:{key}": self.openlibrary_record(),
            }
            payload = self.choice([payload, dict(list(payload.items())[1:])])
        body = json.dumps(payload, ensure_ascii=self.random() < 0.5)
        malformed_bodies = [
            None,
            "",
            "<html>",
            body[:-1],
            body[:30],
            body + "}",
            body + " x",
            "{'items': []}",
        ]
        no_match_bodies = [
            "{}",
            "[]",
            "null",
            "7",
            '{"items": [null]}',
            '{"items": "x"}',
            f'{{"ISBN:{key}": []}}',
        ]
        return {
            "response_id": response_id,
            "provider": provider,
            "key_type": key_type,
            "lookup_key": key,
            "fetched_at": self.choice([START_TIME, self.moment()]),
            "status": self.choice([200, 200, 200, None, 429, 500]),
            "body": self.choice(
                [body] * 7
                + [self.choice(malformed_bodies), self.choice(no_match_bodies)]
            ),
            "error": self.choice([None, "timed out"]),
        }

    def record(self, **fields):
        fields |= {
            "title": self.choice(TITLES),
            "Title": "Wrong case",
            "subtitle": self.choice([None, None, "", "Nord : syd"]),
            "language": self.choice([None, "da"]),
            "description": self.choice([None, "", " "]),
        }
        return {name: value for name, value in fields.items() if self.random() < 0.92}

    def google_record(self):
        identifier_types = ["ISBN_10", "ISBN_13", "isbn_13", "OTHER", None]
        return self.record(
            authors=self.some(NAMES),
            publisher=self.choice([None, '""Fjeld "og" Sne"', '"']),
            publishedDate=self.choice(YEARS),
            pageCount=self.choice([None, 0, 212, "xii"]),
            categories=self.some(NAMES),
            imageLinks=self.choice([None, {}, {"thumbnail": "cover.jpg"}]),
            previewLink="preview",
            industryIdentifiers=self.some(
                [None]
                + [
                    {"type": name, "identifier": self.isbn()}
                    for name in identifier_types
                ]
            ),
        )

    def openlibrary_record(self):
        name_objects = [None, {}, *({"name": name} for name in NAMES)]
        identifier_types = self.sample(
            ["isbn_10", "ISBN_10", "Isbn_10", "openlibrary", "lccn", "OCLC", "other"], 4
        )
        return self.record(
            authors=self.some(name_objects),
            publishers=self.some(name_objects),
            subjects=self.some(name_objects),
            publish_date=self.choice(YEARS),
            number_of_pages=self.choice([None, 96, "96 s."]),
            cover=self.choice([None, {"small": "s.jpg"}, {"medium": "m.jpg"}]),
            ebooks=self.some([None, {}, {"preview_url": "read"}]),
            identifiers={
                name: self.some([None, "", *EDITION_IDS]) for name in identifier_types
            },
        )
