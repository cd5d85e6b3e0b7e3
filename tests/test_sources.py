"""Tests for versioned folders, CSV exports, Open Library dumps and manual YAML lists."""

import json
import random
from pathlib import Path

import pytest
import yaml

from shelfwright.jobs import imports, loading
from shelfwright.jobs.catalog import adopt_catalog
from shelfwright.plans import imports as import_queries
from shelfwright.plans import legacy as legacy_queries
from shelfwright.schemas import LONG, build_schema
from shelfwright.sources import legacy_csv, versions
from shelfwright.sources.catalog import BOOKS, REJECTS
from shelfwright.sources.tables import InputTables
from shelfwright.sources.versions import JobStep, Table, VersionedFolder
from tests.support import (
    SHELF_IDS,
    SHELVES,
    to_multiset,
    edition,
    make_openlibrary_hit,
    read_table,
    rows,
    settings,
    title_row,
)

NUMBERS = Table("numbers", build_schema(id=LONG))


def test_every_version_stays_readable(spark, folder):
    store = VersionedFolder(spark, folder("store"))
    store.commit(replace={NUMBERS: spark.range(1)}).commit(
        append={NUMBERS: spark.range(1, 2)}, step=JobStep("job", 4)
    )
    store.commit(replace={NUMBERS: spark.range(9, 10)})
    snapshots = [
        rows(VersionedFolder(spark, store.root, version).read(NUMBERS))
        for version in (0, 1, 2, 3, None)
    ]
    assert snapshots == [[], [(0,)], [(0,), (1,)], [(9,)], [(9,)]]
    assert [store.has_done(JobStep("job", step_no)) for step_no in (3, 4, 5)] == [
        True,
        True,
        False,
    ]


def test_failed_commit_does_not_change_current_version(spark, folder):
    store = VersionedFolder(spark, folder("store")).commit(
        replace={NUMBERS: spark.range(1)}
    )
    failing_df = spark.range(1).selectExpr("bigint(raise_error('lost')) AS id")
    with pytest.raises(Exception, match="lost"):
        store.commit(replace={NUMBERS: spark.range(5), Table("other"): failing_df})
    reopened = VersionedFolder(spark, store.root)
    assert (reopened.version, rows(reopened.read(NUMBERS))) == (1, [(0,)])
    assert reopened.commit(append={NUMBERS: spark.range(1)}).read(NUMBERS).count() == 2


def test_stale_writer_cannot_overwrite_newer_version(spark, folder):
    writer = VersionedFolder(spark, folder("store"))
    stale_writer = VersionedFolder(spark, folder("store"))
    writer.commit(replace={NUMBERS: spark.range(1)})
    with pytest.raises(FileExistsError):
        stale_writer.commit(replace={NUMBERS: spark.range(2)})
    assert VersionedFolder(spark, folder("store")).read(NUMBERS).count() == 1


def test_adopt_catalog_preserves_all_input_partitions(spark, folder):
    books_df = spark.range(2).selectExpr("id", "id AS location")
    books_df.write.partitionBy("location").parquet(f"{folder('input')}/books.parquet")
    catalog = adopt_catalog(spark, folder("input"), folder("catalog"))
    catalog.commit(append={BOOKS: spark.range(2, 3).selectExpr("id", "id AS location")})
    assert rows(catalog.books(), "id", "location") == [(0, 0), (1, 1), (2, 2)]


def test_compaction_preserves_upserts_and_appends(spark, folder, monkeypatch):
    monkeypatch.setattr(versions, "MAX_PARTS", 4)
    full_row_table = Table("whole", key=("id",))
    sparse_table = Table("sparse", key=("id",), sparse=True)
    log_table = Table("log")
    changes = [
        (1, 1, 1),
        (2, 2, 2),
        (1, None, 3),
        (2, 4, None),
        (3, 5, 5),
        (1, None, 6),
        (3, 7, None),
    ]
    store = VersionedFolder(spark, folder("store"))
    for change in changes:
        change_df = spark.sql(
            "SELECT int(?) AS id, int(?) AS a, int(?) AS b", args=list(change)
        )
        store.commit(
            append={
                full_row_table: change_df,
                sparse_table: change_df,
                log_table: change_df,
            }
        )
    assert rows(store.read(full_row_table)) == [
        (1, None, 6),
        (2, 4, None),
        (3, 7, None),
    ]
    assert rows(store.read(sparse_table)) == [(1, 1, 6), (2, 4, 2), (3, 7, 5)]
    assert to_multiset(store.read(log_table)) == dict.fromkeys(changes, 1)
    assert len(store.paths(log_table)) <= 4


def test_csv_round_trip_is_lossless(spark, tables, folder):
    # Synthetic text built from every character that a CSV dialect might treat specially.
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        "\r",
        "\n",
        "\r\n",
        " ",
        "\t",
        "#",
        "'",
        "\0",
        "\ufeff",
        "0",
        "å",
        "𝔸",
        "null",
    ]
    rng = random.Random(4)
    values = [
        None,
        "",
        *tokens,
        *("".join(rng.choices(tokens, k=rng.randint(2, 5))) for _ in range(1500)),
    ]
    editions = [
        edition(
            key, value, rng.choice(values), forlag=None, aarstal="", sideantal=value
        )
        for key, value in enumerate([*values, "long " * 500_000])
    ]
    original_df = InputTables(spark, tables(legacy_editions=editions)).legacy_editions
    legacy_csv.write_export(original_df, "legacy_editions", folder("export"))
    assert to_multiset(
        legacy_csv.read_export(spark, "legacy_editions", folder("export"))
    ) == to_multiset(original_df)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "32768"}):
        assert to_multiset(
            legacy_csv.read_export(spark, "legacy_editions", folder("export"))
        ) == to_multiset(original_df)
    header = (
        next(Path(folder("export")).glob("*.csv"))
        .read_text(encoding="utf-8")
        .partition("\n")[0]
    )
    assert header == "edition_key,Titel,ISBN-nr,Forlag,Årstal,Sideantal"


def test_exports_and_list_files_are_loaded_as_input_tables(spark, tmp_path, folder):
    (tmp_path / "e.csv").write_bytes(
        'edition_key,Titel,ISBN-nr,Forlag,Årstal,Sideantal\r\n1,Is,007,,"",9\r\n'.encode()
    )
    (tmp_path / "t.csv").write_bytes(
        b'title_key,Titel,Forfatter,Sprog,Beskrivelse,Land\r\n2,Is,"Berg, Ida",,,\r\n'
    )
    (tmp_path / "b.yaml").write_text("- title: B\n")
    (tmp_path / "a.yml").write_text("- title: A\n")
    loading.load_legacy_exports(
        spark, folder("e.csv"), folder("t.csv"), folder("input"), crlf=True
    )
    loading.load_manual_lists(spark, str(tmp_path), folder("input"))
    inputs = InputTables(spark, folder("input"))
    assert rows(inputs.legacy_editions) == [(1, "Is", "007", None, "", "9")]
    assert rows(inputs.legacy_titles) == [(2, "Is", "Berg, Ida", None, None, None)]
    assert rows(inputs.manual_lists) == [
        (1, "a.yml", "- title: A\n"),
        (2, "b.yaml", "- title: B\n"),
    ]


def test_read_export_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "titles.csv").write_text(
        "title_key,Forfatter,Titel,Sprog,Beskrivelse,Land\n1,a,b,c,d,e\n"
    )
    with pytest.raises(Exception, match="header"):
        legacy_csv.read_export(spark, "legacy_titles", str(tmp_path)).collect()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_export_handles_splits_starting_inside_quoted_values(
    spark, tmp_path, line_end
):
    # The lines embedded in each multiline title look like separate CSV rows.
    titles = [
        line_end.join(['"a', *["7,b,c,d,e,f", ""] * (key % 9), "z"])
        for key in range(20)
    ]
    lines = [",".join(legacy_csv.HEADERS["legacy_titles"]), "", "99,plain,,,,"]
    lines += [
        f"""{key},"{title.replace('"', '""')}",,"","x{line_end}y",å"""
        for key, title in enumerate(titles)
    ]
    (tmp_path / "titles.csv").write_bytes(line_end.join(lines).encode("utf-8-sig"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "61"}):
        loaded_df = legacy_csv.read_export(
            spark, "legacy_titles", str(tmp_path), line_end
        )
    expected = [
        (key, title, None, "", f"x{line_end}y", "å") for key, title in enumerate(titles)
    ]
    assert sorted(rows(loaded_df)) == [*expected, (99, "plain", None, None, None, None)]


@pytest.mark.parametrize(
    ("last_header", "row", "problem"),
    [
        ("Region", "1,a,b,c,d,e", "Wrong header"),
        ("Land", "1,a,b,c,d", "Broken row"),
        ("Land", "one,a,b,c,d,e", "Broken row"),
        ("Land", '1,"stray quote,b,c,d,e\n3,"next row",b,c,d,e', "Broken row"),
        ("Land", '1,a,b,c,d,"never closed', "Broken row"),
    ],
)
def test_read_export_rejects_malformed_csv(spark, tmp_path, last_header, row, problem):
    header = ",".join([*legacy_csv.HEADERS["legacy_titles"][:-1], last_header])
    (tmp_path / "titles.csv").write_text(f"{header}\n{row}\n2,a,b,c,d,e\n")
    with pytest.raises(Exception, match=problem):
        legacy_csv.read_export(spark, "legacy_titles", str(tmp_path)).collect()


def test_dump_is_loaded_and_enriches_book_without_isbn(spark, tables, tmp_path, folder):
    def make_dump_line(record_type, key, revision=1, **record):
        return f"/type/{record_type}\t{key}\t{revision}\t2024-01-01T00:00:00\t{json.dumps(record)}"

    ida, bo, unknown_author, work = (
        {"key": key}
        for key in ("/authors/OL1A", "/authors/OL2A", "/authors/X", "/works/OL1W")
    )
    valid_lines = [
        make_dump_line(
            "work",
            "/works/OL1W",
            3,
            title="Is\tog\nsne",
            authors=[{"author": a} for a in (bo, unknown_author, ida, bo)],
        ),
        make_dump_line("work", "/works/OL1W", 2, title="Older"),
        make_dump_line("author", "/authors/OL1A", name="Ida Berg") + "\r",
        make_dump_line("author", "/authors/OL2A", name="Bo Dal"),
        make_dump_line(
            "edition",
            "/books/OL10M",
            title="Second",
            works=[work, work],
            publishers=["Fjeld", None],
            authors=[ida],
        ),
        make_dump_line(
            "edition",
            "/books/OL9M",
            publishers="Not a list",
            title="First",
            works=[work],
        ),
        make_dump_line("edition", "/books/OL5M", title="Alone", authors=[ida]),
        make_dump_line("redirect", "/works/OL2W", location="/works/OL1W"),
        "",
    ]
    # Deliberately malformed lines, keyed by expected rejection reason.
    malformed_lines = {
        "bad_json": make_dump_line("work", "/works/OL3W", title="Cut")[:-1],
        "bad_key": make_dump_line("work", "/books/OL4M"),
        "bad_line": "/type/work\t/works/OL6W",
        "bad_revision": make_dump_line("work", "/works/OL7W", "new"),
    }
    (tmp_path / "dump.txt").write_text(
        "\n".join([*valid_lines, *malformed_lines.values()]), newline=""
    )
    data_dir = tables(
        shelves=SHELVES,
        legacy_editions=[edition(1, "Is og sne")],
        legacy_titles=[title_row(1, "Is og sne")],
        provider_responses=[
            make_openlibrary_hit(1, "OL10M", "OLID", title="Ice and snow")
        ],
    )
    store = loading.load_openlibrary_dump(spark, folder("dump.txt"), data_dir)
    assert rows(store.read(REJECTS), "reason", "raw") == list(malformed_lines.items())
    assert rows(InputTables(spark, data_dir).works) == [
        ("OL1W", "Is\tog\nsne", ["Bo Dal", "Ida Berg", "Bo Dal"]),
        ("OL5M", "Alone", ["Ida Berg"]),
    ]
    assert rows(InputTables(spark, data_dir).work_editions) == [
        ("OL1W", 0, "OL9M", ("First", None, None, [], [])),
        ("OL1W", 1, "OL10M", ("Second", None, None, [("Ida Berg",)], ["Fjeld"])),
    ]
    assert rows(
        imports.import_catalog(spark, data_dir, folder("catalog")).books(), "title"
    ) == [("Ice and snow",)]


# A synthetic list with deliberately invalid entries.
MANUAL_LIST_YAML = """# typed by hand
- author: Ida Berg; Bo Dal
  title: Is og sne
  year: 1975
  isbn: 0306406152
  location: 2.10
  description: "First line

unindented line"
- title: Fjeld: en guide
  location: 3
- title: ""
  location: 3
- {title: Elsewhere, location: 19}
- title: Typo
  year: 191975
  location: 3
- title: Replaced
  title: null
  author: "~"
  isbn: ~
  url:
  colour: red
  location: "3"
- title: Nested
  author: [Ida, Bo]
- just words
- author: Ida Berg; Bo Dal
  title: Is og sne
  location: 5
"""


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_invalid_entries_are_rejected_individually(spark, tables, line_end):
    contents = [MANUAL_LIST_YAML.replace("\n", line_end), None, "---\n"]
    lists = [
        {"list_id": list_id, "content": content}
        for list_id, content in enumerate(contents)
    ]
    entries_df = legacy_queries.read_manual_entries(
        spark, tables(manual_lists=lists, shelves=SHELVES)
    )
    assert rows(
        entries_df,
        "entry_no",
        "author",
        "title",
        "isbn",
        "shelf_label",
        "description",
        "url",
        "error",
    ) == [
        (
            1,
            "Ida Berg; Bo Dal",
            "Is og sne",
            "0306406152",
            "2.10",
            "First line\nunindented line",
            None,
            None,
        ),
        (2, None, None, None, None, None, None, "syntax"),
        (3, None, "", None, "3", None, None, "no_title"),
        (4, None, "Elsewhere", None, "19", None, None, "bad_shelf"),
        (5, None, "Typo", None, "3", None, None, "bad_year"),
        (6, "~", "null", None, "3", None, None, None),
        (7, None, None, None, None, None, None, "syntax"),
        (8, None, None, None, None, None, None, "syntax"),
        (9, "Ida Berg; Bo Dal", "Is og sne", None, "5", None, None, None),
    ]


def test_manual_import_is_idempotent_and_preserves_raw_text_of_rejects(
    spark, tables, folder
):
    data_dir = tables(
        manual_lists=[{"list_id": 7, "content": MANUAL_LIST_YAML}],
        shelves=SHELVES,
        books=[{"id": 40}],
    )
    adopt_catalog(spark, data_dir, folder("catalog"))
    for _ in range(2):
        catalog = imports.import_manual_entries(spark, data_dir, folder("catalog"))
        assert rows(
            catalog.books(),
            "id",
            "title",
            "isbn_10",
            "isbn_13",
            "publish_date",
            "location",
        ) == [
            (40, None, None, None, None, None),
            (41, "Is og sne", "0306406152", "", "1975", SHELF_IDS["2.10"]),
            (42, "null", "", "", "", SHELF_IDS["3"]),
        ]
    rejects = rows(catalog.rejects())
    assert len(rejects) == 6
    assert rejects[0] == (
        "manual",
        "7/2",
        "syntax",
        "- title: Fjeld: en guide\n  location: 3\n",
    )


def test_valid_sample_lists_match_whole_document_parsing(spark, sample_dirs):
    data_dir = sample_dirs["medium"]
    expected = set()
    for manual_list in read_table(data_dir, "manual_lists"):
        try:
            entries = yaml.load(manual_list["content"] or "", yaml.BaseLoader) or []
        except yaml.YAMLError:
            continue
        for entry_no, entry in enumerate(entries, 1):
            non_null_fields = {
                key: value for key, value in entry.items() if value != "~"
            }
            expected.add(
                (
                    manual_list["list_id"],
                    entry_no,
                    non_null_fields.get("location"),
                    non_null_fields.get("description"),
                )
            )
    columns = ("list_id", "entry_no", "shelf_label", "description")
    assert len(expected) > 100
    assert expected <= set(
        rows(legacy_queries.read_manual_entries(spark, data_dir), *columns)
    )


def test_sample_list_import_matches_sequential_inserts(spark, sample_dirs):
    data_dir = sample_dirs["medium"]
    books = read_table(data_dir, "books")
    existing_keys = {(book["title"] or "", book["authors"] or "") for book in books}
    expected = []
    valid_df = legacy_queries.read_manual_entries(spark, data_dir).filter(
        "error IS NULL"
    )
    for list_id, entry_no, title, author in rows(
        valid_df, "list_id", "entry_no", "title", "author"
    ):
        if (title, author or "") not in existing_keys:
            existing_keys.add((title, author or ""))
            expected.append(
                (
                    max(book["id"] for book in books) + len(expected) + 1,
                    list_id,
                    entry_no,
                )
            )
    assert (
        rows(
            import_queries.import_manual_entries(spark, data_dir),
            "id",
            "list_id",
            "entry_no",
        )
        == expected
    )
