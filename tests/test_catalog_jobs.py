"""Tests for the persisted output and idempotency of the catalog batch jobs."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from shelfwright import cli, schemas
from shelfwright.jobs import catalog as jobs
from shelfwright.jobs import exports, stocktake
from shelfwright.operators.edits import apply_change_set
from shelfwright.plans import catalog as queries
from shelfwright.sources.catalog import BOOKS, Catalog
from shelfwright.sources.tables import InputTables
from tests.support import (
    SHELF_IDS,
    SHELVES,
    to_multiset,
    make_google_hit,
    isbn10,
    isbn13,
    read_table,
    rows,
    make_scan_event,
    settings,
)


def test_init_catalog_creates_typed_tables_and_standard_shelves(spark, folder):
    for _ in range(2):
        catalog = jobs.init_catalog(spark, folder("catalog"))
        shelves = rows(catalog.shelves(), "id", "label_name")
        assert shelves == list(
            enumerate([*"563412", *(f"2.{code}" for code in range(22))], 1)
        )
    stored_df = spark.read.parquet(*catalog.paths(BOOKS))
    assert stored_df.schema == schemas.BOOKS
    assert stored_df.isEmpty()


def test_missing_path_raises_instead_of_reading_as_empty(spark, folder):
    with pytest.raises(FileNotFoundError, match="no catalogue"):
        jobs.backfill_isbns(spark, folder("nowhere"))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        queries.build_isbn_index(spark, folder("nowhere"))


def test_applying_diff_to_backup_reproduces_current_books(spark, awkward_dir):
    def read_as_strings(table):
        books = read_table(awkward_dir, table)
        return {
            book["id"]: {
                key: str(value) for key, value in book.items() if value is not None
            }
            for book in books
        }

    books = read_as_strings("books_backup")
    for book_id, field, change, _, new_value in rows(
        queries.diff_catalogs(spark, awkward_dir)
    ):
        if change == "delete":
            del books[book_id]
        elif new_value is None:
            del books[book_id][field]
        else:
            books.setdefault(book_id, {})[field] = new_value
    assert books == read_as_strings("books")


def test_stored_change_set_reproduces_current_books_idempotently(
    spark, awkward_dir, folder
):
    inputs = InputTables(spark, awkward_dir)
    jobs.write_snapshot(spark, folder("copy"), inputs.books_backup, inputs.shelves)
    jobs.adopt_catalog(spark, awkward_dir, folder("catalog"))
    exports.diff_catalogs(spark, folder("copy"), folder("catalog"), folder("changes"))
    for _ in range(2):
        assert to_multiset(
            jobs.apply_change_set(spark, folder("changes"), folder("copy")).books()
        ) == to_multiset(inputs.books)
    assert to_multiset(Catalog(spark, folder("copy"), 1).books()) == to_multiset(
        inputs.books_backup
    )


def test_change_set_preserves_unrelated_edits_and_counts_conflicts(spark, tables):
    books = [
        {"id": book_id, "title": "Mine", "authors": "", "location": 7}
        for book_id in (1, 2, 3, 4)
    ]
    changes = [
        (1, "title", "update", "Old", "New"),
        (1, "authors", "update", None, "Ida"),
        (1, "location", "update", "7", None),
        (2, "id", "delete", "2", None),
        (3, "id", "insert", None, "3"),
        (3, "in_lib", "insert", None, "1"),
        (5, "title", "update", "Old", "New"),
    ]
    changes_df = spark.createDataFrame(
        changes,
        "id long, field string, change string, old_value string, new_value string",
    )
    updated_df = apply_change_set(
        InputTables(spark, tables(books=books)).books, changes_df
    )
    assert rows(
        updated_df, "id", "title", "authors", "location", "in_lib", "conflicts"
    ) == [
        (1, "New", "Ida", None, None, 2),
        (3, None, None, None, 1, 0),
        (4, "Mine", "", 7, None, 0),
    ]


def test_backfill_olids_requires_exactly_one_matching_edition(spark, tables, folder):
    def make_work_edition(work_olid, pos, date, *authors):
        details = {
            "title": "Årbog",
            "publish_date": date,
            "authors": [{"name": name} for name in authors],
        }
        return {
            "work_olid": work_olid,
            "pos": pos,
            "edition_olid": f"OL{pos}M",
            "edition": details,
        }

    editions = [
        make_work_edition("A", 1, "May 1975", "Ida Berg", "Bo Dal"),
        make_work_edition("A", 2, "1976", "Bo Dal"),
    ]
    editions.append(make_work_edition("B", 1, "1975"))
    books = [
        {
            "id": 1,
            "title": "ÅRBOG!",
            "authors": "bo dal; Ida Berg",
            "publish_date": "ca. 1975",
            "publisher": "Fjeld",
        },
        {"id": 2, "title": "Årbog", "authors": "?", "olid": ""},
        {"id": 3, "title": "Årbog", "authors": "Ida Berg", "publish_date": "1976"},
        {"id": 4, "title": "Årbog", "publish_date": "1976", "olid": "OL7M"},
    ]
    data_dir = tables(books=books, work_editions=editions)
    before_df = jobs.adopt_catalog(spark, data_dir, folder("catalog")).books()
    catalog = jobs.backfill_olids(spark, data_dir, folder("catalog"))
    expected = [(1, "OL1M", 1), (2, "", 2), (3, None, 0), (4, "OL7M", None)]
    assert rows(catalog.last_written(BOOKS), "id", "olid", "candidates") == expected
    assert to_multiset(catalog.books().drop("olid")) == to_multiset(
        before_df.drop("olid")
    )


@pytest.mark.parametrize(
    ("job", "changed"),
    [
        (partial(jobs.append_books, table="books_backup"), ()),
        (jobs.apply_updates, schemas.EDITABLE_COLUMNS),
        (stocktake.replay_scans, ("location", "in_lib")),
    ],
)
def test_job_updates_only_its_columns_and_is_idempotent(
    spark, awkward_dir, folder, job, changed
):
    before_df = jobs.adopt_catalog(spark, awkward_dir, folder("catalog")).books()
    first_run, second_run = (
        job(spark, awkward_dir, folder("catalog")) for _ in range(2)
    )
    assert (
        to_multiset(before_df)
        != to_multiset(first_run.books())
        == to_multiset(second_run.books())
    )
    assert to_multiset(before_df.drop(*changed)) <= to_multiset(
        first_run.books().drop(*changed)
    )
    assert to_multiset(first_run.register()) == to_multiset(second_run.register())


def test_compaction_preserves_all_rows(spark, awkward_dir, folder):
    original = jobs.adopt_catalog(spark, awkward_dir, folder("catalog"))
    compacted = jobs.compact_catalog(spark, folder("catalog"))
    for get_table in (Catalog.books, Catalog.shelves, Catalog.register):
        assert to_multiset(get_table(compacted)) == to_multiset(get_table(original))
        assert all(
            folder("catalog") in path for path in get_table(compacted).inputFiles()
        )


def test_resolved_isbns_move_from_register_to_catalog(spark, tables, folder):
    data_dir = tables(
        shelves=SHELVES,
        books=[{"id": 5, "isbn": isbn10(1)}],
        unknown_isbns=[{"isbn": isbn10(1), "location": 1, "seq": 1}],
        scan_events=[
            make_scan_event(1, isbn13(2), shelf="2.10"),
            make_scan_event(2, isbn13(3), shelf="5"),
            make_scan_event(3, isbn13(4)),
        ],
        provider_responses=[
            make_google_hit(1, isbn10(2), title="Found"),
            make_google_hit(2, isbn13(4), title="Nowhere"),
        ],
    )
    jobs.adopt_catalog(spark, data_dir, folder("catalog"))
    stocktake.replay_scans(spark, data_dir, folder("catalog"))
    catalog = stocktake.catalog_unknown_isbns(spark, data_dir, folder("catalog"))
    assert rows(catalog.books(), "id", "isbn_13", "title", "location")[1:] == [
        (6, isbn13(2), "Found", SHELF_IDS["2.10"])
    ]
    assert rows(catalog.register(), "isbn13") == [(isbn13(3),), (isbn13(4),)]


def test_shelf_lists_are_partitioned_by_shelf_and_sorted(spark, tables, folder):
    shelf_ids = [SHELF_IDS["2.1"], SHELF_IDS["2.10"], SHELF_IDS["2.10"]]
    books = [
        {"id": n, "authors": str(n * 7919 % 300), "location": shelf_ids[n % 3]}
        for n in range(300)
    ]
    jobs.adopt_catalog(spark, tables(books=books, shelves=SHELVES), folder("catalog"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        output = exports.export_shelf_lists(spark, folder("catalog"), folder("lists"))
    for label, row_count in [("2.1", 100), ("2.10", 200)]:
        files = sorted(
            Path(output.paths(exports.SHELF_LISTS)[0], f"shelf={label}").glob(
                "*.parquet"
            )
        )
        lines = [
            row for path in files for row in pq.ParquetFile(path).read().to_pylist()
        ]
        assert len(files) > 1
        assert [line["line_no"] for line in lines] == list(range(1, row_count + 1))
        assert lines == sorted(lines, key=lambda line: line["authors"])


def test_propose_merges_maps_duplicates_to_survivor_without_modifying_catalog(
    spark, tables, folder
):
    books = [
        {"id": 1, "isbn": isbn10(1), "title": ""},
        {"id": 2, "isbn_13": isbn13(1), "lccn": "7; 8", "title": "Second", "in_lib": 0},
        {"id": 3, "lccn": "8", "title": "Third", "in_lib": 1},
        {"id": 4, "oclc": "8"},
    ]
    jobs.adopt_catalog(spark, tables(books=books), folder("catalog"))
    output = exports.propose_merges(spark, folder("catalog"), folder("merges"))
    assert rows(output.read(exports.SURVIVORS)) == [(1, 1), (2, 1), (3, 1)]
    assert rows(
        output.read(exports.MERGED_BOOKS), "id", "title", "in_lib", "members"
    ) == [(1, "Second", 0, 3)]
    assert Catalog(spark, folder("catalog")).version == 1


def test_cli_runs_jobs_streams_and_queries(spark, tables, folder, capsys):
    data_dir = tables(
        books=[{"id": 1, "isbn": isbn10(1)}],
        book_edits=[{"edit_id": 1, "book_id": 1, "in_lib": 0}],
    )
    cli.main(["adopt", data_dir, folder("catalog")], spark)
    cli.main(["backfill", folder("catalog"), "--no-isbn13"], spark)
    assert capsys.readouterr().out.endswith("is at version 2\n")
    cli.main(
        [
            "live-edits",
            f"{data_dir}/book_edits.parquet",
            folder("catalog"),
            folder("state"),
        ],
        spark,
    )
    cli.main(
        [
            "diff",
            folder("catalog"),
            folder("catalog"),
            folder("diff"),
            "--old-version",
            "1",
        ],
        spark,
    )
    changes_df = Catalog(spark, folder("diff")).read(exports.CHANGES)
    assert rows(changes_df, "field", "new_value") == [
        ("in_lib", "0"),
        ("isbn_10", isbn10(1)),
    ]
    cli.main(
        ["query", "build_isbn_index", data_dir, "--output", folder("index")], spark
    )
    assert rows(spark.read.parquet(folder("index"))) == [(isbn13(1), 1, 1)]
