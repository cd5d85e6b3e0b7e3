"""Tests that streaming jobs match batch results regardless of micro-batch boundaries, duplicates or crashes."""

import random
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from shelfwright.jobs.catalog import adopt_catalog, apply_updates
from shelfwright.primitives.key_ranges import ROWS_PER_FILE_CONF
from shelfwright.sources.catalog import BOOK_CHANGES, BOOKS, Catalog
from shelfwright.sources.versions import VersionedFolder
from shelfwright.streaming import monitors, responses, stocktake
from shelfwright.streaming.catalog import follow_editions, follow_edits
from shelfwright.streaming.runner import TriggerConfig
from tests.support import (
    SHELF_IDS,
    SHELVES,
    to_multiset,
    edition,
    isbn10,
    isbn13,
    make_openlibrary_hit,
    read_table,
    rows,
    make_scan_event,
    settings,
    run_reference_sql,
    title_row,
    write_table,
)


class LandingDirectory:
    """A streaming source directory that receives batches as sequentially numbered Parquet files."""

    def __init__(self, path, table):
        self.path = path
        self.table = table
        self.numbers = count(1)
        Path(path).mkdir()

    def land(self, batch):
        file_no = next(self.numbers)
        staging_path = Path(self.path, f".{file_no}")
        write_table(staging_path, self.table, batch)
        staging_path.rename(staging_path.with_name(f"{file_no}.parquet"))


def shuffled(batch):
    return random.Random(5).sample(batch, len(batch))


def split_into_three_batches(records):
    size = len(records) // 3
    return [
        shuffled(records[:size]),
        shuffled(records[size : 2 * size]),
        shuffled(records[2 * size :]),
    ]


@pytest.fixture
def catalog_dir(spark, awkward_dir, folder):
    return adopt_catalog(spark, awkward_dir, folder("catalog")).root


@pytest.fixture
def crash_after_commit(monkeypatch):
    """Return a runner that crashes a job after its first batch commits data, before Spark checkpoints the batch."""
    original_commit = VersionedFolder.commit

    def commit_and_fail(store, replace=None, append=None, step=None):
        original_commit(store, replace, append, step)
        if step:
            raise InterruptedError("made-up crash")
        return store

    def run(start_query):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(VersionedFolder, "commit", commit_and_fail)
            start_query().awaitTermination()

    return run


@pytest.fixture
def feed_with_a_crash(spark, folder, crash_after_commit):
    """Return a runner that feeds a job three batches: the second crashes and is replayed; the third has duplicates.

    Stored files are kept tiny so that every lookup exercises key-range pruning.
    """

    def run(table, batches, start_query):
        landing = LandingDirectory(folder(table), table)
        landing.land(batches[0])
        start_query(landing.path).awaitTermination()
        landing.land(batches[1])
        crash_after_commit(lambda: start_query(landing.path))
        landing.land(batches[2] + batches[0][::2])
        start_query(landing.path).awaitTermination()

    with settings(spark, {ROWS_PER_FILE_CONF: "20"}):
        yield run


@pytest.fixture
def stored_rows_read(spark, monkeypatch):
    """Return a runner that executes a job and counts the rows in the pre-existing files its queries scan."""

    def run(start_query, *directories):
        existing_files = {
            path
            for directory in directories
            for path in Path(directory).rglob("*.parquet")
        }
        scanned_files = set()
        with monkeypatch.context() as patch:
            for method in ("parquet", "save"):

                def track_inputs_and_write(
                    writer,
                    *args,
                    original_write=getattr(DataFrameWriter, method),
                    **kwargs,
                ):
                    scanned_files.update(
                        Path(uri.removeprefix("file://"))
                        for uri in writer._df.inputFiles()
                    )
                    original_write(writer, *args, **kwargs)

                patch.setattr(DataFrameWriter, method, track_inputs_and_write)
            start_query().awaitTermination()
        return sum(
            pq.read_metadata(path).num_rows for path in existing_files & scanned_files
        )

    with settings(spark, {ROWS_PER_FILE_CONF: "250"}):
        yield run


@pytest.fixture
def scans_in_order(awkward_dir):
    return split_into_three_batches(
        sorted(read_table(awkward_dir, "scan_events"), key=lambda event: event["seq"])
    )


@pytest.fixture
def scans_in_any_order(awkward_dir):
    return split_into_three_batches(read_table(awkward_dir, "scan_events"))


def test_session_state_persists_across_feeds_and_restarts(spark, tables, folder):
    known_isbn, x, y, z = (isbn13(n) for n in range(4))
    data_dir = tables(
        shelves=SHELVES,
        books=[{"id": 4, "isbn_10": isbn10(0)}, {"id": 9, "isbn": known_isbn}],
    )
    initial_catalog = adopt_catalog(spark, data_dir, folder("catalog"))
    scanner = LandingDirectory(folder("scanner"), "scan_events")
    console = LandingDirectory(folder("console"), "scan_events")

    def run():
        stocktake.run_stocktake(
            spark, [scanner.path, console.path], initial_catalog.root, folder("state")
        ).awaitTermination()
        return Catalog(spark, initial_catalog.root)

    scanner.land(
        [
            make_scan_event(1, known_isbn),
            make_scan_event(2, x, shelf="2.1"),
            make_scan_event(4, y),
        ]
    )
    console.land([make_scan_event(3, "batch", feed="console")])
    assert rows(run().register(), "isbn13", "location") == [
        (x, SHELF_IDS["2.1"]),
        (y, SHELF_IDS["2.1"]),
    ]

    console.land(
        [
            make_scan_event(5, "c", shelf="2.10", feed="console"),
            make_scan_event(6, "loc", shelf="5", feed="console"),
        ]
    )
    # The last two events simulate a scanner misread and a duplicate delivery.
    scanner.land(
        [
            make_scan_event(7, x),
            make_scan_event(8, z),
            make_scan_event(9, known_isbn, "c", "3"),
            make_scan_event(10, b"\xff\xfe"),
            make_scan_event(4, y),
        ]
    )
    catalog = run()
    assert rows(catalog.register()) == [
        (x, SHELF_IDS["2.1"], 2),
        (y, SHELF_IDS["2.10"], 5),
        (z, SHELF_IDS["5"], 8),
    ]
    assert rows(catalog.books(), "id", "in_lib", "location") == [
        (4, 1, SHELF_IDS["3"]),
        (9, None, None),
    ]
    assert catalog.paths(BOOKS) == initial_catalog.paths(BOOKS)
    quarantined_df = VersionedFolder(spark, folder("state")).read(
        stocktake.QUARANTINED_EVENTS
    )
    assert rows(quarantined_df, "seq", "reason") == [(10, "invalid_line")]


def test_index_is_rebuilt_only_after_isbns_change(spark, tables, folder):
    catalog = adopt_catalog(
        spark, tables(books=[{"id": 1, "isbn": isbn10(1)}]), folder("catalog")
    )
    initial_index = stocktake.ensure_isbn_index(catalog, folder("state"))
    catalog.commit(append={BOOK_CHANGES: spark.sql("SELECT 1L AS id, 0 AS in_lib")})
    assert (
        stocktake.ensure_isbn_index(catalog, folder("state")).version
        == initial_index.version
    )
    catalog.commit(
        append={BOOK_CHANGES: spark.sql(f"SELECT 1L AS id, '{isbn13(2)}' AS isbn_13")}
    )
    index_df = stocktake.ensure_isbn_index(catalog, folder("state")).read(
        stocktake.ISBN_INDEX
    )
    assert rows(index_df) == [(isbn13(1), 1), (isbn13(2), 1)]


def assert_matches_batch_replay(catalog, data_dir):
    expected_books = run_reference_sql("apply_scan_decisions", data_dir).drop_columns(
        "scans"
    )
    assert to_multiset(
        catalog.books().select("id", "in_lib", "location")
    ) == to_multiset(expected_books)
    assert to_multiset(catalog.register()) == to_multiset(
        run_reference_sql("update_unknown_register", data_dir).drop_columns("is_new")
    )


def test_stocktake(
    spark, awkward_dir, catalog_dir, folder, feed_with_a_crash, scans_in_any_order
):
    state_dir = folder("state")
    feed_with_a_crash(
        "scan_events",
        scans_in_any_order,
        lambda feed: stocktake.run_stocktake(spark, feed, catalog_dir, state_dir),
    )
    assert_matches_batch_replay(Catalog(spark, catalog_dir), awkward_dir)


def test_sample_log_streamed_in_arrival_order_matches_batch_replay(
    spark, sample_dirs, folder
):
    data_dir = sample_dirs["medium"]
    landing = LandingDirectory(folder("feed"), "scan_events")
    events = read_table(data_dir, "scan_events")
    for part in range(4):
        landing.land(events[len(events) * part // 4 : len(events) * (part + 1) // 4])
    root = adopt_catalog(spark, data_dir, folder("catalog")).root
    stocktake.run_stocktake(
        spark, landing.path, root, folder("state"), TriggerConfig(files_per_batch=1)
    ).awaitTermination()
    assert_matches_batch_replay(Catalog(spark, root), data_dir)


def test_late_scan_reassigns_correction_without_reverting_other_jobs(
    spark, tables, folder, crash_after_commit
):
    known_isbn, x, y = (isbn13(n) for n in range(3))
    edits = [{"edit_id": 1, "book_id": 4, "location": 9}]
    data_dir = tables(
        shelves=SHELVES, books=[{"id": 4, "isbn": known_isbn}], book_edits=edits
    )
    root = adopt_catalog(spark, data_dir, folder("catalog")).root
    landing = LandingDirectory(folder("feed"), "scan_events")

    def start_query():
        return stocktake.run_stocktake(spark, landing.path, root, folder("state"))

    move_event = make_scan_event(1, known_isbn, "c", "3")
    landing.land(
        [move_event, make_scan_event(2, x), make_scan_event(4, "c", shelf="5")]
    )
    start_query().awaitTermination()
    assert rows(Catalog(spark, root).register()) == [(x, SHELF_IDS["5"], 4)]
    stocktake.ensure_isbn_index(apply_updates(spark, data_dir, root), folder("state"))

    landing.land(
        [make_scan_event(3, y), make_scan_event(5, known_isbn, "y"), move_event]
    )
    crash_after_commit(start_query)
    start_query().awaitTermination()
    assert rows(Catalog(spark, root).register()) == [
        (x, None, None),
        (y, SHELF_IDS["5"], 4),
    ]
    assert rows(Catalog(spark, root).books(), "location", "in_lib") == [(9, 1)]


def test_edits_do_not_revert_changes_from_other_jobs(
    spark, tables, folder, crash_after_commit
):
    root = adopt_catalog(spark, tables(books=[{"id": 4}]), folder("catalog")).root
    landing = LandingDirectory(folder("feed"), "book_edits")
    move_edit = {"edit_id": 5, "book_id": 4, "location": 3}

    def start_query():
        return follow_edits(spark, landing.path, root, folder("state"))

    landing.land([move_edit])
    start_query().awaitTermination()
    Catalog(spark, root).commit(
        append={BOOK_CHANGES: spark.sql("SELECT 4L AS id, 9L AS location")}
    )
    late_edit = {"edit_id": 2, "book_id": 4, "location": 1, "in_lib": 0}
    landing.land([{"edit_id": 6, "book_id": 4, "isbn_10": "new"}, move_edit, late_edit])
    crash_after_commit(start_query)
    start_query().awaitTermination()
    assert rows(Catalog(spark, root).books(), "isbn_10", "location", "in_lib") == [
        ("new", 9, 0)
    ]


def test_unknown_scan_tracking(
    spark, awkward_dir, catalog_dir, folder, feed_with_a_crash, scans_in_order
):
    state_dir = folder("state")
    feed_with_a_crash(
        "scan_events",
        scans_in_order,
        lambda feed: stocktake.track_unknown_scans(spark, feed, catalog_dir, state_dir),
    )
    changes_df = VersionedFolder(spark, state_dir).read(stocktake.REGISTER_CHANGES)
    assert to_multiset(changes_df) == to_multiset(
        run_reference_sql("track_unknown_scans", awkward_dir)
    )


def test_import(spark, awkward_dir, catalog_dir, folder, feed_with_a_crash):
    batches = split_into_three_batches(
        sorted(
            read_table(awkward_dir, "legacy_editions"),
            key=lambda row: row["edition_key"],
        )
    )
    feed_with_a_crash(
        "legacy_editions",
        batches,
        lambda feed: follow_editions(
            spark, feed, awkward_dir, catalog_dir, folder("state")
        ),
    )
    catalog = Catalog(spark, catalog_dir)
    assert to_multiset(catalog.books()) == to_multiset(
        run_reference_sql("import_catalog", awkward_dir)
    )
    assert to_multiset(catalog.rejects().drop("raw")) == to_multiset(
        run_reference_sql("quarantine_records", awkward_dir)
    )


def test_rows_read_per_scan_batch_do_not_grow_with_state_size(
    spark, tables, folder, stored_rows_read
):
    def count_rows_read(size):
        data_dir = tables(
            shelves=SHELVES,
            books=[{"id": key, "isbn": isbn13(2 * key)} for key in range(size // 2)],
        )
        root = adopt_catalog(spark, data_dir, folder(f"catalog{size}")).root
        state_dir = folder(f"state{size}")
        landing = LandingDirectory(folder(f"feed{size}"), "scan_events")
        start_query = partial(
            stocktake.run_stocktake, spark, landing.path, root, state_dir
        )
        # One skewed session has a third of all scans; another session's first scan arrives late, in the final batch.
        events = [
            make_scan_event(seq, isbn13(seq % size), session=seq % 3 and 1 + seq // 60)
            for seq in range(1, size + 1000)
        ]
        landing.land(events[1:size])
        start_query().awaitTermination()
        landing.land([events[0], *events[size:]])
        return stored_rows_read(start_query, root, state_dir)

    assert 0 < count_rows_read(30_000) < 1.2 * count_rows_read(3_000)


def test_edition_batch_reads_small_subset_of_titles_and_books(
    spark, tables, folder, stored_rows_read
):
    keys = range(20_000)
    data_dir = tables(
        shelves=SHELVES,
        books=[
            {
                "id": n,
                "isbn": isbn10(n),
                "title": f"Title {n:05}",
                "authors": "Ida Berg",
            }
            for n in keys[::2]
        ],
        legacy_titles=[title_row(key, f"Title {key:05}") for key in keys],
        provider_responses=[
            make_openlibrary_hit(key, isbn10(key), title=f"Title {key:05}")
            for key in keys
        ],
    )
    root = adopt_catalog(spark, data_dir, folder("catalog")).root
    landing = LandingDirectory(folder("feed"), "legacy_editions")
    start_query = partial(
        follow_editions, spark, landing.path, data_dir, root, folder("state")
    )
    start_query().awaitTermination()
    landing.land(
        [
            edition(key, f"Title {key:05}", isbn10(key) if key % 3 else None)
            for key in range(5000, 5400)
        ]
    )
    assert 0 < stored_rows_read(start_query, root, folder("state"), data_dir) < 3000
    assert Catalog(spark, root).books().count() == 10_200

    # A book inserted by another job between batches is not duplicated, and its id is not reused.
    inserted_df = spark.sql(
        "SELECT 30000L AS id, 'Title 00001' AS title, 'Ida Berg' AS authors"
    )
    Catalog(spark, root).commit(append={BOOKS: inserted_df})
    landing.land([edition(6001, "Title 00001"), edition(6003, "Title 00003")])
    start_query().awaitTermination()
    new_books = rows(Catalog(spark, root).books().filter("id >= 30000"), "id", "title")
    assert new_books == [(30_000, "Title 00001"), (30_001, "Title 00003")]


def test_edits(spark, awkward_dir, catalog_dir, folder, feed_with_a_crash):
    batches = split_into_three_batches(read_table(awkward_dir, "book_edits"))
    feed_with_a_crash(
        "book_edits",
        batches,
        lambda feed: follow_edits(spark, feed, catalog_dir, folder("state")),
    )
    expected = run_reference_sql("apply_updates", awkward_dir).drop_columns("edits")
    assert to_multiset(
        Catalog(spark, catalog_dir).books().select(*expected.column_names)
    ) == to_multiset(expected)


def test_response_cache(spark, awkward_dir, folder, feed_with_a_crash):
    batches = split_into_three_batches(read_table(awkward_dir, "provider_responses"))
    state_dir = folder("state")
    feed_with_a_crash(
        "provider_responses",
        batches,
        lambda feed: responses.cache_responses(spark, feed, state_dir),
    )
    cache_df = VersionedFolder(spark, state_dir).read(responses.RESPONSE_CACHE)
    assert to_multiset(cache_df) == to_multiset(
        run_reference_sql("stream_response_cache", awkward_dir)
    )


def test_scan_rates(spark, awkward_dir, folder, feed_with_a_crash, scans_in_any_order):
    state_dir = folder("state")
    feed_with_a_crash(
        "scan_events",
        scans_in_any_order,
        lambda feed: monitors.monitor_scan_rates(spark, feed, state_dir),
    )
    rates_df = VersionedFolder(spark, state_dir).read(monitors.SCAN_RATES)
    assert to_multiset(rates_df) == to_multiset(
        run_reference_sql("stream_scan_rates", awkward_dir)
    )


def test_shelf_progress(
    spark, awkward_dir, catalog_dir, folder, feed_with_a_crash, scans_in_any_order
):
    state_dir = folder("state")
    feed_with_a_crash(
        "scan_events",
        scans_in_any_order,
        lambda feed: monitors.monitor_shelf_progress(
            spark, feed, catalog_dir, state_dir
        ),
    )
    progress_df = (
        VersionedFolder(spark, state_dir).read(monitors.SHELF_PROGRESS).drop("location")
    )
    assert to_multiset(progress_df) == to_multiset(
        run_reference_sql("stream_shelf_progress", awkward_dir)
    )


def test_identification_is_independent_of_stream_arrival_order(
    spark, awkward_dir, catalog_dir, folder, feed_with_a_crash, scans_in_any_order
):
    response_landing = LandingDirectory(folder("answers"), "provider_responses")
    early, middle, late = split_into_three_batches(
        read_table(awkward_dir, "provider_responses")
    )

    def start_query(feed):
        return monitors.identify_unknown_scans(
            spark, feed, response_landing.path, catalog_dir, folder("state")
        )

    response_landing.land(early + middle)
    feed_with_a_crash("scan_events", scans_in_any_order, start_query)
    response_landing.land(late)
    start_query(folder("scan_events")).awaitTermination()
    identified_df = VersionedFolder(spark, folder("state")).read(
        monitors.IDENTIFIED_ISBNS
    )
    assert to_multiset(identified_df) == to_multiset(
        run_reference_sql("stream_identify_unknown", awkward_dir)
    )


def test_labelling_runs_on_interval_trigger_and_resumes_after_restart(
    spark, awkward_dir, folder, scans_in_any_order
):
    landing = LandingDirectory(folder("feed"), "scan_events")
    query = monitors.label_feed(
        spark, landing.path, folder("state"), TriggerConfig(interval="1 second")
    )
    landing.land(scans_in_any_order[0])
    query.processAllAvailable()
    query.stop()
    for batch in scans_in_any_order:
        landing.land(batch)
    monitors.label_feed(
        spark, landing.path, folder("state"), TriggerConfig(files_per_batch=2)
    ).awaitTermination()
    assert to_multiset(
        monitors.read_labelled_events(spark, folder("state"))
    ) == to_multiset(run_reference_sql("read_scan_events", awkward_dir))
