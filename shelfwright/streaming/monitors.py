"""Streaming monitors over scan events, with exact results despite late or duplicate events.

Exact deduplication keeps every `seq` in state, so there is no watermark and the state grows with the stock-take.
Use a separate state directory for each stock-take.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwright.functions import clock
from shelfwright.operators.isbns import build_isbn_index, with_isbn13
from shelfwright.operators.responses import (
    PROVIDERS,
    normalize_key_types,
    parse_answers,
)
from shelfwright.operators.scans import label_events
from shelfwright.primitives import files
from shelfwright.primitives.frames import union_all
from shelfwright.primitives.scratch import materialize
from shelfwright.schemas import (
    DOUBLE,
    LONG,
    PROVIDER_RESPONSES,
    SCAN_EVENTS,
    TEXT,
    TIME,
    build_schema,
)
from shelfwright.sources.catalog import Catalog
from shelfwright.sources.versions import JobStep, Table, VersionedFolder
from shelfwright.streaming import runner
from shelfwright.streaming.runner import AVAILABLE_NOW, FeedPaths, TriggerConfig
from shelfwright.streaming.stocktake import ISBN_INDEX, ensure_isbn_index

LABELLED_EVENTS = build_schema(
    seq=LONG, session_id=LONG, feed=TEXT, line=TEXT, kind=TEXT, isbn13=TEXT
)
SCAN_RATES = Table(
    "scan_rates",
    build_schema(
        hour_start=TIME,
        feed=TEXT,
        lines=LONG,
        isbn_scans=LONG,
        invalid=LONG,
        invalid_share=DOUBLE,
    ),
    key=("hour_start", "feed"),
)
SHELF_PROGRESS = Table("shelf_progress")
SEEN_BOOKS = Table("seen_books", build_schema(book_id=LONG), order=("book_id",))
IDENTIFIED_ISBNS = Table(
    "identified",
    build_schema(
        isbn13=TEXT, scans=LONG, first_seq=LONG, provider=TEXT, title=TEXT, authors=TEXT
    ),
    key=("isbn13",),
)
ISBN_EVIDENCE = Table(
    "evidence",
    build_schema(
        isbn13=TEXT,
        provider=TEXT,
        lookup_key=TEXT,
        scans=LONG,
        first_seq=LONG,
        record=build_schema(provider=TEXT, title=TEXT, authors=TEXT),
    ),
    key=("isbn13", "provider", "lookup_key"),
    order=("isbn13",),
)


def label_feed(
    spark: SparkSession,
    feeds: FeedPaths,
    state_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Decode, label and deduplicate scan events, writing them to the table that `read_labelled_events` reads."""
    events = _read_distinct_events(spark, feeds, pace, *LABELLED_EVENTS.fieldNames())
    return runner.build_stream_writer(events, state_dir, pace).start(
        files.join(state_dir, "events"), "parquet"
    )


def read_labelled_events(spark: SparkSession, state_dir: str) -> DataFrame:
    """Read the events that `label_feed` has committed so far."""
    return spark.read.schema(LABELLED_EVENTS).parquet(files.join(state_dir, "events"))


def monitor_scan_rates(
    spark: SparkSession,
    feeds: FeedPaths,
    state_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain `scan_rates`: total, ISBN and invalid line counts per feed and UTC hour of the device clock."""
    rates = (
        _read_distinct_events(
            spark,
            feeds,
            pace,
            "seq",
            "scanned_at",
            "feed",
            "kind",
            needing="scanned_at",
        )
        .groupBy(clock.utc_hour("scanned_at").alias("hour_start"), "feed")
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("count_if(kind = 'isbn') AS isbn_scans"),
            F.expr("count_if(kind = 'invalid') AS invalid"),
        )
        .selectExpr("*", "invalid / lines AS invalid_share")
    )
    return runner.upsert_batches(rates, state_dir, SCAN_RATES, pace)


def monitor_shelf_progress(
    spark: SparkSession,
    feeds: FeedPaths,
    catalog_dir: str,
    state_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain `shelf_progress`: books scanned per shelf, against a catalogue snapshot taken on the first run."""
    state = VersionedFolder(spark, state_dir)
    if not state.has(SHELF_PROGRESS):
        catalog = Catalog.existing(spark, catalog_dir)
        book_locations = catalog.books().selectExpr("id AS book_id", "location")
        shelves = catalog.shelves().selectExpr(
            "id AS location", "label_name", "0L AS scans", "0L AS seen"
        )
        state.commit(
            replace={
                ISBN_INDEX: build_isbn_index(catalog.books()).join(
                    book_locations, "book_id"
                ),
                SHELF_PROGRESS: _sum_by_location(
                    shelves, book_locations.selectExpr("location", "1L AS book_count")
                ),
            }
        )

    def commit_batch(batch: DataFrame, step: JobStep) -> None:
        scans_per_isbn = materialize(batch.groupBy("isbn13").count(), reader=spark)
        scans_per_book = materialize(
            scans_per_isbn.join(state.find(ISBN_INDEX, scans_per_isbn), "isbn13")
            .groupBy("book_id", "location")
            .agg(F.expr("sum(count) AS scans"))
        )
        newly_seen = scans_per_book.join(
            state.find(SEEN_BOOKS, scans_per_book), "book_id", "left_anti"
        )
        progress = _sum_by_location(
            state.read(SHELF_PROGRESS),
            scans_per_book,
            newly_seen.selectExpr("location", "1L AS seen"),
        )
        state.commit(
            replace={SHELF_PROGRESS: progress},
            append={SEEN_BOOKS: newly_seen.select("book_id")},
            step=step,
        )

    events = _read_distinct_events(
        spark, feeds, pace, "seq", "isbn13", needing="isbn13"
    )
    return runner.commit_batches(events, state_dir, state, commit_batch, pace)


def identify_unknown_scans(
    spark: SparkSession,
    feeds: FeedPaths,
    response_feeds: FeedPaths,
    catalog_dir: str,
    state_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain `identified`: each uncatalogued ISBN with its scan count and provider metadata.

    The two streams are unioned and aggregated per ISBN instead of using a stream-stream join, so either can lag
    by any amount and the state per ISBN does not grow with repeated scans or requests.
    """
    state = ensure_isbn_index(Catalog.existing(spark, catalog_dir), state_dir)
    isbn_scans = _read_distinct_events(
        spark, feeds, pace, "seq", "isbn13", needing="isbn13"
    )
    responses = normalize_key_types(
        runner.read_feeds(spark, response_feeds, PROVIDER_RESPONSES, pace)
    )
    parsed_responses = with_isbn13(
        parse_answers(responses.filter("status = 200 AND key_type = 'ISBN'")),
        "lookup_key",
    )
    provider_records = parsed_responses.selectExpr(
        *ISBN_EVIDENCE.key,
        "struct(fetched_at, response_id) AS moment",
        "if(outcome = 'hit', struct(provider, title, authors), NULL) AS record",
    )
    evidence = (
        union_all([isbn_scans, provider_records])
        .filter("isbn13 IS NOT NULL")
        .groupBy(*ISBN_EVIDENCE.key)
        .agg(
            F.expr("count(seq) scans"),
            F.expr("min(seq) first_seq"),
            F.expr("max_by(record, moment) record"),
        )
    )

    def commit_batch(batch: DataFrame, step: JobStep) -> None:
        updates = materialize(batch, reader=spark)
        existing = state.find(ISBN_EVIDENCE, updates)
        unchanged = existing.join(
            updates,
            [existing[name].eqNullSafe(updates[name]) for name in ISBN_EVIDENCE.key],
            "left_anti",
        )
        catalogued = state.find(ISBN_INDEX, updates)
        identified = _select_best_records(updates.unionByName(unchanged)).join(
            catalogued, "isbn13", "left_anti"
        )
        state.commit(
            append={ISBN_EVIDENCE: updates, IDENTIFIED_ISBNS: identified}, step=step
        )

    return runner.commit_batches(evidence, state_dir, state, commit_batch, pace)


def _read_distinct_events(
    spark: SparkSession,
    feeds: FeedPaths,
    pace: TriggerConfig,
    *columns: str,
    needing: str = "seq",
) -> DataFrame:
    """Read events deduplicated by `seq`. Rows with a null `needing` column are dropped first to keep them out of state."""
    events = label_events(runner.read_feeds(spark, feeds, SCAN_EVENTS, pace))
    return events.filter(F.isnotnull(needing)).select(*columns).dropDuplicates(["seq"])


def _sum_by_location(*partial_counts: DataFrame) -> DataFrame:
    """Sum partial counts per location, dropping locations that have no label in any input."""
    sums = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("book_count", "scans", "seen")
    ]
    return (
        union_all(partial_counts)
        .groupBy("location")
        .agg(F.expr("max(label_name) AS label_name"), *sums)
        .filter("label_name IS NOT NULL")
        .selectExpr("*", "try_divide(seen, book_count) AS progress")
    )


def _select_best_records(evidence: DataFrame) -> DataFrame:
    priority = f"(array_position(array{PROVIDERS}, provider), lookup_key)"
    return (
        evidence.groupBy("isbn13")
        .agg(
            F.expr("sum(scans) AS scans"),
            F.expr("min(first_seq) AS first_seq"),
            F.expr(
                f"min_by(record, {priority}) FILTER (WHERE record IS NOT NULL) AS best"
            ),
        )
        .filter("scans > 0")
        .selectExpr("isbn13", "scans", "first_seq", "best.*")
    )
