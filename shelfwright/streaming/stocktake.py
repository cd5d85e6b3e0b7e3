"""The streaming stock-take. Events take effect in `seq` order, even if they arrive late or more than once.

An answer about a catalogued book is applied unless a later one has set the same column. Commands and unknown scans depend
on their session, so each is stored with the session state at that event. A late one makes the job replay its session from
that point and re-resolve only the affected ISBNs.

State is stored in tables, and each batch runs the same sliced windows as a replay of a stored log. A stateful function
per session would put all of a large session in one task. A batch opens only the files that can contain its ISBNs and books,
and reads each of its sessions starting from that session's earliest event in the batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType

from shelfwright.operators import register, scans, sessions
from shelfwright.operators.isbns import build_isbn_index
from shelfwright.primitives.frames import union_all
from shelfwright.primitives.scratch import materialize, run_concurrently
from shelfwright.schemas import FLAG, LONG, SCAN_EVENTS, TEXT, build_schema
from shelfwright.sources.catalog import BOOK_CHANGES, REGISTER, Catalog
from shelfwright.sources.versions import JobStep, Table, VersionedFolder
from shelfwright.streaming.runner import (
    AVAILABLE_NOW,
    FeedPaths,
    TriggerConfig,
    commit_batches,
    read_feeds,
)

ISBN_INDEX = Table("isbn_index", order=("isbn13",))
SESSION_EVENTS = Table(
    "session_events",
    build_schema(
        seq=LONG,
        session_id=LONG,
        kind=TEXT,
        isbn13=TEXT,
        answered_shelf=LONG,
        batch_mode=FLAG,
        previous_shelf=LONG,
        current_shelf=LONG,
        target_isbn13=TEXT,
    ),
    key=("session_id", "seq"),
    order=("session_id", "seq"),
)
BOOK_DECISIONS = Table(
    "decisions",
    build_schema(book_id=LONG, in_lib_seq=LONG, location_seq=LONG),
    key=("book_id",),
    order=("book_id",),
)
QUARANTINED_EVENTS = Table(
    "set_aside",
    build_schema(
        seq=LONG,
        session_id=LONG,
        reason=TEXT,
        payload=BinaryType(),
        answer=TEXT,
        answered_shelf=LONG,
    ),
    key=("seq",),
)
# When a late scan retargets a correction to another ISBN, the old ISBN gets a tombstone row with cause 'withdrawn'.
REGISTER_CHANGES = Table(
    "register_changes",
    build_schema(seq=LONG, session_id=LONG, isbn13=TEXT, location=LONG, cause=TEXT),
    key=("isbn13", "seq"),
)
EFFECTIVE_CHANGES = Table(
    "decisive_changes", REGISTER_CHANGES.schema, REGISTER_CHANGES.key, order=("isbn13",)
)
IS_NOT_WITHDRAWN = "cause <> 'withdrawn'"

# Per ISBN, the register entry before this stock-take, if any, and the latest entry resolved by the stock-take.
_REGISTER_ENTRY_SCHEMA = build_schema(location=LONG, set_by_seq=LONG)
RESOLVED_ENTRIES = Table(
    "settled",
    build_schema(
        isbn13=TEXT, opening=_REGISTER_ENTRY_SCHEMA, outcome=_REGISTER_ENTRY_SCHEMA
    ),
    key=("isbn13",),
    order=("isbn13",),
)


def run_stocktake(
    spark: SparkSession,
    feeds: FeedPaths,
    catalog_dir: str,
    state_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Mark scanned books as kept, removed or moved, and register uncatalogued ISBNs, as the scans arrive.

    A batch writes only changed values, so it never reverts another job's updates. Changes are committed with the state
    first and then copied to the catalogue, so a failure between the two commits neither loses nor duplicates updates.
    """
    catalog = Catalog.existing(spark, catalog_dir)
    if not catalog.has(REGISTER):
        catalog.commit(replace={REGISTER: catalog.register()})
    state = ensure_isbn_index(catalog, state_dir)

    def commit_batch(batch: DataFrame, step: JobStep) -> None:
        if not state.has_done(step):
            events = _enrich_events(batch, catalog, state)
            decisions, updates = run_concurrently(
                spark,
                lambda: _compute_book_decisions(events, state),
                lambda: _process_session_events(events, state),
            )
            changes = updates.pop(REGISTER_CHANGES)
            updates |= {
                EFFECTIVE_CHANGES: register.compact_register_changes(changes),
                RESOLVED_ENTRIES: _resolve_register_entries(changes, catalog, state),
            }
            state.commit(append={BOOK_DECISIONS: decisions, **updates}, step=step)
        book_changes = state.last_written(BOOK_DECISIONS).selectExpr(
            "book_id AS id", "in_lib", "location"
        )
        changed_entries = (
            state.last_written(RESOLVED_ENTRIES)
            .filter("changed")
            .select("isbn13", "outcome.*")
        )
        catalog.commit(
            append={BOOK_CHANGES: book_changes, REGISTER: changed_entries}, step=step
        )

    return commit_batches(
        read_feeds(spark, feeds, SCAN_EVENTS, pace),
        state_dir,
        catalog,
        commit_batch,
        pace,
    )


def track_unknown_scans(
    spark: SparkSession,
    feeds: FeedPaths,
    catalog_dir: str,
    state_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append the changes proposed by unknown scans and corrections to `register_changes`. The catalogue is not modified."""
    catalog = Catalog.existing(spark, catalog_dir)
    state = ensure_isbn_index(catalog, state_dir)

    def commit_batch(batch: DataFrame, step: JobStep) -> None:
        state.commit(
            append=_process_session_events(
                _enrich_events(batch, catalog, state), state
            ),
            step=step,
        )

    return commit_batches(
        read_feeds(spark, feeds, SCAN_EVENTS, pace),
        state_dir,
        state,
        commit_batch,
        pace,
    )


def ensure_isbn_index(catalog: Catalog, state_dir: str) -> VersionedFolder:
    """Return the state folder with a current `isbn_index`, rebuilt only if the catalogue's ISBNs may have changed."""
    state = VersionedFolder(catalog.spark, state_dir)
    step = JobStep(f"index of {catalog.root}", catalog.isbn_revision)
    if not state.has_done(step):
        state.commit(
            replace={ISBN_INDEX: build_isbn_index(catalog.books()).orderBy("isbn13")},
            step=step,
        )
    return state


def _enrich_events(
    batch: DataFrame, catalog: Catalog, state: VersionedFolder
) -> DataFrame:
    """Deduplicate the batch's events and look up the book and answered shelf for each."""
    columns = ["seq", "session_id", "payload", "kind", "isbn13", "answer", "shelf"]
    labelled = materialize(
        scans.label_events(batch).select(*columns).distinct(), reader=state.spark
    )
    return materialize(
        scans.resolve_events(
            labelled, state.find(ISBN_INDEX, labelled), catalog.shelves()
        )
    )


def _compute_book_decisions(events: DataFrame, state: VersionedFolder) -> DataFrame:
    matched = events.filter("book_id IS NOT NULL")
    return scans.aggregate_book_decisions(matched, state.find(BOOK_DECISIONS, matched))


def _process_session_events(
    events: DataFrame, state: VersionedFolder
) -> dict[Table, DataFrame]:
    """Return the new or replayed session events, their register changes and the invalid events, keyed by table."""
    history = state.find(SESSION_EVENTS, events.filter(sessions.AFFECTS_SESSION))
    replayed = materialize(
        sessions.track_session_state(
            materialize(sessions.get_events_to_replay(events, history))
        )
    )
    changes = register.build_register_changes(replayed)
    corrections = changes.filter("cause = 'correction'").selectExpr(
        "seq", "isbn13 AS new_target"
    )
    withdrawn = (
        register.build_register_changes(history.filter("kind = 'c'"))
        .join(corrections, "seq")
        .filter("isbn13 <> new_target")
        .withColumn("cause", F.lit("withdrawn"))
    )
    invalid = events.filter("kind = 'invalid'").selectExpr(
        "*", "'invalid_line' AS reason"
    )
    return {
        SESSION_EVENTS: union_all(
            [replayed, sessions.build_final_state_rows(replayed)]
        ).to(SESSION_EVENTS.schema),
        REGISTER_CHANGES: changes.unionByName(withdrawn.drop("new_target")),
        QUARANTINED_EVENTS: invalid.to(QUARANTINED_EVENTS.schema),
    }


def _resolve_register_entries(
    changes: DataFrame, catalog: Catalog, state: VersionedFolder
) -> DataFrame:
    """Return the `RESOLVED_ENTRIES` rows for the ISBNs in `changes`, flagging updated entries as `changed`.

    An ISBN that has since been catalogued is not added back to the register.
    """
    previous_entries = state.find(RESOLVED_ENTRIES, changes)
    registered = catalog.find(REGISTER, changes)
    entry_struct = F.struct(*_REGISTER_ENTRY_SCHEMA.names)
    untracked_entries = registered.join(previous_entries, "isbn13", "left_anti").select(
        "isbn13", entry_struct.alias("opening")
    )
    existing_entries = previous_entries.unionByName(
        untracked_entries, allowMissingColumns=True
    )

    retained_changes = state.find(EFFECTIVE_CHANGES, changes).join(
        changes, list(EFFECTIVE_CHANGES.key), "left_anti"
    )
    initial_entries = existing_entries.filter("opening IS NOT NULL").select(
        "isbn13", "opening.*"
    )
    return (
        register.resolve_register_changes(
            changes.unionByName(retained_changes).filter(IS_NOT_WITHDRAWN),
            initial_entries,
        )
        .join(existing_entries.withColumnRenamed("outcome", "before"), "isbn13", "left")
        .join(state.find(ISBN_INDEX, changes), "isbn13", "left")
        .withColumn("outcome", entry_struct)
        .selectExpr(
            "isbn13",
            "opening",
            "outcome",
            "book_id IS NULL AND NOT outcome <=> before AS changed",
        )
    )
