"""Update the catalogue incrementally from streams of edits and legacy exports.

Micro-batches avoid full table scans by reading from copies sorted by their lookup keys.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfwright.codes import STANDARD_CODES, CodeLists
from shelfwright.jobs import imports
from shelfwright.operators import admission, legacy, quarantine
from shelfwright.operators.edits import (
    EDIT_ID_COLUMNS,
    get_latest_edits,
    drop_superseded_edits,
)
from shelfwright.operators.merging import ProviderData
from shelfwright.primitives.frames import lookup_join
from shelfwright.primitives.scratch import materialize, scratch_scope, run_concurrently
from shelfwright.schemas import BOOK_EDITS, LEGACY_EDITIONS, LONG, build_schema
from shelfwright.sources.catalog import (
    BOOK_CHANGES,
    BOOK_ID_INDEX,
    BOOK_KEY_INDEX,
    BOOKS,
    MAX_BOOK_ID,
    REJECTS,
    Catalog,
)
from shelfwright.sources.tables import InputTables
from shelfwright.sources.versions import Manifest, JobStep, Table, VersionedFolder
from shelfwright.streaming.runner import (
    AVAILABLE_NOW,
    FeedPaths,
    TriggerConfig,
    commit_batches,
    read_feeds,
)

LAST_EDITS = Table(
    "last_edits",
    build_schema(id=LONG, **dict.fromkeys(EDIT_ID_COLUMNS, LONG)),
    key=("id",),
    order=("id",),
)
TITLES = Table("titles", order=("titel",))
WORK_MATCHES = Table("work_matches", order=("title_key",))
PROVIDER_RECORDS = Table("provider_records", order=("provider_key",))


def follow_edits(
    spark: SparkSession,
    feeds: FeedPaths,
    catalog_dir: str,
    state_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Merge edits into the catalogue as they arrive. A late edit only updates fields that no newer edit has set.

    Each batch writes only the values set by its own edits, so it never reverts another job's changes.
    """
    catalog = Catalog.existing(spark, catalog_dir)
    if not catalog.has(BOOK_ID_INDEX):
        catalog.commit(replace={BOOK_ID_INDEX: catalog.read(BOOKS).select("id")})

    def commit_batch(batch: DataFrame, step: JobStep) -> None:
        latest_edits = materialize(get_latest_edits(batch), reader=spark)
        matched_edits = latest_edits.join(
            catalog.find(BOOK_ID_INDEX, latest_edits), "id", "left_semi"
        )
        changes = drop_superseded_edits(
            matched_edits, catalog.find(LAST_EDITS, latest_edits)
        )
        appends = {
            BOOK_CHANGES: changes.drop(*EDIT_ID_COLUMNS),
            LAST_EDITS: changes.to(LAST_EDITS.schema),
        }
        catalog.commit(append=appends, step=step)

    return commit_batches(
        read_feeds(spark, feeds, BOOK_EDITS, pace),
        state_dir,
        catalog,
        commit_batch,
        pace,
    )


def follow_editions(
    spark: SparkSession,
    feeds: FeedPaths,
    input_dir: str,
    catalog_dir: str,
    state_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    *,
    codes: CodeLists = STANDARD_CODES,
) -> StreamingQuery:
    """Import legacy editions in micro-batches as they arrive, recording each book's lineage in `origins`.

    The other tables in `input_dir` are static, so provider data is computed once per state folder. Batches
    arriving in ascending `edition_key` order produce the same books and ids as a single batch import.
    """
    tables = InputTables(spark, input_dir)
    catalog = Catalog.existing(spark, catalog_dir)
    state = _prepare_state(tables, catalog, state_dir)
    _ensure_book_index(catalog)

    def commit_batch(batch: DataFrame, step: JobStep) -> None:
        editions = materialize(batch.distinct(), reader=spark)
        titles = materialize(state.find(TITLES, editions))
        routed = legacy.route_by_isbn(
            legacy.map_legacy_records(editions, titles, codes)
        )
        records = materialize(admission.add_lookup_keys(routed))
        catalog_index = admission.CatalogIndex(
            partial(catalog.find, BOOK_KEY_INDEX), catalog.read(MAX_BOOK_ID)
        )
        unmatched = lookup_join(
            records, catalog_index.keys_among(records), "probe", "left_anti"
        )
        new_books, _ = admission.admit_records(
            unmatched,
            _load_provider_data(state, records),
            catalog_index,
            catalog.shelves(),
        )
        rejects = quarantine.legacy_rejects(editions, titles, catalog.shelves(), codes)
        catalog.commit(
            replace={
                MAX_BOOK_ID: _get_max_id(
                    catalog_index.ids.union(new_books.select("id"))
                )
            },
            append={
                **imports.build_import_tables(new_books, rejects),
                BOOK_KEY_INDEX: _keys(new_books),
            },
            step=step,
        )

    return commit_batches(
        read_feeds(spark, feeds, LEGACY_EDITIONS, pace),
        state_dir,
        catalog,
        commit_batch,
        pace,
    )


def _prepare_state(
    tables: InputTables, catalog: Catalog, state_dir: str
) -> VersionedFolder:
    """Open the state folder. On first use, store the titles and provider data and quarantine invalid responses.

    The state and catalogue are written concurrently. The state is published last, so an interruption cannot
    lose quarantined records.
    """
    state = VersionedFolder(tables.spark, state_dir)
    if state.has(TITLES):
        return state
    with scratch_scope(tables.spark):
        responses = imports.load_provider_responses(tables)

        def stage_state() -> Manifest:
            provider_data = imports.build_provider_data(tables, responses)
            provider_tables = {
                WORK_MATCHES: provider_data.work_matches,
                PROVIDER_RECORDS: provider_data.records,
            }
            return state.stage(
                replace={TITLES: tables.legacy_titles, **provider_tables}
            )

        def prepare_catalog() -> None:
            _ensure_book_index(
                catalog.commit(
                    append={REJECTS: imports.get_provider_rejects(tables, responses)}
                )
            )

        manifest, _ = run_concurrently(tables.spark, stage_state, prepare_catalog)
        return state.publish(manifest)


def _ensure_book_index(catalog: Catalog) -> None:
    if not catalog.has(BOOK_KEY_INDEX):
        catalog.commit(
            replace={
                BOOK_KEY_INDEX: _keys(catalog.read(BOOKS)),
                MAX_BOOK_ID: _get_max_id(catalog.read(BOOKS)),
            }
        )


def _load_provider_data(state: VersionedFolder, records: DataFrame) -> ProviderData:
    """Load only the provider data needed for `records`, which must be routed and materialized."""
    matches = state.find(WORK_MATCHES, records.filter("route = 'search'"))
    provider_keys = (
        records.filter("route = 'isbn'")
        .selectExpr("isbn AS provider_key")
        .union(matches.select("work_olid"))
    )
    return ProviderData(matches, state.find(PROVIDER_RECORDS, provider_keys))


def _keys(books: DataFrame) -> DataFrame:
    return admission.book_keys(books).dropna().distinct()


def _get_max_id(books: DataFrame) -> DataFrame:
    return books.selectExpr("max(id) AS id")
