"""Jobs that import legacy tables, provider responses and manual lists into the catalog."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.codes import STANDARD_CODES, CodeLists
from shelfwright.jobs.catalog import adopt_catalog
from shelfwright.operators import (
    admission,
    legacy,
    manual,
    merging,
    quarantine,
    responses,
    upstream,
)
from shelfwright.operators.books import append_books, to_book_rows
from shelfwright.operators.merging import ProviderData
from shelfwright.primitives.frames import union_all
from shelfwright.primitives.scratch import materialize, scratch_scope, run_concurrently
from shelfwright.schemas import RECORD_FIELDS
from shelfwright.sources.catalog import BOOKS, ORIGINS, REJECTS, Catalog
from shelfwright.sources.tables import InputTables
from shelfwright.sources.versions import JobStep, Table, VersionedFolder

RECORDS = Table("records")
AUDIT = Table("audit", partition_by=("bucket",))
SUBMISSIONS = Table("submissions", format="json")


def load_routed_records(
    tables: InputTables, codes: CodeLists = STANDARD_CODES
) -> DataFrame:
    """Load the legacy records, clean them and route them by ISBN."""
    return legacy.route_by_isbn(
        legacy.map_legacy_records(tables.legacy_editions, tables.legacy_titles, codes)
    )


def load_provider_responses(
    tables: InputTables, providers: tuple[str, ...] = responses.PROVIDERS
) -> DataFrame:
    """Parse the current provider responses and materialize them for reuse by downstream steps."""
    return materialize(
        responses.read_answers(tables.provider_responses, providers).drop("identifiers")
    )


def build_provider_data(
    tables: InputTables, responses_df: DataFrame, records_df: DataFrame | None = None
) -> ProviderData:
    """Build enrichment data from provider responses and works, for the legacy titles or for `records_df` if given."""
    return ProviderData.prepare(
        responses_df,
        tables.legacy_titles,
        tables.works,
        tables.work_editions,
        records_df,
    )


def _load_new_records_and_responses(
    tables: InputTables, books_df: DataFrame, codes: CodeLists
) -> list[DataFrame]:
    return run_concurrently(
        tables.spark,
        lambda: materialize(
            admission.skip_known_books(load_routed_records(tables, codes), books_df)
        ),
        lambda: load_provider_responses(tables),
    )


def get_provider_rejects(tables: InputTables, responses_df: DataFrame) -> DataFrame:
    """Return reject rows for invalid provider responses and works."""
    return quarantine.response_rejects(responses_df).unionByName(
        quarantine.work_rejects(tables.works)
    )


def build_import_tables(
    added_df: DataFrame, rejects_df: DataFrame
) -> dict[Table, DataFrame]:
    """Build the book, origin and reject rows that an import appends to the catalog, keyed by table."""
    return {
        BOOKS: to_book_rows(added_df),
        ORIGINS: added_df.to(ORIGINS.schema),
        REJECTS: rejects_df,
    }


def import_catalog(
    spark: SparkSession,
    input_dir: str,
    catalog_dir: str,
    *,
    codes: CodeLists = STANDARD_CODES,
    step: JobStep | None = None,
) -> Catalog:
    """Import the legacy tables: clean, skip existing books, enrich, merge, deduplicate, assign shelves and commit.

    Only stored responses are used; nothing is fetched. Existing books are neither updated nor rewritten, and
    unmappable records go to the catalog's `rejects` table. A new catalog is initialized with the books
    and shelves from the input directory.
    """
    adopt_catalog(spark, input_dir, catalog_dir)
    tables = InputTables(spark, input_dir)
    catalog = Catalog.existing(spark, catalog_dir)
    with scratch_scope(spark):
        new_df, responses_df = _load_new_records_and_responses(
            tables, catalog.books(), codes
        )
        unmapped_df = quarantine.legacy_rejects(
            tables.legacy_editions, tables.legacy_titles, catalog.shelves(), codes
        )
        rejects_df = unmapped_df.unionByName(get_provider_rejects(tables, responses_df))
        provider_data = build_provider_data(tables, responses_df, new_df)
        index = admission.CatalogIndex.of(catalog.books())
        added_df, _ = admission.admit_records(
            new_df, provider_data, index, catalog.shelves()
        )
        return catalog.commit(
            append=build_import_tables(added_df, rejects_df), step=step
        )


def import_manual_entries(
    spark: SparkSession, input_dir: str, catalog_dir: str
) -> Catalog:
    """Append new books from `manual_lists` and quarantine invalid entries individually."""
    catalog = Catalog.existing(spark, catalog_dir)
    entry_key_cols = ["list_id", "entry_no"]
    with scratch_scope(spark):
        lists_df = InputTables(spark, input_dir).manual_lists
        entries_df = materialize(
            manual.read_manual_entries(lists_df, catalog.shelves())
        )
        added_df = append_books(
            manual.to_manual_records(entries_df), entry_key_cols, catalog.books()
        )
        return catalog.commit(
            append={
                BOOKS: to_book_rows(added_df, notes=entry_key_cols),
                REJECTS: quarantine.manual_rejects(entries_df),
            }
        )


def check_manual_lists(
    spark: SparkSession, input_dir: str, output_dir: str
) -> VersionedFolder:
    """Write all manual list entries to `records`, including the error and raw text of invalid entries."""
    tables = InputTables(spark, input_dir)
    entries_df = manual.read_manual_entries(tables.manual_lists, tables.shelves)
    return VersionedFolder(spark, output_dir).commit(replace={RECORDS: entries_df})


def clean_legacy_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    codes: CodeLists = STANDARD_CODES,
) -> VersionedFolder:
    """Write cleaned legacy rows to `records`, and edition-title pairs with an unknown category or region to `rejects`."""
    tables = InputTables(spark, input_dir)
    editions_df = tables.legacy_editions
    titles_df = tables.legacy_titles
    return VersionedFolder(spark, output_dir).commit(
        replace={
            RECORDS: legacy.map_legacy_records(editions_df, titles_df, codes),
            REJECTS: quarantine.legacy_rejects(editions_df, titles_df, None, codes),
        }
    )


def map_provider_records(
    spark: SparkSession, input_dir: str, output_dir: str, provider: str
) -> VersionedFolder:
    """Write one provider's hits to `records` and its invalid responses to `rejects`."""
    with scratch_scope(spark):
        responses_df = load_provider_responses(
            InputTables(spark, input_dir), (provider,)
        )
        records_df = responses.filter_hits(responses_df, provider).selectExpr(
            "key_type", "lookup_key", *RECORD_FIELDS
        )
        return VersionedFolder(spark, output_dir).commit(
            replace={
                RECORDS: records_df,
                REJECTS: quarantine.response_rejects(responses_df),
            }
        )


def quarantine_records(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    codes: CodeLists = STANDARD_CODES,
) -> VersionedFolder:
    """Write all unmappable input records to `rejects` without running the import."""
    tables = InputTables(spark, input_dir)
    reject_dfs = [
        quarantine.legacy_rejects(
            tables.legacy_editions, tables.legacy_titles, tables.shelves, codes
        ),
        get_provider_rejects(tables, responses.read_answers(tables.provider_responses)),
    ]
    return VersionedFolder(spark, output_dir).commit(
        replace={REJECTS: union_all(reject_dfs)}
    )


def write_import_audit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    codes: CodeLists = STANDARD_CODES,
) -> VersionedFolder:
    """Write the `audit` table for the records that an import would enrich, partitioned by `bucket`."""
    tables = InputTables(spark, input_dir)
    with scratch_scope(spark):
        new_df, responses_df = _load_new_records_and_responses(
            tables, tables.books, codes
        )
        enriched_df = merging.enrich(
            new_df, build_provider_data(tables, responses_df, new_df)
        )
        return VersionedFolder(spark, output_dir).commit(
            replace={AUDIT: upstream.build_import_audit(enriched_df)}
        )


def write_submissions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    codes: CodeLists = STANDARD_CODES,
) -> VersionedFolder:
    """Write the Open Library `submissions` as JSON Lines without sending them."""
    tables = InputTables(spark, input_dir)
    with scratch_scope(spark):
        responses_df = load_provider_responses(tables)
        enriched_df = merging.enrich(
            load_routed_records(tables, codes),
            build_provider_data(tables, responses_df),
        )
        submissions_df = upstream.build_submissions(enriched_df, responses_df)
        return VersionedFolder(spark, output_dir).commit(
            replace={SUBMISSIONS: submissions_df}
        )
