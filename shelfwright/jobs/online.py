"""Online import job that fetches provider responses on demand instead of using prefetched ones."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.codes import STANDARD_CODES, CodeLists
from shelfwright.jobs import imports
from shelfwright.jobs.catalog import adopt_catalog
from shelfwright.jobs.fetch import (
    CALLS_PER_COMMIT,
    CALLS_PER_SECOND,
    RESPONSES,
    RateLimitedClient,
    search_works,
)
from shelfwright.operators import admission, lookups, quarantine, requests, responses
from shelfwright.operators.merging import ProviderData
from shelfwright.operators.works import expand_work_editions
from shelfwright.primitives.frames import lookup_join, filter_by_keys, union_all
from shelfwright.primitives.scratch import materialize, materialize_all, scratch_scope
from shelfwright.schemas import RECORD_KEY, REQUEST_KEY
from shelfwright.sources.catalog import Catalog
from shelfwright.sources.providers import (
    BulkProviderService,
    ProviderService,
    make_http_service,
)
from shelfwright.sources.tables import InputTables
from shelfwright.sources.versions import Table

IMPORT_OUTCOMES = Table("import_outcomes")


def fetch_and_import(
    spark: SparkSession,
    input_dir: str,
    catalog_dir: str,
    *,
    service: ProviderService | BulkProviderService | None = None,
    max_concurrent: int = 4,
    calls_per_second: float = CALLS_PER_SECOND,
    calls_per_commit: int = CALLS_PER_COMMIT,
    codes: CodeLists = STANDARD_CODES,
) -> Catalog:
    """Fetch provider data for new legacy records and import them, deferring records whose requests fail.

    Responses are logged in the catalog directory as they arrive, and only logged responses are used for enrichment.
    If a record's search, edition list or lookup request fails, the record is not imported and does not block others.
    The next run retries deferred records, sending only unanswered requests. `import_outcomes` holds the outcome of
    each new record in the latest run.
    """
    adopt_catalog(spark, input_dir, catalog_dir)
    tables = InputTables(spark, input_dir)
    catalog = Catalog.existing(spark, catalog_dir)
    client = RateLimitedClient(
        catalog,
        service or make_http_service(),
        max_concurrent,
        calls_per_second,
        calls_per_commit,
    )
    with scratch_scope(spark):
        new_df = materialize(
            admission.skip_known_books(
                imports.load_routed_records(tables, codes), catalog.books()
            )
        )
        search_results = search_works(
            client, requests.build_search_requests(new_df, tables.legacy_titles)
        )
        searched_df, editions_df = materialize_all(
            lookups.filter_searched_titles(
                tables.legacy_titles, search_results.outcomes
            ),
            expand_work_editions(search_results.works, search_results.editions),
        )
        lookups_df = materialize(lookups.list_required_lookups(new_df, editions_df))
        responses_df = _fetch_lookups(client, lookups_df)

        records_df = materialize(
            lookups.mark_deferred(new_df, searched_df, lookups_df, responses_df)
        )
        provider_data = ProviderData.of_matches(
            searched_df.select("title_key", "work_olid"), editions_df, responses_df
        )
        index = admission.CatalogIndex.of(catalog.books())
        added_df, outcomes_df = admission.admit_records(
            records_df.filter("NOT deferred"), provider_data, index, catalog.shelves()
        )
        reject_dfs = [
            quarantine.legacy_rejects(
                tables.legacy_editions, tables.legacy_titles, catalog.shelves(), codes
            ),
            quarantine.response_rejects(responses_df),
            quarantine.work_rejects(search_results.works),
        ]
        return catalog.commit(
            replace={
                IMPORT_OUTCOMES: _build_outcome_report(
                    records_df, outcomes_df, added_df
                )
            },
            append=imports.build_import_tables(added_df, union_all(reject_dfs)),
        )


def get_last_import_outcomes(catalog: Catalog) -> DataFrame:
    """Return each record of the latest `fetch_and_import` run with its `lookups`, `outcome` and any inserted book."""
    books_df = catalog.books().select("id", "olid", "title", "authors", "location")
    return lookup_join(catalog.read(IMPORT_OUTCOMES), books_df, "id")


def _fetch_lookups(client: RateLimitedClient, lookups_df: DataFrame) -> DataFrame:
    """Fetch the unanswered lookups in `lookups_df`, then return the parsed responses for all of its lookups."""
    requests_df = requests.add_request_paths(lookups_df.select(*REQUEST_KEY).distinct())
    client.fetch(
        requests.filter_unanswered_requests(requests_df, client.store.read(RESPONSES)),
        RESPONSES,
    )
    raw_responses_df = filter_by_keys(
        client.store.read(RESPONSES), lookups_df, "lookup_key"
    )
    return materialize(responses.read_answers(raw_responses_df).drop("identifiers"))


def _build_outcome_report(
    records_df: DataFrame, outcomes_df: DataFrame, added_df: DataFrame
) -> DataFrame:
    join_keys = list(RECORD_KEY)
    report_df = (
        records_df.select(*join_keys, "lookups")
        .join(outcomes_df, join_keys, "left")
        .fillna("deferred", ["outcome"])
    )
    return report_df.join(added_df.select(*join_keys, "id"), join_keys, "left")
