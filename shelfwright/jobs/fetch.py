"""Jobs that prefetch and store provider responses for a later import.

Both jobs leave the input directory unchanged and copy every table the import needs to the output directory, where
each run appends to their response logs. To skip the copy, use the same directory for input and output.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.codes import STANDARD_CODES, CodeLists
from shelfwright.jobs.imports import load_routed_records
from shelfwright.operators import requests, work_searches
from shelfwright.operators.admission import skip_known_books
from shelfwright.operators.works import expand_work_editions, match_works
from shelfwright.primitives import files
from shelfwright.primitives.frames import get_max_id, filter_by_keys, union_all
from shelfwright.primitives.ordering import add_row_numbers
from shelfwright.primitives.scratch import materialize, scratch_scope
from shelfwright.schemas import PROVIDER_RESPONSES, WORK_EDITIONS, WORKS
from shelfwright.sources.providers import (
    BulkProviderService,
    ProviderService,
    call_in_bulk,
    call_providers,
    make_http_service,
    with_rate_limit,
)
from shelfwright.sources.tables import InputTables, get_input_table
from shelfwright.sources.versions import Table, VersionedFolder

CALLS_PER_SECOND = 3.0
CALLS_PER_COMMIT = 1_000

RESPONSES = get_input_table("provider_responses")
REQUESTS = Table("requests")
SEARCH_RESPONSES = Table("search_responses", PROVIDER_RESPONSES)
SEARCH_OUTCOMES = Table("search_outcomes")
# Maps each input table name to the table of rows that searches add to it.
FOUND_TABLES = {
    "works": Table("found_works", WORKS),
    "work_editions": Table("found_work_editions", WORK_EDITIONS),
}

_PASSTHROUGH_TABLES = (
    "legacy_editions",
    "legacy_titles",
    "books",
    "shelves",
    "unknown_isbns",
    *FOUND_TABLES,
)


def fetch_responses(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    service: ProviderService | BulkProviderService | None = None,
    work_editions: bool = False,
    max_concurrent: int = 4,
    calls_per_second: float = CALLS_PER_SECOND,
    calls_per_commit: int = CALLS_PER_COMMIT,
    codes: CodeLists = STANDARD_CODES,
) -> VersionedFolder:
    """Query the providers for legacy ISBNs and catalogue identifiers that have no cached response.

    With `work_editions`, also fetch the editions of works matched to books without an ISBN.
    """
    store = _prepare_output_folder(spark, input_dir, output_dir)
    tables = InputTables(spark, output_dir)
    requests_df = requests.build_lookup_requests(tables.legacy_editions, tables.books)
    if work_editions:
        requests_df = requests_df.unionByName(
            edition_requests(tables, codes)
        ).distinct()
    client = RateLimitedClient(
        store,
        service or make_http_service(),
        max_concurrent,
        calls_per_second,
        calls_per_commit,
    )
    client.fetch(
        requests.filter_unanswered_requests(requests_df, store.read(RESPONSES)),
        RESPONSES,
    )
    return store


def fetch_work_searches(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    service: ProviderService | BulkProviderService | None = None,
    max_concurrent: int = 4,
    calls_per_second: float = CALLS_PER_SECOND,
    calls_per_commit: int = CALLS_PER_COMMIT,
    codes: CodeLists = STANDARD_CODES,
) -> VersionedFolder:
    """Search Open Library for new books without an ISBN and fetch the edition list of each matching work.

    Results are appended to `works` and `work_editions`, and `search_outcomes` records the status of each search.
    Reruns retry only the failed requests.
    """
    store = _prepare_output_folder(spark, input_dir, output_dir)
    tables = InputTables(spark, output_dir)
    client = RateLimitedClient(
        store,
        service or make_http_service(),
        max_concurrent,
        calls_per_second,
        calls_per_commit,
    )
    with scratch_scope(spark):
        new_books = skip_known_books(load_routed_records(tables, codes), tables.books)
        works, editions, outcomes = search_works(
            client, requests.build_search_requests(new_books, tables.legacy_titles)
        )
        results = {"works": works, "work_editions": editions}
        return store.commit(
            replace={
                **{
                    FOUND_TABLES[name]: _append_new_works(
                        df, store.read(FOUND_TABLES[name])
                    )
                    for name, df in results.items()
                },
                **{
                    get_input_table(name): _append_new_works(tables.read(name), df)
                    for name, df in results.items()
                },
                SEARCH_OUTCOMES: outcomes,
            }
        )


def edition_requests(
    tables: InputTables, codes: CodeLists = STANDARD_CODES
) -> DataFrame:
    """Build the edition lookup requests for new legacy records without an ISBN."""
    return requests.build_edition_requests(
        skip_known_books(load_routed_records(tables, codes), tables.books),
        match_works(tables.legacy_titles, tables.works),
        expand_work_editions(tables.works, tables.work_editions),
    )


def get_last_run_responses(store: VersionedFolder) -> DataFrame:
    """Return the responses from the latest `fetch_responses` run, each with its `earlier_attempts` count."""
    last_run_requests = store.read(REQUESTS).select("response_id", "earlier_attempts")
    return store.read(RESPONSES).join(last_run_requests, "response_id")


@dataclass(frozen=True)
class RateLimitedClient:
    """Sends rate-limited provider requests and logs the responses in a versioned directory."""

    store: VersionedFolder
    service: ProviderService | BulkProviderService
    max_concurrent: int
    calls_per_second: float
    calls_per_commit: int

    def fetch(self, requests_df: DataFrame, log_table: Table) -> None:
        """Send each of the already deduplicated requests once and append all responses to `log_table`.

        Responses are committed every `calls_per_commit` calls, so a restart or task retry repeats at most one batch.
        """
        last_id = get_max_id(self.store.read(log_table), "response_id")
        with scratch_scope(self.store.spark):
            # Ordering by key first spreads each provider's calls over the whole run.
            numbered = add_row_numbers(
                requests_df,
                ["lookup_key", "key_type", "provider"],
                "response_id",
                after=last_id,
            )
            queue = self.store.commit(replace={REQUESTS: numbered}).read(REQUESTS)
        for offset in range(last_id, last_id + queue.count(), self.calls_per_commit):
            batch = queue.filter(
                F.col("response_id").between(offset + 1, offset + self.calls_per_commit)
            )
            self.store.commit(append={log_table: self._call(batch)})

    def _call(self, batch: DataFrame) -> DataFrame:
        if isinstance(self.service, BulkProviderService):
            return call_in_bulk(batch, self.service)
        service = with_rate_limit(
            self.service, self.max_concurrent / self.calls_per_second
        )
        return call_providers(batch, service, self.max_concurrent)


class WorkSearchResults(NamedTuple):
    """Rows for the `works` and `work_editions` tables, plus the outcome of each search."""

    works: DataFrame
    editions: DataFrame
    outcomes: DataFrame


def search_works(client: RateLimitedClient, searches: DataFrame) -> WorkSearchResults:
    """Search by `title` and `primary_author` and paginate through each match's editions, reusing cached responses."""
    searches = materialize(
        work_searches.with_search_paths(searches.select("title", "primary_author"))
    )
    results = materialize(
        work_searches.parse_search_results(_fetch_paths(client, searches, "SEARCH"))
    )
    pages = _fetch_edition_pages(client, work_searches.build_first_pages(results))
    parsed_pages = materialize(
        work_searches.read_pages(pages, client.store.read(SEARCH_RESPONSES))
    )
    editions = work_searches.to_edition_rows(parsed_pages)
    outcomes = work_searches.classify_searches(
        searches, results, parsed_pages, editions
    )
    return WorkSearchResults(work_searches.to_work_rows(results), editions, outcomes)


def _fetch_paths(
    client: RateLimitedClient, paths: DataFrame, key_type: str
) -> DataFrame:
    """Fetch each `path` that has no valid cached response, then return the logged responses for the given paths."""
    requests_df = work_searches.to_requests(paths, key_type)

    def read_responses() -> DataFrame:
        return filter_by_keys(
            client.store.read(SEARCH_RESPONSES), requests_df, "lookup_key"
        )

    valid_responses = work_searches.filter_valid_responses(read_responses(), key_type)
    client.fetch(
        requests.filter_unanswered_requests(requests_df, valid_responses),
        SEARCH_RESPONSES,
    )
    return read_responses()


def _fetch_edition_pages(client: RateLimitedClient, pages: DataFrame) -> DataFrame:
    """Paginate through the edition lists starting at `pages` and return `(work_olid, page, path)` for every page.

    Each iteration parses only its own pages and carries forward only the unfinished lists. A bulk service accepts any
    number of requests per call, so pages are prefetched: a list of n pages takes about log2(n) iterations and fewer
    than 2n requests. Other services only follow explicit next-page links.
    """
    prefetch = isinstance(client.service, BulkProviderService)
    pages = materialize(pages)
    batches = []
    in_progress = []
    while not batches or not pages.isEmpty():
        parsed_pages = work_searches.read_pages(
            pages, _fetch_paths(client, pages, "EDITIONS")
        )
        batches.append(materialize(work_searches.filter_reachable_pages(parsed_pages)))
        visited_pages = (
            materialize(union_all([*in_progress, batches[-1]]))
            if in_progress
            else batches[-1]
        )
        pages = materialize(work_searches.build_next_pages(visited_pages, prefetch))
        in_progress = [filter_by_keys(visited_pages, pages, "work_olid")]
    return union_all(batches).select("work_olid", "page", "path")


def _prepare_output_folder(
    spark: SparkSession, input_dir: str, output_dir: str
) -> VersionedFolder:
    """Copy the current input tables to the output directory, preserving its existing responses and search results."""
    tables = InputTables(spark, input_dir)
    store = VersionedFolder(spark, output_dir)
    copies = {} if store.has(RESPONSES) else {RESPONSES.name: tables.provider_responses}
    if files.qualify_path(spark, input_dir) != files.qualify_path(spark, output_dir):
        copies |= {
            name: tables.read(name) for name in _PASSTHROUGH_TABLES if tables.has(name)
        }
    for name, results_table in FOUND_TABLES.items():
        if name in copies and store.has(results_table):
            copies[name] = _append_new_works(copies[name], store.read(results_table))
    return (
        store.commit(replace={get_input_table(name): df for name, df in copies.items()})
        if copies
        else store
    )


def _append_new_works(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    return existing.unionByName(
        incoming.join(existing.select("work_olid").distinct(), "work_olid", "left_anti")
    )
