"""Call metadata provider APIs from Spark tasks."""

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from typing import Protocol, runtime_checkable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.schemas import PROVIDER_RESPONSES, REQUEST_KEY

# Takes a provider and a request path; returns the status, body and error message. May also raise.
ProviderService = Callable[[str, str], tuple[int | None, str | None, str | None]]

HOSTS = {
    "openlibrary": "https://openlibrary.org",
    "google": "https://www.googleapis.com",
}

TOO_MANY_REQUESTS = 429
# Initial and maximum backoff in seconds after HTTP 429. A task doubles its backoff on each consecutive 429.
FIRST_PAUSE, LONGEST_PAUSE = 15.0, 900.0


@runtime_checkable
class BulkProviderService(Protocol):
    """A service that handles a DataFrame of requests in one call, such as a table-backed mirror of the providers."""

    def reply(self, requests: DataFrame) -> DataFrame:
        """Add `status`, `body` and `error` to each row based on its `provider` and `path`."""


def call_in_bulk(requests: DataFrame, service: BulkProviderService) -> DataFrame:
    """Return the same rows as `call_providers`, using a bulk service that needs no rate limiting or concurrency."""
    responses = service.reply(requests.select("response_id", *REQUEST_KEY, "path"))
    return responses.withColumn("fetched_at", F.current_timestamp()).to(
        PROVIDER_RESPONSES
    )


def make_http_service(
    timeout: float = 30.0, opener: Callable = urllib.request.urlopen
) -> ProviderService:
    """Create a service that calls the providers' public HTTP APIs."""

    def send_request(
        provider: str, path: str
    ) -> tuple[int | None, str | None, str | None]:
        url = HOSTS[provider] + urllib.parse.quote(path, safe="/?&=:,()%")
        try:
            with opener(url, timeout=timeout) as response:
                return response.status, response.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as exc:
            return exc.code, None, str(exc.reason)

    return send_request


def with_rate_limit(
    service: ProviderService,
    interval: float,
    clock: Callable[[], float] = time.monotonic,
    sleep: Callable = time.sleep,
) -> ProviderService:
    """Wrap a service to keep calls at least `interval` seconds apart, with exponential backoff on HTTP 429.

    Each task gets its own copy, so the rate limit applies per task.
    """
    next_call_at, backoff = 0.0, FIRST_PAUSE

    def throttled_call(
        provider: str, path: str
    ) -> tuple[int | None, str | None, str | None]:
        nonlocal next_call_at, backoff
        if (delay := next_call_at - clock()) > 0:
            sleep(delay)
        next_call_at = clock() + interval
        response = service(provider, path)
        if response[0] == TOO_MANY_REQUESTS:
            next_call_at, backoff = clock() + max(backoff, interval), min(
                2 * backoff, LONGEST_PAUSE
            )
        else:
            backoff = FIRST_PAUSE
        return response

    return throttled_call


def call_providers(
    requests: DataFrame, service: ProviderService, max_concurrent: int
) -> DataFrame:
    """Return a response row for each request, which must already have a `response_id` and `path`.

    Runs `max_concurrent` tasks, each making one call at a time. Exceptions are recorded in the row's `error`
    column. The calls are repeated whenever the result is recomputed, so write it once and read it back.
    """
    if max_concurrent < 1:
        raise ValueError("At least one call at a time must be allowed.")

    def fetch_response(provider: str, path: str) -> tuple:
        try:
            status, body, error = service(provider, path)
        except Exception as exc:
            status, body, error = None, None, str(exc) or type(exc).__name__
        return datetime.now(UTC), status, body, error

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            string_type = batch["path"].type
            column_types = {
                "fetched_at": pa.timestamp("us", "UTC"),
                "status": pa.int32(),
                "body": string_type,
                "error": string_type,
            }
            responses = map(
                fetch_response, batch["provider"].to_pylist(), batch["path"].to_pylist()
            )
            batch = batch.drop_columns("path")
            for (name, data_type), values in zip(column_types.items(), zip(*responses)):
                batch = batch.append_column(name, pa.array(values, data_type))
            yield batch

    partitioned_requests = requests.select(
        "response_id", *REQUEST_KEY, "path"
    ).repartition(max_concurrent, "response_id")
    return partitioned_requests.mapInArrow(fetch_partition, PROVIDER_RESPONSES)
