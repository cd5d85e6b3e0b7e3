"""Tests for the fetch jobs, using fake services with no network access."""

import io
import json
import math
import re
import urllib.error
from collections import Counter

import pytest
from pyspark import TaskContext

from shelfwright.jobs import fetch, imports
from shelfwright.sources.providers import make_http_service, with_rate_limit
from shelfwright.sources.tables import InputTables
from shelfwright.sources.versions import VersionedFolder
from tests.support import SHELVES, edition, isbn10, response, rows, title_row

NO_RATE_LIMIT = {"calls_per_second": math.inf}


def make_logging_service(log_path):
    """Build a fake service that logs calls to a file. Google returns 503, and Open Library times out on OCLC lookups."""

    def call(provider, path):
        with open(log_path, "a") as log_file:
            log_file.write(f"{TaskContext.get().partitionId()} {path}\n")
        if "OCLC" in path:
            raise TimeoutError("timed out")
        return (503, None, "unavailable") if provider == "google" else (200, "{}", None)

    return call


def read_logged_calls(log_path):
    return [line.split(" ", 1) for line in log_path.read_text().splitlines()]


def test_stores_failures_and_retries_only_failed_requests(
    spark, tables, folder, tmp_path
):
    data_dir = tables(
        legacy_editions=[edition(key, "Is", isbn10(key % 2)) for key in range(4)],
        books=[
            {"id": 1, "isbn": isbn10(0), "oclc": "55", "lccn": "66", "goodreads": "77"}
        ],
        provider_responses=[
            response(8, "openlibrary", "66", "<html>", key_type="lccn"),
            response(9, "openlibrary", isbn10(1), None, status=429),
        ],
    )
    first = fetch.fetch_responses(
        spark,
        data_dir,
        folder("out"),
        service=make_logging_service(tmp_path / "first"),
        **NO_RATE_LIMIT,
    )
    assert rows(
        fetch.get_last_run_responses(first),
        "provider",
        "lookup_key",
        "status",
        "error",
        "earlier_attempts",
    ) == [
        ("google", isbn10(1), 503, "unavailable", 0),
        ("openlibrary", "55", None, "timed out", 0),
        ("openlibrary", isbn10(1), 200, None, 1),
    ]
    assert len(read_logged_calls(tmp_path / "first")) == 3

    second = fetch.fetch_responses(
        spark,
        data_dir,
        folder("out"),
        service=make_logging_service(tmp_path / "second"),
        **NO_RATE_LIMIT,
    )
    assert rows(
        fetch.get_last_run_responses(second), "lookup_key", "earlier_attempts"
    ) == [("55", 1), (isbn10(1), 1)]
    assert rows(second.read(fetch.RESPONSES), "response_id") == [
        (response_id,) for response_id in range(8, 15)
    ]


def test_interrupted_run_keeps_committed_responses_and_respects_concurrency_limit(
    spark, tables, folder, tmp_path, monkeypatch
):
    data_dir = tables(
        books=[{"id": book_id, "lccn": str(book_id)} for book_id in range(30)]
    )
    options = {
        "service": make_logging_service(tmp_path / "log"),
        "max_concurrent": 2,
        "calls_per_commit": 12,
        **NO_RATE_LIMIT,
    }
    first_batch_only = iter([fetch.call_providers])
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            fetch, "call_providers", lambda *args: next(first_batch_only)(*args)
        )
        fetch.fetch_responses(spark, data_dir, folder("out"), **options)
    assert len(read_logged_calls(tmp_path / "log")) == 12

    store = fetch.fetch_responses(spark, data_dir, folder("out"), **options)
    partition_ids, paths = zip(*read_logged_calls(tmp_path / "log"))
    assert store.read(fetch.RESPONSES).count() == 30
    assert list(Counter(paths).values()) == [1] * 30
    assert set(partition_ids) == {"0", "1"}


def test_import_reads_fetched_responses_for_isbn_and_work_routes(spark, tables, folder):
    def always_hit_service(provider, path):
        match = re.search("bibkeys=([^&]*)", path)
        return (
            200,
            json.dumps(
                {match[1]: {"title": match[1], "identifiers": {}}} if match else {}
            ),
            None,
        )

    data_dir = tables(
        shelves=SHELVES,
        legacy_editions=[edition(1, "Is", isbn10(1)), edition(2, "Sne")],
        legacy_titles=[title_row(1, "Is"), title_row(2, "Sne", author=None)],
        works=[{"work_olid": "OL1W", "title": "Sne"}],
        work_editions=[{"work_olid": "OL1W", "pos": 0, "edition_olid": "OL5M"}],
    )
    for export_dir in (tables(legacy_editions=[edition(1, "Is", isbn10(1))]), data_dir):
        fetch.fetch_responses(
            spark,
            export_dir,
            folder("fetched"),
            service=always_hit_service,
            work_editions=True,
            **NO_RATE_LIMIT,
        )
    catalog = imports.import_catalog(spark, folder("fetched"), folder("catalog"))
    assert rows(catalog.books(), "id", "title") == [
        (1, f"ISBN:{isbn10(1)}"),
        (2, "OLID:OL5M"),
    ]


def test_rate_limiter_spaces_calls_and_backs_off_exponentially_on_429():
    clock_times = [100.0]
    call_times = []
    statuses = iter([200, 200, 429, 429, 200, 429, 200])

    def service(provider, path):
        call_times.append(clock_times[-1] - 100)
        return next(statuses), None, None

    call = with_rate_limit(
        service,
        2,
        clock=lambda: clock_times[-1],
        sleep=lambda seconds: clock_times.append(clock_times[-1] + seconds),
    )
    for _ in range(7):
        call("google", "/")
    assert call_times == [0, 2, 4, 19, 49, 51, 66]


def test_fetch_job_respects_rate_limit(spark, tables, folder):
    data_dir = tables(
        books=[{"id": book_id, "lccn": str(book_id)} for book_id in range(12)]
    )
    options = {
        "service": lambda *_: (200, "{}", None),
        "max_concurrent": 2,
        "calls_per_second": 10.0,
    }
    timestamps = rows(
        fetch.get_last_run_responses(
            fetch.fetch_responses(spark, data_dir, folder("out"), **options)
        ),
        "fetched_at",
    )
    assert (timestamps[-1][0] - timestamps[0][0]).total_seconds() >= 0.99


def test_work_search_paginates_retries_only_failures_and_feeds_import(
    spark, tables, folder, tmp_path
):
    def make_service(log_path, is_healthy):
        def call(provider, path):
            with open(log_path, "a") as log_file:
                log_file.write(f"0 {path}\n")
            if match := re.search("bibkeys=([^&]*)", path):
                body = {match[1]: {"title": match[1], "identifiers": {}}}
            elif "title=Br" in path and not is_healthy:
                return 200, "<html>", None
            elif "title=Br" in path:
                body = {
                    "docs": [
                        {
                            "key": "/works/OL7M",
                            "title": "Bræ",
                            "author_name": ["Ida Berg"],
                        }
                    ]
                }
            elif "search" in path:
                work = {
                    "key": "/works/OL1W",
                    "title": "Is & sne",
                    "author_name": ["Ida Berg"],
                }
                body = {"docs": [work] if "title=Is" in path else []}
            elif "offset" not in path:
                body = {
                    "entries": [{"key": "/books/OL9M"}],
                    "links": {"next": "/works/OL1W/editions.json?offset=1"},
                }
            elif is_healthy:
                body = {"entries": [{"key": "/books/OL2M"}]}
            else:
                raise TimeoutError("timed out")
            return 200, json.dumps(body), None

        return call

    titles = ["Is & sne", "Is & sne", "Is, sne", "Bræ", "Intet"]
    editions = [edition(key, title) for key, title in enumerate(titles)]
    data_dir = tables(
        shelves=SHELVES,
        legacy_editions=editions,
        legacy_titles=map(title_row, range(4), titles[1:]),
    )
    columns = ("title", "outcome", "work_olid", "edition_olids")

    first = fetch.fetch_work_searches(
        spark,
        data_dir,
        folder("out"),
        service=make_service(tmp_path / "1", False),
        **NO_RATE_LIMIT,
    )
    assert len(read_logged_calls(tmp_path / "1")) == 6
    assert rows(first.read(fetch.SEARCH_OUTCOMES), *columns) == [
        ("Bræ", "failed", None, []),
        ("Intet", "miss", None, []),
        ("Is & sne", "failed", "OL1W", []),
        ("Is, sne", "failed", "OL1W", []),
    ]

    second = fetch.fetch_work_searches(
        spark,
        data_dir,
        folder("out"),
        service=make_service(tmp_path / "2", True),
        **NO_RATE_LIMIT,
    )
    assert len(read_logged_calls(tmp_path / "2")) == 2
    outcomes = rows(second.read(fetch.SEARCH_OUTCOMES), *columns)
    assert (outcomes[0], outcomes[2]) == (
        ("Bræ", "hit", "OL7M", ["OL7M"]),
        ("Is & sne", "hit", "OL1W", ["OL9M", "OL2M"]),
    )

    lookup_service = make_service(tmp_path / "3", True)
    fetch.fetch_responses(
        spark,
        data_dir,
        folder("out"),
        service=lookup_service,
        work_editions=True,
        **NO_RATE_LIMIT,
    )
    assert rows(InputTables(spark, folder("out")).works, "work_olid") == [
        ("OL1W",),
        ("OL7M",),
    ]
    catalog = imports.import_catalog(spark, folder("out"), folder("catalog"))
    assert rows(catalog.books(), "title") == [
        ("Intet",),
        ("OLID:OL2M",),
        ("OLID:OL7M",),
    ]


class PaginatedEditionsService:
    """Fake bulk service with one work and one edition per offset. `link` is a SQL expression for the next offset."""

    def __init__(self, link, failing=-1):
        self.link = link
        self.failing = failing
        self.calls = []

    def reply(self, requests):
        self.calls.append([path for (path,) in rows(requests, "path")])
        next_link_expr = f"concat('/works/OL1W/editions.json?offset=', {self.link})"
        page_expr = f"struct(array(struct(concat('/books/OL', at, 'M') key)) entries, struct({next_link_expr} next) links)"
        return requests.selectExpr(
            "*", "int(concat(0, regexp_extract(path, 'offset=([0-9]+)'))) AS at"
        ).selectExpr(
            *requests.columns,
            f"if(at = {self.failing}, 503, 200) AS status",
            f"""if(key_type = 'SEARCH', '{{"docs": [{{"key": "/works/OL1W"}}]}}', to_json({page_expr})) AS body""",
            "string(NULL) AS error",
        )

    def search(self, spark, root):
        searches_df = spark.range(1).selectExpr(
            "'Is' AS title", "'Ida Berg' AS primary_author"
        )
        result = fetch.search_works(
            fetch.RateLimitedClient(
                VersionedFolder(spark, root), self, 1, math.inf, 1_000
            ),
            searches_df,
        )
        return rows(result.outcomes, "outcome", "edition_olids")


def test_long_edition_list_uses_few_bulk_calls_and_retries_only_failed_page(
    spark, folder
):
    link = "if(at < 27, at + 1, NULL)"
    failing_service = PaginatedEditionsService(link, failing=20)
    healthy_service = PaginatedEditionsService(link)
    assert failing_service.search(spark, folder("out")) == [("failed", [])]
    assert list(map(len, failing_service.calls)) == [1, 1, 2, 4, 8, 16]
    assert set(
        Counter(path for call in failing_service.calls for path in call).values()
    ) == {1}
    assert healthy_service.search(spark, folder("out")) == [
        ("hit", [f"OL{offset}M" for offset in range(28)])
    ]
    assert healthy_service.calls == [["/works/OL1W/editions.json?offset=20"]]


def test_prefetched_pages_are_ignored_unless_linked(spark, folder):
    service = PaginatedEditionsService(
        "CASE at WHEN 1 THEN 5 WHEN 6 THEN 5 ELSE at + 1 END", failing=9
    )
    assert service.search(spark, folder("out")) == [
        ("hit", ["OL0M", "OL1M", "OL5M", "OL6M"])
    ]


def test_http_service_url_encodes_keys_and_returns_http_errors_as_rows():
    class FakeResponse(io.BytesIO):
        status = 200

    def opener(url, timeout):
        if "googleapis" in url:
            raise urllib.error.HTTPError(url, 429, "Too Many Requests", None, None)
        return FakeResponse(url.encode())

    service = make_http_service(opener=opener)
    assert service("google", "/books") == (429, None, "Too Many Requests")
    assert service("openlibrary", "/api/books?bibkeys=LCCN:a 1&format=json") == (
        200,
        "https://openlibrary.org/api/books?bibkeys=LCCN:a%201&format=json",
        None,
    )
