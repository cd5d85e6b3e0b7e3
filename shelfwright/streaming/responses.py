"""A cache of provider responses, updated from the stream of request attempts."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwright.operators.responses import normalize_key_types
from shelfwright.schemas import (
    INT,
    LONG,
    PROVIDER_RESPONSES,
    REQUEST_KEY,
    TEXT,
    TIME,
    build_schema,
)
from shelfwright.sources.versions import Table
from shelfwright.streaming.runner import (
    AVAILABLE_NOW,
    FeedPaths,
    TriggerConfig,
    read_feeds,
    upsert_batches,
)

RESPONSE_CACHE = Table(
    "response_cache",
    build_schema(
        **dict.fromkeys(REQUEST_KEY, TEXT),
        response_id=LONG,
        fetched_at=TIME,
        body=TEXT,
        last_status=INT,
        last_error=TEXT,
    ),
    key=REQUEST_KEY,
)


def cache_responses(
    spark: SparkSession,
    feeds: FeedPaths,
    state_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain `response_cache`: the latest successful response and the latest attempt's outcome per request key.

    Both are selected by the maximum `(fetched_at, response_id)`, so a failed, duplicate or late-arriving older
    response never overwrites the cached body.
    """
    ordering_key = "struct(fetched_at, response_id)"
    cache = (
        normalize_key_types(read_feeds(spark, feeds, PROVIDER_RESPONSES, pace))
        .groupBy(*reversed(REQUEST_KEY))
        .agg(
            F.expr(
                f"max_by(struct(response_id, fetched_at, body), if(status = 200, {ordering_key}, NULL)) AS good"
            ),
            F.expr(
                f"max_by(struct(status AS last_status, error AS last_error), {ordering_key}) AS last_attempt"
            ),
        )
        .selectExpr(*REQUEST_KEY, "good.*", "last_attempt.*")
    )
    return upsert_batches(cache, state_dir, RESPONSE_CACHE, pace)
