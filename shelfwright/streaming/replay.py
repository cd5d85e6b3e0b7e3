"""Replay an archived log through a streaming job that requires ordered batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwright.primitives.ordering import compute_quantile_boundaries


def replay_in_order(
    log: DataFrame,
    order_col: str,
    landing_dir: str,
    run_job: Callable[[], StreamingQuery],
    max_batches: int = 2,
) -> None:
    """Write the log in up to `max_batches` ascending ranges of `order_col`, running the job to completion after each.

    An archive stores rows in arrival order, some of them days late, so its files cannot be replayed
    directly. The job is not running while a batch is written, so it never reads a partial batch.
    """
    batches, remaining = [], log
    for boundary in compute_quantile_boundaries(log, order_col, max_batches):
        batches.append(remaining.filter(F.col(order_col) <= boundary))
        remaining = log.filter(F.col(order_col) > boundary)
    for batch in [*batches, remaining]:
        batch.write.mode("append").parquet(landing_dir)
        run_job().awaitTermination()
