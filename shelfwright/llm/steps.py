"""DataFrame transformations shared by corpus operators, and checkpointing for their intermediate tables."""

import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwright.llm.tasks import passthrough_columns, text_digest, sanitize_text
from shelfwright.primitives import files
from shelfwright.primitives.frames import lookup_join
from shelfwright.primitives.scratch import new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Each session's original shuffle cleanup setting, repeated once per active write as a reference count.
_ACTIVE_WRITERS: dict[SparkSession, list[str]] = {}
_ACTIVE_WRITERS_LOCK = threading.Lock()


class CheckpointWorkspace:
    """Stores an operator's intermediate tables in the shared checkpoint directory, where they survive executor loss.

    Intermediate tables are about as large as the corpus, so shuffle files are released as soon as each one is written,
    and exiting the `with` block deletes all checkpoints except those written by `publish`.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: dict[str, DataFrame | None] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        for path in self._made:
            files.remove_folder(self._spark, path)

    def store(self, df: DataFrame, group_rows: int | None = None) -> DataFrame:
        """Materialize `df` for use inside the `with` block. For very wide rows, cap row groups with `group_rows`."""
        path = new_scratch_path(self._spark, "step")
        # Register the path before writing so that partial output is also cleaned up.
        self._made[path] = None
        self._made[path] = stored = self._write(df, path, group_rows)
        return stored

    def release(self, checkpoint: DataFrame) -> None:
        """Delete a checkpoint that is no longer needed."""
        for path in [
            path for path, stored in self._made.items() if stored is checkpoint
        ]:
            files.remove_folder(self._spark, path)
            del self._made[path]

    def publish(self, df: DataFrame) -> DataFrame:
        """Materialize `df` so that it remains available after the `with` block exits."""
        return self._write(df, new_scratch_path(self._spark, "result"))

    def publish_bucketed(self, grouped: DataFrame, key: str) -> DataFrame:
        """Publish a DataFrame just grouped by `key` as a bucketed table, so joins on `key` shuffle only the other side.

        The buckets match the aggregation's shuffle partitions, so each is written as one file. Spark reads bucketed
        tables only through the catalog, so the table is registered just long enough to resolve it.
        """
        conf = self._spark.conf
        table_name = f"bucketed_{uuid.uuid4().hex}"
        num_partitions = conf.get(_INITIAL_PARTITIONS_CONF, None) or conf.get(
            "spark.sql.shuffle.partitions"
        )
        num_buckets = min(
            int(num_partitions), int(conf.get("spark.sql.sources.bucketing.maxBuckets"))
        )
        path = files.qualify_path(self._spark, new_scratch_path(self._spark, "result"))
        try:
            with _shuffle_cleanup_enabled(self._spark):
                grouped.write.bucketBy(num_buckets, key).saveAsTable(
                    table_name, "parquet", path=path, compression="zstd"
                )
            return self._spark.table(table_name)
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def _write(
        self, df: DataFrame, path: str, group_rows: int | None = None
    ) -> DataFrame:
        writer = (
            df.write.option("parquet.block.row.count.limit", group_rows)
            if group_rows
            else df.write
        )
        with _shuffle_cleanup_enabled(self._spark):
            writer.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)


def deduplicate_texts(docs: DataFrame, lowest: Sequence[str] = ()) -> DataFrame:
    """Return `(digest, copies, text, node)` for each distinct text, plus the minimum of each column in `lowest`.

    `node` is a unique id that is nondeterministic until the DataFrame is materialized.
    """
    return (
        docs.select(
            text_digest().alias("digest"), sanitize_text().alias("text"), *lowest
        )
        .groupBy("digest")
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("first(text) AS text"),
            *(F.min(name).alias(name) for name in lowest),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def join_by_digest(
    docs: DataFrame, results: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Left join `docs` to `results` on the text `digest`, returning the `keep` columns and the result columns."""
    result_columns = [name for name in results.columns if name != "digest"]
    rows = docs.select(
        F.struct(*passthrough_columns(keep, result_columns)).alias("_kept"),
        text_digest().alias("digest"),
    )
    return lookup_join(rows, results, "digest").select("_kept.*", *result_columns)


def most_frequent(counts: DataFrame, column: str, total: int, limit: int) -> pa.Table:
    """Return up to `limit` rows with the highest counts in `column`. The counts must sum to at most `total`.

    Counts below `total / (64 * limit)` are filtered out first, so the final task sorts at most `64 * limit` rows.
    """
    return (
        counts.filter(F.col(column) >= total / (64 * limit))
        .orderBy(F.desc(column))
        .limit(limit)
        .toArrow()
    )


def merge_spans(spans: DataFrame, key: str) -> DataFrame:
    """Merge overlapping or adjacent `(start, end)` intervals into a sorted `spans` array for each text `key`."""
    window = Window.partitionBy(key).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.select(key, "start", "end")
        .distinct()
        .withColumn("after_gap", F.col("start") > previous_max_end)
        .withColumn(
            "run",
            F.count_if("after_gap").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(key, "run")
        .agg(F.expr("struct(min(start) AS start, max(end) AS end) AS span"))
        .groupBy(key)
        .agg(F.expr("sort_array(collect_list(span)) AS spans"))
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup on query completion. The last thread to exit restores the session's setting."""
    with _ACTIVE_WRITERS_LOCK:
        writers = _ACTIVE_WRITERS.setdefault(spark, [])
        writers.append(writers[0] if writers else spark.conf.get(_SHUFFLE_CLEANUP_CONF))
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _ACTIVE_WRITERS_LOCK:
            original_value = writers.pop()
            if not writers:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)
                del _ACTIVE_WRITERS[spark]
