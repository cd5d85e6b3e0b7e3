"""Read landing directories as a stream and commit each micro-batch exactly once."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from shelfwright.primitives import files
from shelfwright.primitives.frames import union_all
from shelfwright.primitives.scratch import scratch_scope
from shelfwright.sources.versions import JobStep, Table, VersionedFolder

# One or more landing directories, such as one per scanner feed. A path to a single file is also accepted.
FeedPaths = str | Sequence[str]


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings. Without an `interval`, the job processes the available files and then stops.

    A batch has at most `files_per_batch` files if set, otherwise about `bytes_per_batch` bytes, so a backlog is
    committed incrementally.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    bytes_per_batch: int = 16 << 30


AVAILABLE_NOW = TriggerConfig()


def read_feeds(
    spark: SparkSession,
    feeds: FeedPaths,
    schema: StructType,
    trigger_config: TriggerConfig,
) -> DataFrame:
    """Read all feeds with the given schema and union them into one stream."""

    def read_feed(path: str) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if trigger_config.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", trigger_config.bytes_per_batch)
        if files.is_file(spark, path):
            # The file stream source requires a directory or a glob, so match a single file with a glob.
            parent_dir, _, file_name = files.qualify_path(spark, path).rpartition("/")
            path = files.join(parent_dir, f"{{{file_name}}}")
        return reader.parquet(path)

    return union_all(map(read_feed, [feeds] if isinstance(feeds, str) else feeds))


def build_stream_writer(
    stream: DataFrame, state_dir: str, trigger_config: TriggerConfig
) -> DataStreamWriter:
    """Build a stream writer with the configured trigger and a checkpoint in the state directory."""
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    return stream.writeStream.option(
        "checkpointLocation", _get_checkpoint_path(state_dir)
    ).trigger(**trigger)


def commit_batches(
    stream: DataFrame,
    state_dir: str,
    target: VersionedFolder,
    commit_batch: Callable[[DataFrame, JobStep], object],
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Start the stream, passing `commit_batch` each batch's new or changed rows and the step to record in `target`."""
    spark = stream.sparkSession
    stream_name = _get_stream_name(spark, state_dir)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        step = JobStep(stream_name, batch_id)
        if target.has_done(step):
            # A replayed batch must still be executed to rebuild its aggregation state.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(spark):
            commit_batch(batch, step)

    return (
        build_stream_writer(stream, state_dir, trigger_config)
        .outputMode("update")
        .foreachBatch(process_batch)
        .start()
    )


def upsert_batches(
    stream: DataFrame, state_dir: str, table: Table, trigger_config: TriggerConfig
) -> StreamingQuery:
    """Upsert a streaming aggregate into a keyed table in the state directory, writing only changed rows."""
    state = VersionedFolder(stream.sparkSession, state_dir)
    return commit_batches(
        stream,
        state_dir,
        state,
        lambda batch, step: state.commit(append={table: batch}, step=step),
        trigger_config,
    )


def _get_checkpoint_path(state_dir: str) -> str:
    return files.join(state_dir, "checkpoint")


def _get_stream_name(spark: SparkSession, state_dir: str) -> str:
    """Get or create a stream name unique to the checkpoint, because batch IDs restart with a new checkpoint."""
    path = files.join(_get_checkpoint_path(state_dir), "stream-name")
    if not files.exists(spark, path):
        files.write_text_atomic(spark, path, f"stream-{uuid.uuid4().hex}")
    return files.read_text(spark, path)
