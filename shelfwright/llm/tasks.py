"""Run vectorised functions over a DataFrame of texts in bounded-size blocks."""

import threading
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwright.llm.arrays import to_list_array, run_offsets

ID_COLUMNS = ("doc_id",)
BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 1 << 14
BATCH_BYTES = 8 << 20
MAX_PREFETCH_BATCHES = 32

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[pa.Array | np.ndarray | list]


def sanitize_text(text: Column | str = "text") -> Column:
    """Return the text as non-null, valid UTF-8, the form that every operator expects."""
    text = F.col(text) if isinstance(text, str) else text
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def text_digest(text: Column | str = "text") -> Column:
    """Return a SHA-256 digest for deduplicating identical texts and joining results without the full text."""
    return F.unhex(F.sha2(sanitize_text(text), 256))


def passthrough_columns(
    keep: Sequence[str], result_names: Iterable[str]
) -> list[Column]:
    """Return the columns in `keep` that are not overwritten by a result column."""
    overwritten = {name.lower() for name in result_names}
    return [
        F.col(f"`{name.replace('`', '``')}`")
        for name in keep
        if name.lower() not in overwritten
    ]


def iter_block_bounds(
    column: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[int, int]]:
    """Split a text or list column into row ranges of at most `BLOCK_ROWS` rows and `block_bytes` plus one value."""
    is_list = pa.types.is_list(column.type)
    sizes = (
        (pc.list_value_length(column) if is_list else pc.binary_length(column))
        .fill_null(0)
        .to_numpy()
    )
    start_offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    return pairwise(
        run_offsets(
            start_offsets // block_bytes, np.arange(len(sizes)) // BLOCK_ROWS
        ).tolist()
    )


class PrefetchingReader:
    """Iterator over a task's input batches that prefetches while the task is blocked writing output.

    Input and output share one socket with the executor. If its buffers fill in both directions, TCP can drop the
    packets that would unblock the output, deadlocking the task. Consuming some input breaks the deadlock. Prefetching
    is capped at `MAX_PREFETCH_BATCHES` and stays small, as an executor only sends input while it can accept output.
    """

    def __init__(self, batches: Iterable[pa.RecordBatch], patience: float = 1.0):
        self._batches = iter(batches)
        self._patience = patience
        self._early: deque[pa.RecordBatch] = deque()
        self._ending: Exception | None = None
        self._reading = threading.Lock()

    def __iter__(self) -> Self:
        return self

    def __next__(self) -> pa.RecordBatch:
        with self._reading:
            if self._early:
                return self._early.popleft()
            if self._ending:
                raise self._ending
            return next(self._batches)

    @contextmanager
    def reading_on_if_stalled(self) -> Iterator[None]:
        """Prefetch in a background thread if the `with` block takes longer than `patience` seconds."""
        output_sent = threading.Event()
        threading.Thread(
            target=self._read_until, args=[output_sent], daemon=True
        ).start()
        try:
            yield
        finally:
            output_sent.set()

    def _read_until(self, output_sent: threading.Event) -> None:
        output_sent.wait(self._patience)
        while (
            not (output_sent.is_set() or self._ending)
            and len(self._early) < MAX_PREFETCH_BATCHES
        ):
            with self._reading:
                try:
                    self._early.append(next(self._batches))
                except Exception as exc:
                    self._ending = exc


def map_blocks(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: StructType | str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `func` to the columns of each block of `df` and return a DataFrame with the given `schema`.

    Blocks are sized by the last column. Sets the session's Arrow batch size limit to `BATCH_BYTES` if it is not
    already configured, because Spark's default lets every Python worker hold hundreds of megabytes of text.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        reader = PrefetchingReader(batches)
        for batch in reader:
            for start, end in iter_block_bounds(batch.columns[-1], block_bytes):
                result = _to_record_batch(func(*batch[start:end].columns), arrow_schema)
                with reader.reading_on_if_stalled():
                    yield result

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], Columns],
    schema: str,
    tasks: int | None = None,
) -> DataFrame:
    """Group `df` by `key` and apply `func` to each group. The caller must ensure that group sizes are bounded.

    Spark sizes partitions by bytes, so too many small but expensive groups can end up in one task. Pass `tasks` to
    set the partition count explicitly, with a minimum of two per core.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    if tasks is not None:
        df = df.repartition(
            max(tasks, 2 * df.sparkSession.sparkContext.defaultParallelism), key
        )

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    return df.groupBy(key).applyInArrow(process_group, schema)


def annotate(
    docs: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    keep: Sequence[str],
    inputs: Sequence[Column] | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the `keep` columns plus the columns that `func` computes from `inputs` (by default, the text)."""
    result_schema = StructType.fromDDL(schema)
    passthrough = passthrough_columns(keep, result_schema.names)
    columns = [*passthrough, *(inputs or [sanitize_text()])]
    num_passthrough = len(passthrough)
    return map_blocks(
        docs.select(*(column.alias(f"_{i}") for i, column in enumerate(columns))),
        lambda *block: [*block[:num_passthrough], *func(*block[num_passthrough:])],
        StructType([*docs.select(*passthrough).schema, *result_schema]),
        block_bytes,
    )


def pack_by_key(keys: np.ndarray, *columns: np.ndarray | pa.Array) -> Columns:
    """Return one row per key, with each column's values collected into a list in input order.

    Shuffling packed rows is much cheaper than shuffling one row per value.
    """
    order = np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys))) & 0xFFFFFFFF
    offsets = run_offsets(keys[order])
    return [
        keys[order[offsets[:-1]]],
        *(to_list_array(column.take(order), offsets) for column in columns),
    ]


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
