"""Key-sorted Parquet folders with a min/max range index for file pruning.

Rows are globally sorted and split into files, and a small sidecar index records each file's minimum and maximum key.
Lookup keys are matched to these ranges on the executors, so any number of keys is supported. A lookup reads at most
about one file per key regardless of folder size, and far fewer if its keys are clustered.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.primitives import files

# Smaller files reduce the data read per lookup; larger files limit the file count of very large tables.
ROWS_PER_FILE_CONF = "spark.shelfwright.rowsPerIndexedFile"
ROWS_PER_FILE = 1 << 15

_RANGE_INDEX_FILE = "_key_ranges.json"
# Above this fraction of a folder's files, per-file metadata calls cost more than reading the remaining files.
_MAX_FILE_FRACTION = 0.75


def write_sorted(df: DataFrame, folder: str, order: Sequence[str]) -> None:
    """Write `df` to a new folder, sorted by an integer or string key and optionally by a second such column.

    No range index is written if the rows would fit in one file, because a full scan is then cheaper than pruning.
    """
    spark = df.sparkSession
    rows_per_file = int(spark.conf.get(ROWS_PER_FILE_CONF, str(ROWS_PER_FILE)))
    df.orderBy(*order).write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    written = spark.read.schema(df.schema).parquet(folder)
    if len(written.inputFiles()) > 1:
        sort_key = F.when(F.isnotnull(order[0]), F.struct(*order))
        # Collects one row per file, comparable to the file listing that Spark already keeps on the driver.
        file_stats = (
            written.groupBy("_metadata.file_name")
            .agg(F.min(sort_key), F.max(sort_key), F.count("*"))
            .collect()
        )
        if sum(count for *_, count in file_stats) > rows_per_file:
            range_index = sorted(
                (low, high, name)
                for name, low, high, _ in file_stats
                if low is not None
            )
            files.write_text_atomic(
                spark, files.join(folder, _RANGE_INDEX_FILE), json.dumps(range_index)
            )


def build_key_filter(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return the distinct non-null keys of `df`, each with the minimum of the second `order` column, if any."""
    key, *bound_cols = order
    non_null_keys = df.select(*order).filter(F.isnotnull(key))
    return (
        non_null_keys.groupBy(key).agg(
            *(F.min(name).alias(name) for name in bound_cols)
        )
        if bound_cols
        else non_null_keys.distinct()
    )


def prune_files(folders: Sequence[str], key_filter: DataFrame) -> list[str]:
    """Return the paths in `folders` that may contain rows matching `key_filter` (see `build_key_filter`).

    The folder path itself is returned if it has no range index or if most of its files are needed.
    """
    ranges = {
        folder: _read_ranges(key_filter.sparkSession, folder) for folder in folders
    }
    full_scan_folders = [folder for folder in folders if ranges[folder] is None]
    indexed_folders = [folder for folder in folders if ranges[folder]]
    if not indexed_folders:
        return full_scan_folders
    lower_bounds = [
        [low[0] for low, _, _ in ranges[folder]] for folder in indexed_folders
    ]
    upper_bounds = [
        [tuple(high) for _, high, _ in ranges[folder]] for folder in indexed_folders
    ]

    def find_matching_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        files_by_folder = [set() for _ in lower_bounds]
        for batch in batches:
            for key in zip(*(column.to_pylist() for column in batch.columns)):
                for file_indices, min_keys, max_keys in zip(
                    files_by_folder, lower_bounds, upper_bounds
                ):
                    file_indices.update(
                        range(
                            bisect_left(max_keys, key), bisect_right(min_keys, key[0])
                        )
                    )
        for folder_index, file_indices in enumerate(files_by_folder):
            if file_indices:
                yield pa.record_batch(
                    {
                        "folder": [folder_index] * len(file_indices),
                        "file": list(file_indices),
                    }
                )

    matches = sorted(
        key_filter.mapInArrow(find_matching_files, "folder bigint, file bigint")
        .distinct()
        .collect()
    )
    file_paths = []
    for folder_index, folder_matches in groupby(matches, itemgetter(0)):
        folder = indexed_folders[folder_index]
        matched_paths = [
            files.join(folder, ranges[folder][file_index][-1])
            for _, file_index in folder_matches
        ]
        if len(matched_paths) > _MAX_FILE_FRACTION * len(ranges[folder]):
            full_scan_folders.append(folder)
        else:
            file_paths += matched_paths
    return full_scan_folders + file_paths


def apply_key_filter(df: DataFrame, key_filter: DataFrame) -> DataFrame:
    """Return the rows that match a key in `key_filter` and are at or above that key's lower bound, if any."""
    key, *bound_cols = key_filter.columns
    condition = " AND ".join(
        [
            f"{key} <=> _wanted_{key}",
            *(f"{name} >= _wanted_{name}" for name in bound_cols),
        ]
    )
    return df.join(
        key_filter.toDF(*(f"_wanted_{name}" for name in key_filter.columns)),
        F.expr(condition),
        "left_semi",
    )


@lru_cache(maxsize=256)
def _read_ranges(spark: SparkSession, folder: str) -> list | None:
    """Read each file's `(low, high, name)` in ascending order. Safe to cache, as written folders are immutable."""
    path = files.join(folder, _RANGE_INDEX_FILE)
    return (
        json.loads(files.read_text(spark, path)) if files.exists(spark, path) else None
    )
