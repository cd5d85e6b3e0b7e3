"""Row numbers and running aggregates that scale to groups of any size.

A window function sends each group to a single task. To avoid this, sorted rows are split into similarly sized slices
that are processed independently, and only one summary row per group and slice goes through the group-level window.
"""

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.primitives.scratch import materialize

# Sampling this many keys per quantile bucket keeps bucket sizes within about 15 percent of the mean.
KEYS_PER_SHARE = 50


def add_row_numbers(
    df: DataFrame, order: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers as `output_col`, sorted by `order` and starting at `after + 1`."""
    sliced = _materialize_sorted_slices(df, order)
    offsets = {}
    # Collects only one row per partition, regardless of table size.
    for slice_id, row_count, last_slot in sorted(
        _count_slice_rows(sliced, []).collect()
    ):
        after += row_count
        offsets[slice_id] = after - last_slot
    offsets_json = json.dumps(
        [offsets.get(slice_id) for slice_id in range(max(offsets, default=0) + 1)]
    )
    return sliced.selectExpr(
        *df.columns,
        f"_slot + from_json('{offsets_json}', 'array<bigint>')[_slice] AS {output_col}",
    )


def add_group_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col`, numbering each group's rows consecutively from 1 by `order`. Group keys must not be null."""
    sliced = _materialize_sorted_slices(df, [*group_cols, *order])
    running_count = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy("_slice")
    )
    offsets = _count_slice_rows(sliced, group_cols).withColumn(
        "_shift", running_count - F.col("_last_slot")
    )
    return sliced.join(offsets, [*group_cols, "_slice"]).selectExpr(
        *df.columns, f"_slot + _shift AS {output_col}"
    )


def add_preceding_aggregates(
    events: DataFrame,
    by: str,
    order: str,
    latest: Mapping[str, str],
    counts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add aggregates over the preceding events in each event's `by` group.

    `latest` maps an output column to a SQL expression and gives its last non-null value among the preceding
    events. `counts` maps an output column to a SQL predicate and gives the number of preceding events that match
    it. `by` must be non-null, and `order` must be numeric and unique. `events` is scanned several times, so pass a
    materialized DataFrame.
    """
    counts = counts or {}
    sliced = _with_quantile_slices(events, order)
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    slice_window = (
        f"OVER (PARTITION BY {by}, _slice ORDER BY {order} {preceding_frame})"
    )
    group_window = f"OVER (PARTITION BY {by} ORDER BY _slice {preceding_frame})"

    summary_exprs = []
    prefix_exprs = []
    output_exprs = []
    for name, expr in latest.items():
        summary_exprs.append(
            f"max_by({expr}, {order}) FILTER (WHERE ({expr}) IS NOT NULL) AS {name}"
        )
        prefix_exprs.append(f"last({name}, true) {group_window} AS _carried_{name}")
        output_exprs.append(
            f"coalesce(last({expr}, true) {slice_window}, _carried_{name}) AS {name}"
        )
    for name, condition in counts.items():
        summary_exprs.append(f"count_if({condition}) AS {name}")
        prefix_exprs.append(
            f"coalesce(sum({name}) {group_window}, 0) AS _carried_{name}"
        )
        output_exprs.append(
            f"count_if({condition}) {slice_window} + _carried_{name} AS {name}"
        )

    prefix_aggregates = (
        sliced.groupBy(by, "_slice")
        .agg(*map(F.expr, summary_exprs))
        .selectExpr(by, "_slice", *prefix_exprs)
    )
    return sliced.join(prefix_aggregates, [by, "_slice"]).selectExpr(
        *events.columns, *output_exprs
    )


def _materialize_sorted_slices(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Globally sort and materialize `df`, adding the partition id `_slice` and a consecutive `_slot` within it."""
    return materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _slot",
        )
    )


def _count_slice_rows(sliced: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return sliced.groupBy(*group_cols, "_slice").agg(
        F.expr("count(*) AS _rows"), F.expr("max(_slot) AS _last_slot")
    )


def _with_quantile_slices(df: DataFrame, order: str) -> DataFrame:
    """Add `_slice`, a quantile bucket id that increases with `order`, with one bucket per shuffle partition."""
    num_slices = max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    boundaries = sorted(
        {
            float(boundary)
            for boundary in compute_quantile_boundaries(df, order, num_slices)
        }
    ) or [0.0]
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol=order, outputCol="_slice"
    )
    return bucketizer.transform(df).withColumn("_slice", F.expr("int(_slice)"))


def compute_quantile_boundaries(
    df: DataFrame, column: str, num_buckets: int
) -> list[int]:
    """Return up to `num_buckets - 1` ascending boundaries that split a numeric column into similarly sized buckets.

    About `KEYS_PER_SHARE` keys are sampled per bucket, regardless of table size. The choice of sample
    affects only how balanced the buckets are.
    """
    fraction = min(1.0, KEYS_PER_SHARE * num_buckets / max(df.count(), 1))
    keys = sorted(
        key for (key,) in df.select(column).sample(fraction, seed=0).collect()
    )
    return (
        sorted(
            {
                keys[len(keys) * bucket // num_buckets]
                for bucket in range(1, num_buckets)
            }
        )
        if keys
        else []
    )
