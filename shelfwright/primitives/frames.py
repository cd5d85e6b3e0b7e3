"""Join and projection helpers that keep query plans efficient on large, skewed tables."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def lookup_join(
    df: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, whose join key may be skewed, to a lookup `table` with one row per key.

    Null keys never match. No broadcast is forced: Spark broadcasts `table` if it is under the size threshold,
    and otherwise adaptive query execution splits the skewed partitions of `df` across tasks.

    Spark splits a skewed partition only if the join reads both sides directly from a shuffle. A table that
    was just aggregated on the join key is not shuffled again, so a plain join to it leaves the hot key in one
    task. A null-safe comparison requires a different partitioning, which forces a shuffle on each side.
    """
    aliases = {key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)}
    lookup = table.filter(
        " AND ".join(f"{key} IS NOT NULL" for key in aliases)
    ).withColumnsRenamed(aliases)
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return df.join(lookup, join_condition, how).drop(*aliases.values())


def filter_by_keys(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi-join a large `table` to the keys in `keys_df`. With few keys, `table` is scanned without a shuffle."""
    return table.join(keys_df.select(key).distinct(), key, "left_semi")


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters and joins do not recompute them.

    The optimiser inlines a projected expression into every predicate that it pushes down. It does not push a
    predicate through the generator that produces the column, so a single-row generator evaluates it only once.
    """
    row = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(row)))


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest `order` in each group, using partial aggregation before the shuffle."""
    value_cols = ", ".join(name for name in df.columns if name not in keys)
    first_row = F.expr(
        f"min_by(struct({value_cols}), struct({', '.join(order)})) AS _first"
    )
    return (
        df.groupBy(*keys).agg(first_row).select(*keys, "_first.*").select(*df.columns)
    )


def get_max_id(df: DataFrame, column: str = "id") -> int:
    """Return the maximum id, or 0 for an empty table, for use as the offset for new ids."""
    return df.selectExpr(f"coalesce(max({column}), 0)").first()[0]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimiser knows is empty, so it can eliminate joins to it."""
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(1).selectExpr(*columns).filter("false")
