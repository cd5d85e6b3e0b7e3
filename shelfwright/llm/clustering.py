"""K-means clustering of embeddings, using heap-ordered bounds to skip most distance computations.

Vectors are quantized to integers first, so the result matches Lloyd's algorithm exactly on any Spark cluster and
with any partitioning.

Vectors are packed into shards of bounded size, each stored in one row with its `shelfwright.llm.bound_heaps`. Each
iteration pops the vectors whose bounds have expired, compares only those with all centroids, and emits per-cluster
deltas. Vectors are never shuffled, so large clusters and duplicates do not cause skew. Shards are checkpointed after
every iteration, so losing an executor reruns only its tasks from that iteration.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from shelfwright.llm import bound_heaps
from shelfwright.llm.arrays import flatten_list_array, to_list_array
from shelfwright.llm.bound_heaps import UNASSIGNED, BoundHeaps
from shelfwright.llm.steps import CheckpointWorkspace
from shelfwright.llm.tasks import Columns, passthrough_columns, map_blocks

# Number of vector components per shard.
SHARD_VALUES = 1 << 18
# Up to this norm of the quantized vectors, every squared distance fits in a signed 64-bit integer.
MAX_VECTOR_NORM = 1.5e9

_RESULT_SCHEMA = "cluster int, distance bigint"
_SHARD_SCHEMA = (
    "heaps array<struct<cluster: int, keys: array<double>, members: array<int>>>,"
    "changes array<struct<cluster: int, size: bigint, sums: array<bigint>>>, rescanned bigint, vectors array<int>"
)
# The Parquet reader batches thousands of rows but stops at row group boundaries, so keep shard row groups small.
_SHARDS_PER_GROUP = 8


@dataclass(frozen=True)
class Clustering:
    """The result of `cluster_vectors`.

    `assignments` has each vector's passthrough columns, its `cluster`, and its squared `distance` to that centroid.
    `clusters` has `(cluster, centroid, size, inertia)`, where the inertia is the sum of those distances, as a decimal.
    `rescanned` is the number of vectors compared with all centroids in each pass.
    """

    assignments: DataFrame
    clusters: DataFrame
    rescanned: list[int]


def cluster_vectors(
    embeddings: DataFrame,
    dimensions: int,
    k: int,
    rounds: int,
    scale: float = 64,
    seed: int = 1,
    keep: Sequence[str] = ("vec_id",),
    shard_values: int = SHARD_VALUES,
) -> Clustering:
    """Cluster `(vec_id, embedding)` rows with `rounds` iterations of Lloyd's algorithm and a final assignment step.

    Each component `x` is quantized to `floor(scale * x)`. The initial centroids are the `k` vectors with the lowest
    SHA-256 of `<seed>:<vec_id>`, or all vectors if there are fewer; null ids sort last, and duplicate ids are ordered
    by vector. Each vector is assigned to the nearest centroid, with ties going to the lowest cluster id. Each centroid
    is updated to the componentwise floor of its cluster's mean, or left unchanged if the cluster is empty. Only the
    `k` centroids pass through the driver.

    A row is dropped unless its embedding has exactly `dimensions` components, all finite. A row whose quantized norm
    exceeds `MAX_VECTOR_NORM` is excluded from clustering, but is returned with a null cluster and distance. Duplicate
    rows count separately, other columns are ignored, and empty input gives empty results.
    """
    if min(dimensions, k, rounds + 1) < 1:
        raise ValueError(
            "Clustering needs a dimension and a centroid, and the rounds cannot be negative."
        )
    spark = embeddings.sparkSession
    quantized_df = _quantize_embeddings(embeddings, dimensions, scale, keep)
    valid_df = quantized_df.filter("in_range")
    centroids = _init_centroids(valid_df, k, seed).reshape(-1, dimensions)
    sizes = np.zeros(len(centroids), object)
    sums = np.zeros(centroids.shape, object)
    drift = np.zeros(len(centroids))
    rescan_counts = []

    with CheckpointWorkspace(spark) as workspace:
        shards = workspace.store(
            _build_shards(valid_df, centroids, shard_values), _SHARDS_PER_GROUP
        )
        for _ in range(rounds):
            rescan_counts.append(_apply_cluster_deltas(shards, sizes, sums))
            new_centroids = np.where(
                sizes[:, None] > 0, sums // np.maximum(sizes, 1)[:, None], centroids
            ).astype(np.int64)
            if np.array_equal(new_centroids, centroids):
                break
            centroids, drift = (
                new_centroids,
                drift + bound_heaps.compute_centroid_drift(centroids, new_centroids),
            )
            shards, previous_shards = (
                workspace.store(_reassign(shards, centroids, drift), _SHARDS_PER_GROUP),
                shards,
            )
            workspace.release(previous_shards)
        else:
            rescan_counts.append(_apply_cluster_deltas(shards, sizes, sums))
        out_of_range_df = quantized_df.filter("NOT in_range").selectExpr(
            "row", "int(NULL) AS cluster", "bigint(NULL) AS distance"
        )
        assigned_df = _unpack_shards(shards, centroids).union(out_of_range_df)
        assignments = workspace.publish(
            assigned_df.select("row.*", "cluster", "distance").drop("_vector")
        )

    cluster_rows = [
        (cluster, centroid.tolist(), size)
        for cluster, (centroid, size) in enumerate(zip(centroids, sizes))
    ]
    clusters = spark.createDataFrame(
        cluster_rows, "cluster int, centroid array<bigint>, size bigint"
    )
    inertias = assignments.groupBy("cluster").agg(
        F.expr("sum(CAST(distance AS decimal(38))) AS inertia")
    )
    clusters = clusters.join(inertias, "cluster", "left").withColumn(
        "inertia", F.expr("coalesce(inertia, 0)")
    )
    return Clustering(assignments, clusters, rescan_counts)


def _quantize_embeddings(
    embeddings: DataFrame, dimensions: int, scale: float, keep: Sequence[str]
) -> DataFrame:
    """Return `(row, vec_id, in_range, vector)` for finite embeddings with the expected number of dimensions.

    `row` holds the passthrough columns.
    """
    values = F.col("embedding").cast("array<double>")
    is_finite = F.forall(values, lambda x: F.abs(x) < float("inf"))
    squared_norm = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x)
    # Add a placeholder field, because Parquet cannot store an empty struct.
    row = F.struct(
        F.lit(True).alias("_vector"),
        *passthrough_columns(keep, ["_vector", "cluster", "distance"]),
    )
    return embeddings.filter((F.size(values) == dimensions) & is_finite).select(
        row.alias("row"),
        "vec_id",
        (squared_norm * float(scale) ** 2 <= MAX_VECTOR_NORM**2).alias("in_range"),
        F.transform(values, lambda x: F.floor(x * scale).try_cast("int")).alias(
            "vector"
        ),
    )


def _init_centroids(df: DataFrame, k: int, seed: int) -> np.ndarray:
    sort_key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    sample_df = (
        df.orderBy(sort_key.asc_nulls_last(), "vector").select("vector").limit(k)
    )
    return np.array([vector for (vector,) in sample_df.collect()], np.int64)


def _build_shards(df: DataFrame, centroids: np.ndarray, shard_values: int) -> DataFrame:
    """Pack each block of rows into a shard and assign its vectors to their nearest centroids."""

    def pack(passthrough: pa.Array, vector_column: pa.Array) -> Columns:
        values = flatten_list_array(vector_column)[0]
        members = np.arange(len(vector_column))
        old_clusters = np.full(len(members), UNASSIGNED)
        zero_drift = np.zeros(len(centroids))
        state = _rescan(
            values, BoundHeaps(), members, old_clusters, centroids, zero_drift
        )
        return [
            to_list_array(passthrough, [0, len(passthrough)]),
            *([part] for part in state),
            to_list_array(values, [0, len(values)]),
        ]

    schema = StructType(
        [
            StructField("rows", ArrayType(df.schema["row"].dataType)),
            *StructType.fromDDL(_SHARD_SCHEMA),
        ]
    )
    return map_blocks(df.select("row", "vector"), pack, schema, shard_values)


def _reassign(shards: DataFrame, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
    """Reassign the vectors whose bounds have expired and return the updated shards."""

    def reassign(
        passthrough: pa.Array, heap_column: pa.Array, vector_column: pa.Array
    ) -> Columns:
        states = [
            _rescan(
                vectors.values.to_numpy(),
                heaps,
                *heaps.pop_expired(drift),
                centroids,
                drift,
            )
            for heaps, vectors in zip(
                map(BoundHeaps, heap_column.to_pylist()), vector_column
            )
        ]
        return [passthrough, *map(list, zip(*states)), vector_column]

    return map_blocks(
        shards.select("rows", "heaps", "vectors"), reassign, shards.schema, SHARD_VALUES
    )


def _rescan(
    values: np.ndarray,
    heaps: BoundHeaps,
    members: np.ndarray,
    old_clusters: np.ndarray,
    centroids: np.ndarray,
    drift: np.ndarray,
) -> tuple[list[dict], list[dict], int]:
    """Push `members` onto their nearest centroids' heaps and return the shard's new `heaps`, `changes` and `rescanned`."""
    vectors = values.reshape(-1, centroids.shape[1])[members].astype(np.int64)
    new_clusters, gaps = bound_heaps.nearest_centroids(vectors, centroids)
    heaps.push(members, new_clusters, gaps + drift[new_clusters])
    return (
        heaps.stored(),
        bound_heaps.compute_cluster_deltas(vectors, old_clusters, new_clusters),
        len(members),
    )


def _apply_cluster_deltas(
    shards: DataFrame, sizes: np.ndarray, sums: np.ndarray
) -> int:
    """Apply the last pass's deltas to `sizes` and `sums` in place and return the number of vectors it rescanned."""
    deltas = shards.selectExpr("inline(changes)").selectExpr(
        "cluster", "size", "posexplode(sums) AS (axis, change)"
    )
    totals = deltas.groupBy("cluster", "axis").agg(
        F.sum("size"), F.sum(F.col("change").cast("decimal(38)"))
    )
    for cluster, axis, size_delta, sum_delta in totals.collect():
        sizes[cluster] += size_delta if axis == 0 else 0
        sums[cluster, axis] += int(sum_delta)
    return shards.selectExpr("coalesce(sum(rescanned), 0)").first()[0]


def _unpack_shards(shards: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return `(row, cluster, distance)` for each vector, taking its cluster from the heap that contains it."""

    def unpack(
        passthrough: pa.Array, heap_column: pa.Array, vector_column: pa.Array
    ) -> Columns:
        vectors = flatten_list_array(vector_column)[0].reshape(-1, centroids.shape[1])
        clusters = np.empty(len(vectors), np.int32)
        offset = 0
        for heaps, size in zip(
            heap_column.to_pylist(), passthrough.value_lengths().to_pylist()
        ):
            for heap in heaps:
                clusters[offset:][heap["members"]] = heap["cluster"]
            offset += size
        return [
            passthrough.flatten(),
            clusters,
            bound_heaps.squared_norms(vectors - centroids[clusters]),
        ]

    schema = StructType(
        [
            StructField("row", shards.schema["rows"].dataType.elementType),
            *StructType.fromDDL(_RESULT_SCHEMA),
        ]
    )
    return map_blocks(
        shards.select("rows", "heaps", "vectors"), unpack, schema, SHARD_VALUES
    )
