import math
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfwright.llm.bound_heaps import BoundHeaps, compute_centroid_drift
from shelfwright.llm.clustering import cluster_vectors
from shelfwright.llm.queries import embedding_clusters
from shelfwright.llm.steps import CheckpointWorkspace
from tests.llm.support import (
    read_rows,
    assert_rows_equal,
    sha256,
    with_conflicting_columns,
)

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def reference_kmeans(rows, dimensions, k, rounds, scale=64):
    """Run brute-force k-means and return `(vec_id, cluster, distance)` per valid vector, plus the centroids."""
    vectors = [
        (vec_id, [math.floor(scale * x) for x in vector])
        for vec_id, vector in rows
        if vector
        and len(vector) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    hash_ordered = sorted(
        vectors, key=lambda row: (row[0] is None, sha256(f"1:{row[0]}"), row[1])
    )
    centroids = [vector for _, vector in hash_ordered[:k]]

    def find_nearest_centroid(vector):
        return min(
            (sum((x - c) ** 2 for x, c in zip(vector, centroid)), i)
            for i, centroid in enumerate(centroids)
        )

    for _ in range(rounds):
        clusters = [[] for _ in centroids]
        for _, vector in vectors:
            clusters[find_nearest_centroid(vector)[1]].append(vector)
        centroids = [
            [sum(coords) // len(members) for coords in zip(*members)] or previous
            for members, previous in zip(clusters, centroids)
        ]
    return [
        (vec_id, *reversed(find_nearest_centroid(vector))) for vec_id, vector in vectors
    ], centroids


def make_blobs(seed, count, dimensions, cluster_std):
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(6, dimensions))
    return list(
        enumerate(
            (
                centers[rng.integers(0, 6, count)]
                + rng.normal(0, cluster_std, (count, dimensions))
            ).tolist()
        )
    )


def assert_matches_reference(spark, rows, dimensions, k, rounds, scale=64, **options):
    df = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA).coalesce(3)
    result = cluster_vectors(df, dimensions, k, rounds, scale, **options)
    assignments, centroids = reference_kmeans(rows, dimensions, k, rounds, scale)
    assert_rows_equal(result.assignments, assignments)
    cluster_distances = [
        [distance for _, cluster, distance in assignments if cluster == i]
        for i in range(len(centroids))
    ]
    assert_rows_equal(
        result.clusters,
        [
            (i, centroids[i], len(distances), sum(distances))
            for i, distances in enumerate(cluster_distances)
        ],
    )
    return result


def test_bound_heaps_skip_most_rescans_without_changing_results(spark):
    result = assert_matches_reference(
        spark,
        make_blobs(1, 1500, 4, 0.25),
        dimensions=4,
        k=7,
        rounds=8,
        shard_values=400,
    )
    assert result.rescanned[0] == 1500 and 0 < result.rescanned[-1] < 500


def test_ties_break_by_lowest_cluster_id_and_empty_clusters_are_retained(spark):
    grid = [[float(i % 4 - 2), float(i // 4 % 3)] for i in range(120)]
    result = assert_matches_reference(
        spark,
        list(enumerate(grid + [[0.0, 0.0]] * 120)),
        dimensions=2,
        k=9,
        rounds=3,
        scale=1,
    )
    assert result.clusters.filter("size = 0").count() > 0


@pytest.mark.parametrize(
    ("count", "k", "rounds"), [(0, 3, 2), (2, 5, 2), (40, 1, 3), (40, 4, 0)]
)
def test_degenerate_inputs_and_parameters(spark, count, k, rounds):
    assert_matches_reference(spark, make_blobs(2, count, 3, 0.5), 3, k, rounds)


def test_edge_case_rows_and_large_coordinates(spark):
    rows = make_blobs(3, 30, 2, 0.5)
    invalid = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    large = [[2e7, -1e7], [-2e7, 1e7], [2e7, -1e7 + 0.02], [-1e-30, -0.0]]
    assert_matches_reference(
        spark,
        [
            *rows,
            *enumerate(invalid + large, 100),
            rows[0],
            (1, [3.0, 3.0]),
            (None, [1.0, 1.0]),
        ],
        2,
        4,
        3,
    )


def test_conflicting_columns_and_distance_overflow(spark):
    rows = [(1, [0.0]), (2, [1.0]), (3, [1e30]), (4, [1e308])]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    ).withColumn("cluster", F.lit("old"))
    result = cluster_vectors(
        df, 1, k=1, rounds=1, keep=["vec_id", "row", "a.b", "cluster"]
    ).assignments
    assert result.columns == ["vec_id", "row", "a.b", "cluster", "distance"]
    assert_rows_equal(
        result.drop("row", "a.b"),
        [(1, 0, 1024), (2, 0, 1024), (3, None, None), (4, None, None)],
    )


def test_heap_entry_expires_when_cluster_drift_reaches_its_key():
    heaps = BoundHeaps()
    heaps.push(np.arange(4), np.array([0, 0, 0, 1]), np.array([9.0, 8.0, 2.0, 8.0]))
    heaps = BoundHeaps(heaps.stored())
    drift = compute_centroid_drift(np.zeros((3, 1), int), np.array([[5], [1], [3]]))
    assert drift == pytest.approx([8, 6, 8])
    assert [part.tolist() for part in heaps.pop_expired(drift)] == [[2, 1], [0, 0]]


def test_checkpoint_respects_row_group_size_and_is_deleted_on_release(spark):
    with CheckpointWorkspace(spark) as workspace:
        checkpoint = workspace.store(spark.range(0, 20, 1, 1), group_rows=8)
        parquet_path = Path(checkpoint.inputFiles()[0].removeprefix("file://"))
        assert pq.read_metadata(parquet_path).num_row_groups == 3
        workspace.release(checkpoint)
        assert not parquet_path.exists()


def test_embedding_clusters_query_matches_reference(spark, sample_dirs):
    assignments, centroids = reference_kmeans(
        read_rows(sample_dirs["medium"], "embeddings", "vec_id", "embedding"), 64, 16, 3
    )
    inertias = Counter()
    for _, cluster, distance in assignments:
        inertias[cluster] += distance
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    result = embedding_clusters(spark, sample_dirs["medium"])
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    assert_rows_equal(
        result,
        (
            (*row, inertias[row[1]], inertias.total(), digests[row[1]])
            for row in assignments
        ),
    )
