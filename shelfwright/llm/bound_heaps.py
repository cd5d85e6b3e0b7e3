"""Per-shard heaps of distance bounds that track which vectors may need reassignment. This runs inside Spark tasks.

A vector's gap is the distance to its second-nearest centroid (a lower bound for all other centroids) minus the distance
to its assigned centroid (an upper bound). Each k-means iteration shrinks the gap by at most the shift of the assigned
centroid plus the largest shift of any other. The cumulative sum of these shifts is the cluster's drift. Each cluster
keeps a min-heap keyed by gap plus the drift when the gap was computed, so entries never need updating: a vector's
assignment cannot change until the drift reaches its key
(Hamerly and Drake, "Accelerating Lloyd's algorithm for k-means clustering", 2015).
"""

import heapq
from collections.abc import Iterable, Mapping

import numpy as np

UNASSIGNED = -1
# Squared distances are exact integers, but their square roots are rounded, so widen bounds by this relative tolerance.
BOUND_TOLERANCE = 1e-12
# Approximate number of vector-to-centroid distances computed per batch.
_BATCH_DISTANCES = 1 << 18


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def compute_centroid_drift(
    old_centroids: np.ndarray, new_centroids: np.ndarray
) -> np.ndarray:
    """Return a per-cluster upper bound on how much a centroid update shrinks the gaps."""
    shifts = np.sqrt(squared_norms(new_centroids - old_centroids)) * (
        1 + BOUND_TOLERANCE
    )
    second_max_shift, max_shift = np.sort(np.append(shifts, 0))[-2:]
    return shifts + np.where(shifts == max_shift, second_max_shift, max_shift)


def nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest centroid index and its gap, breaking ties by lowest index."""
    clusters = np.empty(len(vectors), np.int64)
    gaps = np.empty(len(vectors))
    batch_size = max(_BATCH_DISTANCES // len(centroids), 1)
    for batch_slice in (
        slice(start, start + batch_size) for start in range(0, len(vectors), batch_size)
    ):
        batch = vectors[batch_slice]
        squared_distances = (
            squared_norms(batch)[:, None]
            + squared_norms(centroids)
            - 2 * batch @ centroids.T
        )
        clusters[batch_slice] = squared_distances.argmin(1)
        distances = np.sqrt(squared_distances)
        nearest_idx = (np.arange(len(batch)), clusters[batch_slice])
        upper_bounds, distances[nearest_idx] = distances[nearest_idx], np.inf
        gaps[batch_slice] = distances.min(1) * (1 - BOUND_TOLERANCE) - upper_bounds * (
            1 + BOUND_TOLERANCE
        )
    return clusters, gaps


class BoundHeaps:
    """One min-heap of `(key, member)` entries per cluster, where `member` is a vector's index within the shard."""

    def __init__(self, serialized_heaps: Iterable[Mapping] = ()):
        self._heaps = {
            heap["cluster"]: list(zip(heap["keys"], heap["members"]))
            for heap in serialized_heaps
        }

    def stored(self) -> list[dict]:
        """Serialize the non-empty heaps in the format accepted by the constructor."""
        non_empty = (
            (cluster, *zip(*heap)) for cluster, heap in self._heaps.items() if heap
        )
        return [
            {"cluster": cluster, "keys": keys, "members": members}
            for cluster, keys, members in non_empty
        ]

    def pop_expired(self, drift: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pop the members whose key the drift has reached and return them with their previous cluster assignments."""
        members, clusters = [], []
        for cluster, heap in self._heaps.items():
            threshold = float(drift[cluster]) * (1 + BOUND_TOLERANCE)
            while heap and heap[0][0] <= threshold:
                members.append(heapq.heappop(heap)[1])
                clusters.append(cluster)
        return np.array(members, np.int64), np.array(clusters, np.int64)

    def push(self, members: np.ndarray, clusters: np.ndarray, keys: np.ndarray) -> None:
        for member, cluster, key in zip(
            members.tolist(), clusters.tolist(), keys.tolist()
        ):
            heapq.heappush(self._heaps.setdefault(cluster, []), (key, member))


def compute_cluster_deltas(
    vectors: np.ndarray, old_clusters: np.ndarray, new_clusters: np.ndarray
) -> list[dict]:
    """Compute the change in size and component-wise sums of each cluster affected by a reassignment."""
    is_added = old_clusters != new_clusters
    is_removed = is_added & (old_clusters != UNASSIGNED)
    cluster_ids, inverse = np.unique(
        np.append(new_clusters[is_added], old_clusters[is_removed]), return_inverse=True
    )
    augmented = np.insert(vectors, 0, 1, axis=1)
    deltas = np.zeros((len(cluster_ids), augmented.shape[1]), np.int64)
    np.add.at(
        deltas, inverse, np.concatenate([augmented[is_added], -augmented[is_removed]])
    )
    return [
        {"cluster": cluster, "size": row[0], "sums": row[1:]}
        for cluster, row in zip(cluster_ids, deltas)
    ]
