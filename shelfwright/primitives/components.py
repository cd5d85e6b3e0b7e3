"""Connected components by randomised contraction.

Each iteration merges every node into the neighbour with the lowest hash. This shrinks any graph, including long
chains, by a constant factor and needs only aggregations and joins (Bögeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020).
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.primitives.frames import lookup_join
from shelfwright.primitives.scratch import materialize

MAX_EDGES_PER_TASK = 500_000


def build_star_edges(
    memberships: DataFrame, node_col: str, keys: list[str]
) -> DataFrame:
    """Return edges `(a, b)` that connect all nodes sharing a key by linking each to the key's minimum node."""
    hubs = (
        memberships.groupBy(*keys)
        .agg(F.expr(f"min({node_col}) AS a"), F.expr(f"max({node_col}) AS highest"))
        .filter("a < highest")
    )
    return (
        lookup_join(memberships, hubs, keys, "inner")
        .selectExpr("a", f"{node_col} AS b")
        .filter("a < b")
    )


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return `(node, component)` for every node in the bigint edges `(a, b)`; `component` is a member node's id.

    The graph is contracted across the cluster until at most `max_edges_per_task` edges remain. A single task then
    runs union-find on those edges.
    """
    edges = materialize(edges)
    node_mappings = []
    while edges.count() > max_edges_per_task:
        node_mappings.append(
            materialize(_find_min_hash_neighbours(edges, seed=len(node_mappings)))
        )
        edges = materialize(_contract_edges(edges, node_mappings[-1]))

    components = materialize(_union_find(edges))
    for node_mapping in reversed(node_mappings):
        target_components = components.withColumnRenamed("node", "target")
        components = materialize(
            lookup_join(node_mapping, target_components, "target").selectExpr(
                "node", "coalesce(component, target) AS component"
            )
        )
    return components


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to a `target`: the node with the lowest hash among itself and its neighbours."""
    target_expr = f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS target"
    return (
        edges.selectExpr("explode(array(a, b)) AS node", target_expr)
        .groupBy("node")
        .agg(F.expr(f"min_by(target, xxhash64({seed}, target)) AS target"))
    )


def _contract_edges(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges, node_mapping.toDF(endpoint, f"new_{endpoint}"), endpoint
        )
    return (
        edges.filter("new_a <> new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )


def _union_find(edges: DataFrame) -> DataFrame:
    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[int, int] = {}

        def find_root(node: int) -> int:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                parent[find_root(a)] = find_root(b)
        if parent:
            yield pa.record_batch(
                {
                    "node": list(parent),
                    "component": [find_root(node) for node in parent],
                }
            )

    return edges.coalesce(1).mapInArrow(
        label_components, "node bigint, component bigint"
    )
