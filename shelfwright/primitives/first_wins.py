"""Parallel first-wins conflict resolution with the same result as processing claims sequentially.

A claim has a unique, sortable `turn` and two string keys, `probe` and `key`. It is admitted unless an earlier
admitted claim holds either key. An admitted claim holds its `key`, and also its `probe` if `holds_probe` is true.
A rejected claim holds no keys, so deduplicating on each key separately gives an incorrect result.

This computes a greedy independent set in a fixed order using parallel passes (Blelloch, Fineman and Shun,
"Greedy sequential maximal independent set and matching are parallel on average", SPAA 2012).
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.primitives.components import connected_components
from shelfwright.primitives.frames import lookup_join, union_all
from shelfwright.primitives.ordering import add_group_row_numbers
from shelfwright.primitives.scratch import materialize

MAX_CLAIMS_PER_TASK = 250_000

_CLAIM_COLUMNS = ("probe", "key", "holds_probe", "turn")
_KEYS_AVAILABLE = "NOT probe_taken AND NOT key_taken"


def admit_claims(
    claims: DataFrame, max_claims_per_task: int = MAX_CLAIMS_PER_TASK
) -> DataFrame:
    """Return the claims that do not conflict with an earlier admitted claim.

    Each pass admits every claim with no earlier contender for either key and drops the claims it blocks, which
    resolves a hot key in one pass. The remaining claims form dependency chains. These are resolved sequentially
    within tasks, at most `max_claims_per_task` claims of a chain at a time.
    """
    pending = claims.select(*_CLAIM_COLUMNS)
    pending_count = math.inf
    admitted = []
    while pending_count > max_claims_per_task:
        flagged = materialize(mark_taken(pending, pending))
        admitted.append(flagged.filter(_KEYS_AVAILABLE).select(*_CLAIM_COLUMNS))
        pending = _filter_pending_claims(
            flagged.filter(f"NOT ({_KEYS_AVAILABLE})"), admitted[-1]
        )
        previous_count = pending_count
        pending_count = pending.count()
        if pending_count > max(max_claims_per_task, previous_count / 2):
            return union_all(
                [
                    *admitted,
                    *_resolve_slices(
                        _slice_conflict_groups(pending, max_claims_per_task)
                    ),
                ]
            )
    if pending_count:
        admitted.append(
            materialize(
                _resolve_sequentially(
                    pending.selectExpr("*", "0 AS chain").coalesce(1)
                ).drop("chain")
            )
        )
    return union_all(admitted)


def mark_taken(claims: DataFrame, holders: DataFrame) -> DataFrame:
    """Add `probe_taken` and `key_taken`, true if a claim in `holders` with an earlier `turn` holds that key."""
    first_holder = (
        holders.selectExpr(
            "turn", "explode(if(holds_probe, array(key, probe), array(key))) AS held"
        )
        .groupBy("held")
        .agg(F.min("turn"))
    )
    for key_col in ("probe", "key"):
        claims = (
            lookup_join(claims, first_holder.toDF(key_col, "_held_since"), key_col)
            .selectExpr("*", f"coalesce(_held_since < turn, false) AS {key_col}_taken")
            .drop("_held_since")
        )
    return claims


def _filter_pending_claims(claims: DataFrame, admitted: DataFrame) -> DataFrame:
    """Drop claims blocked by `admitted` and deduplicate the rest, as only the earliest duplicate can be admitted."""
    unblocked = mark_taken(claims.select(*_CLAIM_COLUMNS), admitted).filter(
        _KEYS_AVAILABLE
    )
    return materialize(
        unblocked.groupBy("probe", "key", "holds_probe").agg(
            F.expr("min(turn) AS turn")
        )
    )


def _add_conflict_groups(claims: DataFrame, max_edges_per_task: int) -> DataFrame:
    """Add `chain`, a group id for claims that can affect each other. A hash collision only merges two groups."""
    edges = claims.selectExpr("xxhash64(probe) AS a", "xxhash64(key) AS b")
    conflict_groups = connected_components(edges, max_edges_per_task).withColumnRenamed(
        "component", "chain"
    )
    return lookup_join(
        claims.selectExpr("*", "xxhash64(key) AS node"), conflict_groups, "node"
    ).drop("node")


def _slice_conflict_groups(claims: DataFrame, max_claims_per_task: int) -> DataFrame:
    """Add each claim's `chain`, its `slice` of that chain, and `matters`, the last slice using either of its keys."""
    numbered = add_group_row_numbers(
        _add_conflict_groups(claims, max_claims_per_task), ["chain"], ["turn"], "place"
    )
    sliced = materialize(
        numbered.selectExpr(
            *_CLAIM_COLUMNS, "chain", f"(place - 1) div {max_claims_per_task} AS slice"
        )
    )
    last_slice_by_key = (
        sliced.selectExpr("explode(array(probe, key)) AS used", "slice")
        .groupBy("used")
        .agg(F.max("slice"))
    )
    for key_col in ("probe", "key"):
        sliced = lookup_join(
            sliced, last_slice_by_key.toDF(key_col, f"last_{key_col}"), key_col
        )
    with_last_slice = sliced.selectExpr(
        *_CLAIM_COLUMNS, "chain", "slice", "greatest(last_probe, last_key) AS matters"
    )
    # Sort before writing so that a filter on one slice can skip the others.
    return materialize(with_last_slice.sortWithinPartitions("slice"))


def _resolve_slices(sliced: DataFrame) -> Iterator[DataFrame]:
    """Yield each slice's admitted claims in order, carrying forward only those whose keys appear in later slices."""
    active_holders = sliced.filter("false")
    for slice_id in range(sliced.selectExpr("max(slice)").first()[0] + 1):
        unblocked = (
            mark_taken(sliced.filter(f"slice = {slice_id}"), active_holders)
            .filter(_KEYS_AVAILABLE)
            .select(*sliced.columns)
        )
        admitted = materialize(
            _resolve_sequentially(unblocked.repartition("chain")).union(active_holders)
        )
        yield admitted.filter(f"slice = {slice_id}").select(*_CLAIM_COLUMNS)
        active_holders = admitted.filter(f"matters > {slice_id}")


def _resolve_sequentially(claims: DataFrame) -> DataFrame:
    """Resolve claims in `turn` order within each `chain`. All claims of a chain must be in the same partition."""

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_chain, held_keys = None, set()
        for batch in batches:
            admitted_mask = []
            columns = (
                batch[name].to_pylist()
                for name in ("chain", "probe", "key", "holds_probe")
            )
            for chain, probe, key, holds_probe in zip(*columns):
                if chain != current_chain:
                    current_chain, held_keys = chain, set()
                admitted_mask.append(probe not in held_keys and key not in held_keys)
                if admitted_mask[-1]:
                    held_keys.update((key, probe) if holds_probe else (key,))
            yield batch.filter(pa.array(admitted_mask, pa.bool_()))

    return claims.sortWithinPartitions("chain", "turn").mapInArrow(
        resolve_partition, claims.schema
    )
