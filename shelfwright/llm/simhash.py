"""Group near duplicates by their SimHash fingerprints (Charikar, "Similarity estimation techniques", 2002).

A single pass hashes each text to a 64-bit fingerprint, which is shuffled in place of the text. Fingerprints are
deduplicated before `shelfwright.llm.hamming` compares them exactly, so exact duplicates add no comparisons.
"""

from collections.abc import Sequence
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfwright.llm.hamming import FINGERPRINT_BITS, BUCKET_SIZE, find_spanning_edges
from shelfwright.llm.steps import CheckpointWorkspace
from shelfwright.llm.tasks import ID_COLUMNS, Columns, annotate, passthrough_columns
from shelfwright.primitives.components import connected_components
from shelfwright.primitives.frames import lookup_join
from shelfwright.primitives.scratch import scratch_scope

SHINGLE_WORDS = 5
RADIUS = 3
SEED = 42

# Number of shingle hashes per batch when counting the bits of a long text.
_BATCH_HASHES = 1 << 14


def simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    keep: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Add a bigint `fingerprint` column, the bitwise majority of the text's shingle hashes.

    Text is split on ASCII whitespace, with A to Z lowercased. A shingle is `shingle_words` words joined by spaces, or
    all words if there are fewer, and is weighted by its frequency. Shingles are hashed with XXH64 and `SEED`, matching
    Spark's `xxhash64`. Tied bits are 0, and a text without words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle must have at least one word.")

    def compute_fingerprints(texts: pa.Array) -> Columns:
        bits = [
            _majority_bits(raw, shingle_words)
            for raw in texts.cast(pa.large_binary()).to_pylist()
        ]
        return [np.packbits(bits).view(np.int64)]

    return annotate(docs, compute_fingerprints, "fingerprint bigint", keep)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    bucket_size: int = BUCKET_SIZE,
    keep: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Add `fingerprint`, as in `simhash`, and `component_id`, the minimum `doc_id` in the row's connected component.

    Two rows are connected if their fingerprints are within Hamming distance `radius`. Null and blank texts have
    fingerprint 0, which is matched like any other. Ids only label components, so duplicate ids do not connect rows,
    and `component_id` is null if all ids in the component are null. `bucket_size` affects performance only.
    """
    row_struct = F.struct(
        F.col("doc_id").alias("component_id"),
        *passthrough_columns(keep, ["fingerprint", "component_id"])
    )
    with CheckpointWorkspace(docs.sparkSession) as workspace, scratch_scope(
        docs.sparkSession
    ):
        rows = workspace.store(
            simhash(
                docs.select(row_struct.alias("row"), "text"), shingle_words, ["row"]
            )
        )
        ranked = rows.selectExpr("fingerprint", "row.component_id AS rank")
        labelled = lookup_join(
            rows,
            _min_rank_per_component(ranked, radius, bucket_size, workspace),
            "fingerprint",
        )
        results = labelled.selectExpr("row.*", "fingerprint", "lowest").drop(
            "component_id"
        )
        return workspace.publish(results.toDF(*results.columns[:-1], "component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Keep the row with the lowest id in each component of `group_near_duplicates`, preserving all columns of `docs`.

    Null ids sort last, ties are broken by a hash of the row's content, and identical rows are deduplicated.
    """
    content_hash = F.unhex(F.sha2(F.to_json(F.struct("*")), 256)).alias("content")
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", content_hash)
    with CheckpointWorkspace(docs.sparkSession) as workspace, scratch_scope(
        docs.sparkSession
    ):
        ranked = simhash(
            docs.select(rank.alias("rank"), "text"), shingle_words, ["rank"]
        )
        min_ranks = _min_rank_per_component(ranked, radius, bucket_size, workspace)
        representatives = workspace.publish(
            min_ranks.select("lowest.content").distinct()
        )
    # The join reuses the partitioning from `dropDuplicates`, so the texts are shuffled only once.
    rows = docs.select(F.struct("*").alias("row"), content_hash).dropDuplicates(
        ["content"]
    )
    return rows.join(representatives, "content").select("row.*")


def _majority_bits(raw: bytes, shingle_words: int) -> np.ndarray:
    words = raw.lower().split()
    size = max(min(shingle_words, len(words)), 1)
    shingles = map(b" ".join, zip(*(islice(words, skip, None) for skip in range(size))))
    count = len(words) - size + 1
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for batch_start in range(0, count, _BATCH_HASHES):
        batch = np.fromiter(hashes, np.uint64, min(count - batch_start, _BATCH_HASHES))
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(0, dtype=np.uint16)
        )
    return 2 * bit_counts > count


def _min_rank_per_component(
    ranked: DataFrame, radius: int, bucket_size: int, workspace: CheckpointWorkspace
) -> DataFrame:
    """Map each distinct `fingerprint` to `lowest`, the minimum `rank` in its connected component."""
    distinct = workspace.store(
        ranked.groupBy("fingerprint").agg(F.min("rank").alias("rank"))
    )
    components = connected_components(
        find_spanning_edges(distinct, radius, bucket_size)
    ).toDF("fingerprint", "component")
    assignments = distinct.join(components, "fingerprint", "left")
    assignments = assignments.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    min_ranks = assignments.groupBy("component").agg(F.min("rank").alias("lowest"))
    return lookup_join(assignments, min_ranks, "component").select(
        "fingerprint", "lowest"
    )
