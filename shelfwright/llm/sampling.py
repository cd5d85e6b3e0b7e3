"""Size-bounded stratified sampling. The sample is the only part of a corpus held in memory to fit a classifier."""

from collections import Counter
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.steps import CheckpointWorkspace
from shelfwright.llm.tasks import sanitize_text
from shelfwright.primitives.frames import lookup_join


@dataclass(frozen=True)
class Sample:
    """Untruncated texts and their labels. Each text's weight is the number of labelled texts it represents."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def sample_by_label(
    docs: DataFrame,
    label_column: str,
    max_rows: int,
    max_bytes: int,
    labels: DataFrame | None = None,
) -> Sample:
    """Sample up to `max_rows` labelled texts totalling at most `max_bytes`, roughly balanced across labels.

    `label_column` is read from `docs`, or from `labels` (joined on `doc_id`) if provided. Unlabelled rows and texts
    larger than a tenth of `max_bytes` are excluded. Texts are deduplicated within each label. Selection depends only
    on content, not on ids, row order or partitioning.

    To keep every label represented, up to `max_rows` otherwise unsampled labels each get one text, even if that
    exceeds both limits. If all of a label's texts are oversized, the shortest is used.
    """
    key = F.xxhash64(sanitize_text()).alias("key")
    size = F.octet_length(sanitize_text()).alias("size")
    if labels is None:
        keyed = docs.select(key, size, F.col(label_column).alias("label"))
    else:
        doc_labels = labels.select(
            "doc_id", F.col(label_column).alias("label")
        ).distinct()
        keyed = lookup_join(
            docs.select("doc_id", key, size), doc_labels, "doc_id", "inner"
        ).drop("doc_id")

    with CheckpointWorkspace(docs.sparkSession) as workspace:
        keyed = workspace.store(keyed.filter("label IS NOT NULL").distinct())
        max_text_bytes = max_bytes // 10
        fallback_key = F.expr(
            f"min_by(key, struct(greatest(size, {max_text_bytes}), key)) AS key"
        )
        totals = keyed.groupBy("label").agg(F.expr("count(*) AS total"), fallback_key)
        # Scaling a uniform hash by the label's row count estimates a text's rank within its label.
        rank = F.shiftrightunsigned("key", 1) / 2.0**63 * F.col("total")
        candidates = lookup_join(
            keyed.filter(f"size <= {max_text_bytes}"), totals.drop("key"), "label"
        ).filter(rank <= 2 * max_rows)
        sampled = candidates.orderBy(rank, "label").limit(max_rows).collect()
        fallbacks = totals.orderBy(F.desc("total"), "label").limit(max_rows).collect()
    sampled = [
        row
        for row, used_bytes in zip(sampled, accumulate(row.size for row in sampled))
        if used_bytes <= max_bytes
    ]
    sampled_labels = {row.label for row in sampled}
    sampled += [row for row in fallbacks if row.label not in sampled_labels]

    keys = docs.sparkSession.createDataFrame(
        pa.table({"key": pa.array([row.key for row in sampled], pa.int64())})
    )
    matched = docs.select(key, sanitize_text().alias("text")).join(
        F.broadcast(keys), "key", "left_semi"
    )
    text_by_key = dict(matched.dropDuplicates(["key"]).collect())
    sample_counts = Counter(row.label for row in sampled)
    return Sample(
        pa.array([text_by_key[row.key] for row in sampled], pa.large_string()),
        np.array([row.label for row in sampled]),
        np.array([row.total / sample_counts[row.label] for row in sampled]),
    )
