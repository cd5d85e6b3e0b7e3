"""Named queries over a corpus. Each takes a session and a data directory and returns one row per document or vector.

The directory contains the table `documents` `(doc_id, text, lang, ...)` and, where needed, `labels` `(doc_id, toxic)`,
`benchmark` `(item_id, text)` and `embeddings` `(vec_id, embedding)`. Large outputs such as token ids are reported as
SHA-256 digests so that runs are cheap to compare; the underlying operators return the full values. Queries that train a
model exclude one fold of the documents from training and flag it as `held_out`. Vocabulary files are read from
`tokenizer_dir`, falling back to the `TOKENIZER_DIR` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.llm import bpe
from shelfwright.llm.clustering import cluster_vectors
from shelfwright.llm.decontamination import find_contamination
from shelfwright.llm.jaccard import group_similar
from shelfwright.llm.languages import identify_languages, train_language_model
from shelfwright.llm.licenses import scan_licenses
from shelfwright.llm.likelihood import load_pieces, score_likelihood
from shelfwright.llm.periodic import collapse_runs
from shelfwright.llm.privacy import ENTITY_TYPES, TERM, sanitize
from shelfwright.llm.repeats import remove_repeats
from shelfwright.llm.simhash import group_near_duplicates
from shelfwright.llm.syncmers import add_fingerprints
from shelfwright.llm.toxicity import score_toxicity, train_toxicity
from shelfwright.primitives import files
from shelfwright.primitives.frames import lookup_join

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.3
# A Parquet file below this size usually has a single row group, so it is read by a single task.
ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`.

    A single small file is repartitioned to use all cores, with at least 1 MB per partition.
    """
    path = files.join(data_dir, f"{table_name}.parquet")
    df = spark.read.parquet(path)
    if (
        files.is_file(spark, path)
        and 2 << 20 <= (size := files.size_in_bytes(spark, path)) < ROW_GROUP_BYTES
    ):
        return df.repartition(min(size >> 20, spark.sparkContext.defaultParallelism))
    return df


def held_out(n_folds: int) -> Column:
    """Flag rows whose `doc_id` hashes to the holdout fold, one of `n_folds`. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds)
        .eqNullSafe(2)
        .alias("held_out")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on `labels` and return each document's toxicity score and its offending sentences as `start:end`."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out(4))
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out(4),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.expr(
            "array_join(transform(offending, s -> concat_ws(':', s.start, s.end)), ',') AS offending"
        ),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses, maximum containment score and notices as `license:start:end`."""
    return scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "bigint(size(licenses)) AS n_notices",
        "array_join(array_sort(array_distinct(licenses.license)), ',') AS licenses",
        "coalesce(array_max(licenses.containment), 0) AS containment",
        "array_join(transform(licenses, n -> concat_ws(':', n.license, n.start, n.end)), ',') AS spans",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 10-gram from `benchmark`, and summarise the matching items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def document_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under the subword lattice and under add-one smoothed word counts."""
    pieces = load_pieces(_vocabulary_path(PIECE_VOCABULARY, tokenizer_dir))
    scored = score_likelihood(
        read_table(spark, data_dir, "documents"), pieces, training=~held_out(7)
    )
    return scored.select(
        "doc_id",
        held_out(7),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and of the decoded text."""
    vocabulary = load_byte_vocabulary(tokenizer_dir)
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents"), vocabulary, packed=True
    )
    with_digest = encoded.withColumn("ids_sha256", F.sha2("ids", 256))
    decoded = bpe.decode(
        with_digest, vocabulary, keep=["doc_id", "n_tokens", "ids_sha256"]
    )
    return decoded.withColumn("decoded_sha256", F.sha2("text", 256)).drop("text")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates, linking documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return group_similar(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's syncmer fingerprint."""
    return add_fingerprints(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, its cosine similarity, and whether it was rejected as too distant."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~held_out(4)))
    return identify_languages(docs, model).select(
        "doc_id", held_out(4), "lang_pred", "score", "rejected"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicated 200-byte substrings, and hash the remaining text."""
    removed_bytes_sql = (
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return remove_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        f"octet_length(kept) + {removed_bytes_sql} AS n_bytes",
        f"{removed_bytes_sql} AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind and all redaction spans as `kind:start:end`.

    `base_sha256` is the digest of the regex-matched entity spans. `spans` lists those first, then the disclosing terms.
    """
    entity_kinds = [kind.name for kind in ENTITY_TYPES]

    def filter_spans_sql(kind: str) -> str:
        return f"filter(spans, s -> s.kind = '{kind}')"

    def format_spans_sql(kinds: list[str]) -> str:
        ordered_spans_sql = f"concat({', '.join(map(filter_spans_sql, kinds))})"
        return f"array_join(transform({ordered_spans_sql}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return sanitize(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size({filter_spans_sql(kind)})) AS n_{kind}"
            for kind in entity_kinds
        ),
        f"sha2({format_spans_sql(entity_kinds)}, 256) AS base_sha256",
        f"{format_spans_sql([*entity_kinds, TERM])} AS spans",
        f"bigint(size({filter_spans_sql(TERM)})) AS n_{TERM}",
    )


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's number of periodic runs, its longest run, and a digest of the collapsed text."""
    return summarize_periodic_runs(read_table(spark, data_dir, "documents"))


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each row's run count, longest run (the earliest on ties; nulls if there is none) and two digests.

    `exponent_milli` is the longest run's length divided by its period, in thousandths. `runs_sha256` hashes one
    `start,length,period` line per run, and `collapsed_sha256` hashes the text with the repetitions removed.
    """
    longest_run_sql = "get(runs, int(array_position(runs.length, array_max(runs.length))) - 1) AS longest"
    run_lines_sql = (
        "transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n'))"
    )
    return (
        collapse_runs(docs)
        .selectExpr("*", longest_run_sql)
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "longest.*",
            "1000 * longest.length div longest.period AS exponent_milli",
            f"sha2(array_join({run_lines_sql}, ''), 256) AS runs_sha256",
            "sha2(collapsed, 256) AS collapsed_sha256",
        )
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cluster (k=16, three iterations), squared distance, and the cluster and total inertia.

    An inertia that overflows a bigint is null.
    """
    result = cluster_vectors(
        read_table(spark, data_dir, "embeddings"), dimensions=64, k=16, rounds=3
    )
    clusters = result.clusters.selectExpr(
        "cluster",
        "try_cast(inertia AS bigint) AS cluster_inertia",
        "try_cast(sum(inertia) OVER () AS bigint) AS inertia",
        "sha2(array_join(centroid, ','), 256) AS centroid_sha256",
    )
    # Safe to broadcast: there is only one row per centroid.
    return lookup_join(result.assignments, F.broadcast(clusters), "cluster")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (three-word shingles) and group, linking documents within Hamming distance 3."""
    groups = group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, radius=3
    )
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def load_byte_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the byte-level BPE vocabulary used to encode the corpus."""
    return bpe.load_vocabulary(_vocabulary_path(BYTE_VOCABULARY, tokenizer_dir))


def _vocabulary_path(filename: str, tokenizer_dir: str | None) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass tokenizer_dir, or set TOKENIZER_DIR, to the folder that holds {filename}."
        )
    return os.path.join(directory, filename)
