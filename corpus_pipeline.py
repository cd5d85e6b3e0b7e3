"""Five-stage pipeline from raw documents to token ids. Each stage consumes the full output of the previous one.

A stage takes a session, the current documents and the input table directory. Every stage except the last preserves
its input columns. `run` checkpoints each stage's output as Parquet in the shared checkpoint directory, so losing an
executor recomputes at most part of one stage.

No stage truncates long texts, and empty input produces empty output. Rows with null or duplicate ids are evaluated
on their own text, and extra columns pass through unchanged regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.llm.bpe import encode
from shelfwright.llm.decontamination import drop_contaminated
from shelfwright.llm.jaccard import drop_similar
from shelfwright.llm.languages import drop_rejected, train_language_model
from shelfwright.llm.privacy import sanitize
from shelfwright.llm.queries import load_byte_vocabulary, read_table
from shelfwright.llm.steps import CheckpointWorkspace


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no language learned from the `lang` labels.

    Rows with a null `lang` are scored like any other. If no row is labelled, only texts without letters are dropped.
    """
    return drop_rejected(docs, train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts with Jaccard similarity >= 0.8 on five-word shingles, keeping the lowest id per cluster.

    Identical rows are reduced to one. Null and blank texts never match, so all of them are kept.
    """
    return drop_similar(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a `benchmark` item or contain a shorter item. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII, mask the terms that reveal it across all rows, and update `n_chars`.

    No rows are dropped. Rows with nothing to mask, including null texts, are unchanged.
    """
    masked = sanitize(docs.select(F.struct("*").alias("row"), "text"), keep=["row"])
    row = F.col("row").withField("text", F.col("sanitized"))
    if "n_chars" in docs.columns:
        masked_length = F.length("sanitized").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(F.size("spans") > 0, masked_length).otherwise(F.col("row.n_chars")),
        )
    return masked.select(row.alias("row")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `(doc_id, n_tokens, ids)` for each row. Null and empty texts produce no tokens."""
    return encode(docs, load_byte_vocabulary())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with CheckpointWorkspace(spark) as workspace:
        for _, stage in upstream_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return workspace.publish(final_stage(spark, docs, sf_dir))
