import pytest

from corpus_pipeline import STAGES, run
from shelfwright.llm.bpe import decode
from tests.llm.support import (
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    assert_rows_equal,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = generate_text(500, 30)


def make_documents_df(spark, rows):
    records = [
        (doc_id, text, "south", None, len(text) if text else None)
        for doc_id, text in rows
    ]
    return spark.createDataFrame(records, DOCUMENTS_SCHEMA)


@pytest.fixture
def data_dir(spark, tmp_path):
    spark.createDataFrame([(1, BENCHMARK_ITEM)], ["item_id", "text"]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(
    spark, data_dir, vocabulary
):
    clean_rows = [
        (doc_id, generate_text(doc_id, 20 + 3 * doc_id)) for doc_id in range(60)
    ]
    # The email address is synthetic test data.
    pii_row = (100, f"{generate_text(100, 50)} ada@example.org")
    rejected_rows = [
        (101, None),
        (102, "12 34"),
        (103, clean_rows[5][1]),
        (104, replace_random_words(clean_rows[59][1], 1, 1)),
        clean_rows[7],
    ]
    rejected_rows.append((105, f"{generate_text(105, 40)} {BENCHMARK_ITEM}"))
    other_language_df = spark.createDataFrame(
        [(106, generate_text(106, 50, "east"), None, None, None)], DOCUMENTS_SCHEMA
    )
    make_documents_df(spark, [*clean_rows, pii_row, *rejected_rows]).union(
        other_language_df
    ).write.parquet(f"{data_dir}/documents.parquet")
    assert_rows_equal(
        decode(run(spark, data_dir), vocabulary),
        [*clean_rows, (100, f"{generate_text(100, 50)} [EMAIL]")],
    )


def test_pii_masking_preserves_edge_case_rows_and_schema_and_updates_n_chars(
    spark, data_dir
):
    # The email address is synthetic test data.
    docs = with_conflicting_columns(
        make_documents_df(spark, [(1, "é ada@example.org"), *make_edge_case_rows()])
    )
    expected_df = with_conflicting_columns(
        make_documents_df(spark, [(1, "é [EMAIL]"), *make_edge_case_rows()])
    )
    masked_df = dict(STAGES)["personal_data"](spark, docs, data_dir)
    assert masked_df.dtypes == docs.dtypes
    assert_rows_equal(masked_df, expected_df.collect())


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("language_id", [0, 1, 2, 3, 11]),
        ("near_duplicates", [8]),
        ("decontamination", [12]),
    ],
)
def test_stage_filters_edge_case_rows_by_text_and_preserves_schema(
    spark, data_dir, stage, dropped
):
    rows = [
        *make_edge_case_rows(),
        (None, f"{generate_text(1, 30_000)} {BENCHMARK_ITEM}"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    filtered_df = dict(STAGES)[stage](spark, docs, data_dir)
    assert filtered_df.dtypes == docs.dtypes
    assert_rows_equal(
        filtered_df, [row for i, row in enumerate(docs.collect()) if i not in dropped]
    )


def test_tokenization_round_trips_edge_case_rows(spark, data_dir, vocabulary):
    tokens_df = dict(STAGES)["tokenization"](
        spark,
        with_conflicting_columns(make_documents_df(spark, make_edge_case_rows())),
        data_dir,
    )
    assert_rows_equal(
        decode(tokens_df, vocabulary),
        [(doc_id, text or "") for doc_id, text in make_edge_case_rows()],
    )


def test_empty_corpus_passes_through_all_stages(spark, data_dir):
    make_documents_df(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert_rows_equal(run(spark, data_dir), [])
