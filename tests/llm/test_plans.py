"""Tests for the query plan and checkpoint properties that the corpus operators need to scale on a cluster."""

import re
from pathlib import Path

import pytest

from shelfwright.llm.__main__ import main
from shelfwright.llm.bpe import decode, encode
from shelfwright.llm.licenses import scan_licenses
from shelfwright.llm.privacy import sanitize
from shelfwright.llm.steps import CheckpointWorkspace, merge_spans
from shelfwright.llm.syncmers import add_fingerprints
from tests.llm.support import get_query_plan, assert_rows_equal
from tests.support import settings


def test_single_pass_operators_prune_columns_and_do_not_shuffle(
    spark, sample_dirs, vocabulary
):
    docs = spark.read.parquet(f"{sample_dirs['small']}/documents.parquet")
    for result_df in (
        scan_licenses(docs),
        add_fingerprints(docs),
        decode(encode(docs, vocabulary), vocabulary),
    ):
        assert "ReadSchema: struct<doc_id:bigint,text:string>" in get_query_plan(
            result_df
        )
        assert "Exchange" not in get_query_plan(result_df)


def test_sanitize_avoids_python_udfs_broadcasts_and_single_partition_stages(
    spark, corpus, monkeypatch
):
    original_write = CheckpointWorkspace._write
    plans = []

    def capture_plan(workspace, df, *args):
        plans.append(get_query_plan(df))
        return original_write(workspace, df.limit(0), *args)

    monkeypatch.setattr(CheckpointWorkspace, "_write", capture_plan)
    monkeypatch.setattr(type(corpus([])), "isEmpty", lambda df: False)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plans.append(get_query_plan(sanitize(corpus(["text"]))))
    assert not re.search(
        "Python|Arrow|Pandas|Broadcast|Cartesian|SinglePartition",
        re.sub("at .*", "", "".join(plans)),
    )


def test_workspace_deletes_checkpoints_on_error_and_keeps_published_results(spark):
    with pytest.raises(InterruptedError), CheckpointWorkspace(spark) as workspace:
        checkpoint_df = workspace.store(spark.range(3))
        checkpoint_file = Path(checkpoint_df.inputFiles()[0].removeprefix("file://"))
        result_df = workspace.publish(checkpoint_df)
        raise InterruptedError
    assert (
        checkpoint_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        and not checkpoint_file.exists()
    )
    assert result_df.count() == 3


def test_cli_writes_one_row_per_document(spark, sample_dirs, folder):
    main(["fingerprints", sample_dirs["small"], folder("out")], spark)
    docs = spark.read.parquet(f"{sample_dirs['small']}/documents.parquet")
    assert spark.read.parquet(folder("out")).count() == docs.count()


def test_merges_overlapping_nested_and_adjacent_spans(spark):
    spans = [(1, 0, 9), (1, 2, 3), (1, 9, 10), (1, 11, 12), (1, 11, 12), (2, 3, 4)]
    merged_df = merge_spans(
        spark.createDataFrame(spans, ["text", "start", "end"]), "text"
    )
    assert_rows_equal(merged_df, [(1, [(0, 10), (11, 12)]), (2, [(3, 4)])])
