import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwright.llm.arrays import sizes_to_offsets
from shelfwright.llm.queries import repeated_passages
from shelfwright.llm.repeats import find_repeats, remove_repeats
from shelfwright.llm.steps import CheckpointWorkspace
from shelfwright.llm.suffix_arrays import (
    build_lcp_array,
    find_duplicates_across_runs,
    build_suffix_array,
)
from tests.llm.support import (
    replace_random_words,
    make_edge_case_rows,
    get_query_plan,
    generate_text,
    read_rows,
    assert_rows_equal,
    sha256,
    with_conflicting_columns,
)
from tests.support import settings as session_settings


def brute_force_repeats(rows, length):
    """Yield `(doc_id, spans, kept)` for each row by counting every window of `length` bytes."""
    encoded_texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        data[i : i + length]
        for data in encoded_texts
        for i in range(len(data) - length + 1)
    )
    for (doc_id, _), data in zip(rows, encoded_texts):
        spans = []
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                spans.append(
                    (spans.pop()[0] if spans and spans[-1][1] >= i else i, i + length)
                )
        removed_positions = {i for start, end in spans for i in range(start, end)}
        yield doc_id, spans, bytes(
            byte for i, byte in enumerate(data) if i not in removed_positions
        )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"b", b"\xff", b"ab" * 20, b"\0" * 9]),
        min_size=1,
        max_size=30,
    )
)
def test_suffix_and_lcp_arrays_match_brute_force(parts):
    data = b"".join(parts)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
    lcp_lengths = [
        len(os.path.commonprefix([data[a:], data[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert build_lcp_array(data, suffix_array).tolist() == [0, *lcp_lengths]


def test_suffix_array_handles_shard_too_large_for_packed_keys():
    data = np.random.default_rng(1).integers(0, 24, 2_200_000, np.uint8).tobytes()
    sampled_prefixes = [
        data[i : i + 40] for i in build_suffix_array(data)[1_000_000:1_020_000]
    ]
    assert sampled_prefixes == sorted(sampled_prefixes)


@settings(deadline=None)
@given(
    st.lists(
        st.sets(st.sampled_from([b"\0\0", b"\0a", b"a\0", b"aa", b"a\xfe", b"\xfea"])),
        max_size=7,
    )
)
def test_finds_duplicates_across_sorted_runs(runs):
    strings = [value for run in runs for value in sorted(run)]
    is_duplicate = find_duplicates_across_runs(
        np.array(strings, "S2"), sizes_to_offsets([len(run) for run in runs])
    )
    assert is_duplicate.tolist() == [strings.count(value) > 1 for value in strings]


@pytest.mark.parametrize("shard_bytes", [1 << 19, 4_000])
def test_repeated_passages_duplicates_and_edge_cases_match_brute_force(
    corpus, shard_bytes
):
    passage = generate_text(1, 25)
    base_text = generate_text(2, 300, "east")
    letters = "".join(random.Random(1).choices("abcdefgh", k=1_000))
    texts = [
        *(
            f"{generate_text(seed, 30)} {passage} {generate_text(seed % 70 + 500, 30)}"
            for seed in range(100, 220)
        ),
        *(replace_random_words(base_text, seed, 2) for seed in range(10)),
        *(
            f"1{letters[:200]}2",
            f"3{letters[:200]}4",
            f"5{letters[300:499]}6",
            f"7{letters[300:499]}8",
        ),
        *(letters[500:600], letters[600:700], f"-{letters[500:700]}-"),
        *(
            "q" * 200,
            "z" * 201,
            f"{generate_text(3, 50)}{letters[700:790] * 3}{letters[700:720]}{generate_text(4, 50)}",
        ),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    deduplicated_df = remove_repeats(
        with_conflicting_columns(corpus(rows)), shard_bytes=shard_bytes
    )
    assert_rows_equal(deduplicated_df, brute_force_repeats(rows, 200))


@pytest.mark.parametrize("length", [8, 21])
def test_short_windows_over_binary_alphabet_match_across_shards(corpus, length):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randint(0, 3 * length))))
        for doc_id in range(5 * length)
    ]
    assert_rows_equal(
        remove_repeats(corpus(rows), length, shard_bytes=200),
        brute_force_repeats(rows, length),
    )


def test_empty_input(corpus):
    assert_rows_equal(remove_repeats(corpus([])), [])


def test_keeps_requested_columns_for_duplicate_and_unique_texts(corpus):
    texts = [
        "short",
        "short",
        "a copied text",
        "a copied text",
        "1 shared words 1",
        "2 shared words 2",
        None,
    ]
    expected_spans = [[], [], [(0, 13)], [(0, 13)], [(1, 15)], [(1, 15)], []]
    docs = corpus(texts).selectExpr(
        "doc_id AS row", "-doc_id AS digest", "text", "'old' AS spans"
    )
    expected = [
        (doc_id, -doc_id, text, spans)
        for doc_id, (text, spans) in enumerate(zip(texts, expected_spans))
    ]
    assert_rows_equal(find_repeats(docs, 8, keep=docs.columns), expected)


def test_checkpointed_texts_are_not_reshuffled(spark, corpus, monkeypatch):
    original_write = CheckpointWorkspace._write
    plans = []
    tables_before = spark.catalog.listTables()

    def capture_plan(workspace, df, *args):
        plans.append(get_query_plan(df))
        return original_write(workspace, df, *args)

    monkeypatch.setattr(CheckpointWorkspace, "_write", capture_plan)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plans.append(
            get_query_plan(
                remove_repeats(
                    corpus([f"{seed} {generate_text(1, 60)}" for seed in range(3)]),
                    keep=[],
                )
            )
        )
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", "".join(plans))
    assert shuffle_inputs and not [
        columns for columns in shuffle_inputs if "text#" in columns
    ]
    assert spark.catalog.listTables() == tables_before


def test_repeated_passages_query_matches_reference(spark, sample_dirs):
    rows = read_rows(sample_dirs["small"], "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(
            rows, brute_force_repeats(rows, 200)
        )
    ]
    assert_rows_equal(repeated_passages(spark, sample_dirs["small"]), expected)
