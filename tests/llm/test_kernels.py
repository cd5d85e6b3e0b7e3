"""Tests for the vectorized helpers against pure Python reference implementations."""

import re
import threading
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwright.llm.arrays import KeyHashTable, segment_sums, sliding_min
from shelfwright.llm.tasks import (
    BLOCK_ROWS,
    PrefetchingReader,
    iter_block_bounds,
    pack_by_key,
)
from shelfwright.llm.texts import ALPHANUMERIC, NON_SPACE, TextBuffer, TokenizedWords
from tests.llm.support import ascii_lower


@settings(deadline=None)
@given(st.lists(st.integers(0, 9), max_size=40), st.integers(1, 12))
def test_sliding_minimum(values, width):
    expected = [min(values[i : i + width]) for i in range(len(values) - width + 1)]
    assert sliding_min(np.array(values), width).tolist() == expected


def test_empty_segments_sum_to_zero():
    assert segment_sums(np.array([1, 2, 4]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        4,
        0,
    ]


@pytest.mark.parametrize("count", [0, 1, 50_000])
def test_hash_table_finds_only_inserted_keys(count):
    keys = np.random.default_rng(count).choice(2**62, 2 * count + 5, replace=False)
    assert KeyHashTable(keys[:count]).find(keys).tolist() == [
        *range(count),
        *[-1] * (count + 5),
    ]


@pytest.mark.parametrize(
    ("kind", "pattern"),
    [
        (NON_SPACE, r"[^\x20\x09-\x0D]+"),
        (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
    ids=["non-space", "alphanumeric"],
)
@settings(deadline=None)
@given(
    texts=st.lists(
        st.text("aaaaB9_É😀 \n\x00\x1c\x85", max_size=40), min_size=1, max_size=5
    )
)
def test_tokenization_and_word_hashes(kind, pattern, texts):
    words = TokenizedWords(TextBuffer(pa.array(texts)), kind)
    strings = words.strings().to_pylist()
    assert [strings[a:b] for a, b in pairwise(words.offsets)] == [
        re.findall(pattern, ascii_lower(t)) for t in texts
    ]
    assert (
        len(set(zip(strings, words.hashes())))
        == len(set(strings))
        == len(set(words.hashes()))
    )


def test_blocks_are_bounded_in_bytes_and_rows():
    assert list(iter_block_bounds(pa.array(["aa", "bbbbbbbbb", "c", "d"]), 4)) == [
        (0, 2),
        (2, 3),
        (3, 4),
    ]
    assert list(iter_block_bounds(pa.array([""] * (BLOCK_ROWS + 1)))) == [
        (0, BLOCK_ROWS),
        (BLOCK_ROWS, BLOCK_ROWS + 1),
    ]


def test_reader_prefetches_only_when_output_stalls_and_preserves_order_and_errors():
    drained = threading.Event()

    def failing_source():
        yield from "abc"
        drained.set()
        raise ConnectionError

    reader = PrefetchingReader(failing_source(), patience=0.2)
    with reader.reading_on_if_stalled():
        pass
    assert not drained.wait(0.4) and next(reader) == "a"
    with reader.reading_on_if_stalled():
        assert drained.wait(30)
    assert [next(reader), next(reader)] == ["b", "c"]
    with pytest.raises(ConnectionError):
        next(reader)


def test_pack_by_key_preserves_value_order():
    keys, values = pack_by_key(np.array([7, 2, 7, 2]), np.array([40, 30, 20, 10]))
    assert (keys.tolist(), values.to_pylist()) == ([2, 7], [[30, 10], [40, 20]])
