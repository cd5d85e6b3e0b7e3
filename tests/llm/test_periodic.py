import random
import re
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwright.llm import convolution, periodic
from shelfwright.llm.periodic import collapse_runs, find_runs, find_maximal_runs
from shelfwright.llm.queries import periodic_runs, summarize_periodic_runs
from tests.llm.support import (
    make_edge_case_rows,
    generate_text,
    read_rows,
    assert_rows_equal,
    sha256,
    with_conflicting_columns,
)


def brute_force_runs(words, min_length=12):
    """Return `(start, length, period)` for each run by comparing the text with itself at every shift."""
    word_ids = {}
    symbols = np.array([word_ids.setdefault(word, len(word_ids)) for word in words])
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        boundaries = np.flatnonzero(
            np.concatenate([[True], symbols[period:] != symbols[:-period], [True]])
        )
        lengths = np.diff(boundaries) - 1 + period
        for i in np.flatnonzero(lengths >= max(min_length, 2 * period)):
            runs.setdefault((int(boundaries[i]), int(lengths[i])), period)
    return sorted(
        ((*span, period) for span, period in runs.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_run_analysis(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = brute_force_runs(words)
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return (
        len(words),
        runs,
        " ".join(word for i, word in enumerate(words) if i not in dropped_positions),
    )


def expected_report_row(doc_id, text):
    _, runs, collapsed = reference_run_analysis(text)
    longest_run = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    summary = (
        (*longest_run, 1000 * longest_run[1] // longest_run[2]) if runs else (None,) * 4
    )
    return (
        doc_id,
        len(runs),
        *summary,
        sha256("".join("{},{},{}\n".format(*run) for run in runs)),
        sha256(collapsed),
    )


def compute_runs(symbols, min_length=12):
    run_columns = find_maximal_runs(
        np.array(symbols, np.int64), np.zeros(len(symbols), np.int64), min_length
    )
    return list(zip(*(column.tolist() for column in run_columns)))


def fibonacci_word(size):
    previous, current = [0], [0, 1]
    while len(current) < size:
        previous, current = current, current + previous
    return current[:size]


def nested_repeats(seed):
    rng, symbols = random.Random(seed), []
    while len(symbols) < 1500:
        suffix = symbols[-rng.choice([1, 2, 3, 7, 30, 200, 600]) :]
        symbols += (
            (suffix * 90)[: rng.randint(1, 300)]
            if rng.random() < 0.5
            else [rng.randrange(3)]
        )
    return symbols


@pytest.mark.parametrize("prime", convolution.PRIMITIVE_ROOTS)
def test_squared_differences_are_exact(prime):
    root = convolution._root_of_unity(
        convolution.MAX_WINDOW_LENGTH, prime, inverse=False
    )
    assert pow(root, convolution.MAX_WINDOW_LENGTH // 2, prime) == prime - 1
    rng = np.random.default_rng(prime)
    blocks, windows = (rng.integers(0, 2**31, (size, 3), np.uint64) for size in (5, 32))
    expected = [
        ((blocks.astype(object) - windows[i : i + 5].astype(object)) ** 2).sum(0)
        % prime
        for i in range(28)
    ]
    assert (
        convolution.squared_differences(blocks, windows, prime).tolist()
        == np.array(expected).tolist()
    )


def test_sum_divisible_by_one_prime_is_not_a_match():
    prime = next(iter(convolution.PRIMITIVE_ROOTS))
    first = next(
        value for value in range(1, 70_000) if ((prime - value**2) ** 0.5).is_integer()
    )
    window = np.array(
        [[first], [round((prime - first**2) ** 0.5)], [0], [0]], np.uint64
    )
    block = np.zeros((2, 1), np.uint64)
    assert convolution.squared_differences(block, window, prime)[0, 0] == 0
    assert convolution.occurrences(block, window)[:, 0].tolist() == [False, False, True]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 2), max_size=9), st.integers(1, 9)),
        max_size=8,
    ),
    st.integers(2, 40),
)
def test_runs_match_brute_force(segments, min_length):
    symbols = [
        symbol for pattern, repetitions in segments for symbol in pattern * repetitions
    ]
    assert compute_runs(symbols, min_length) == brute_force_runs(symbols, min_length)


@pytest.mark.parametrize(
    "symbols",
    [
        fibonacci_word(2000),
        [number.bit_count() % 2 for number in range(2048)],
        ([0] * 150 + [1]) * 2,
        ([1] + [0] * 150) * 2,
        ([0] * 100 + [1] + [0] * 100 + [2]) * 3,
        [0, 1] * 200 + [0] + [0, 1] * 200,
        *map(nested_repeats, range(20)),
    ],
    ids=lambda symbols: str(len(symbols)),
)
def test_periodic_blocks_and_nested_runs(symbols):
    assert compute_runs(symbols) == brute_force_runs(symbols)


def test_detects_each_period_at_minimum_length_but_not_below():
    for period in [*range(1, 70), 126, 127, 128, 254, 255, 256, 1023]:
        for start in (0, 1, period // 2, period - 1):
            length = max(12, 2 * period)
            symbols = [*range(5000, 5000 + start), *(i % period for i in range(length))]
            assert (compute_runs(symbols), compute_runs(symbols[:-1])) == (
                [(start, length, period)],
                [],
            )


def test_finds_no_runs_without_convolution_matches(monkeypatch):
    monkeypatch.setattr(
        periodic,
        "occurrences",
        lambda *arrays: convolution.occurrences(*arrays) & False,
    )
    assert compute_runs([0] * 50 + [1, 2, 3] * 40) == []


def test_long_repetitive_text_uses_linear_memory():
    symbols = ([0] * 30_000 + [1]) * 4
    tracemalloc.start()
    runs, (_, peak) = compute_runs(symbols), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert runs == [
        (0, 30_000, 1),
        (0, 120_004, 30_001),
        *((30_001 * i, 30_000, 1) for i in (1, 2, 3)),
    ]
    assert peak < 300 * len(symbols)


def test_runs_are_case_sensitive_and_stop_at_document_boundaries(corpus):
    docs = corpus(
        ["a b " * 5, "a b " * 5, "a B a b " * 3, "x\t" * 12 + "y\n" + "é é " * 12]
    ).coalesce(1)
    expected = [
        *((doc_id, 10, [], "a b a b a b a b a b") for doc_id in (0, 1)),
        (2, 12, [(0, 12, 4)], "a B a b"),
    ]
    assert_rows_equal(
        collapse_runs(docs), [*expected, (3, 25, [(0, 12, 1), (13, 12, 1)], "x y é é")]
    )
    assert_rows_equal(find_runs(docs.limit(1), min_length=10), [(0, 10, [(0, 10, 2)])])


def test_summary_handles_edge_cases_and_run_length_ties(corpus):
    rows = [
        *make_edge_case_rows(),
        (1, f"{generate_text(1, 7)} {'a b ' * 8} {'c ' * 16}"),
        (2, f"{generate_text(2, 4000)} " * 3),
    ]
    assert_rows_equal(
        summarize_periodic_runs(with_conflicting_columns(corpus(rows))),
        (expected_report_row(*row) for row in rows),
    )
    assert_rows_equal(summarize_periodic_runs(corpus([])), [])


def test_periodic_runs_query_matches_reference(spark, sample_dirs):
    rows = read_rows(sample_dirs["medium"], "documents", "doc_id", "text")
    assert_rows_equal(
        periodic_runs(spark, sample_dirs["medium"]),
        (expected_report_row(*row) for row in rows),
    )
