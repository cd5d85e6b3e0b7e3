import random
import re
from collections import defaultdict

import pytest

from shelfwright.llm.decontamination import drop_contaminated, find_contamination
from shelfwright.llm.queries import benchmark_overlap
from tests.llm.support import (
    ascii_lower,
    make_edge_case_rows,
    generate_text,
    read_rows,
    assert_rows_equal,
    sha256,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(rows, items, window=10):
    """Yield `(doc_id, n_words, n_hit, spans, item_ids)` per row by checking every word window against the benchmark items."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    items_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for i in range(max(len(words) - window + 1, 1) if words else 0):
            items_by_ngram[words[i : i + window]].add(item_id)
    widths = set(map(len, items_by_ngram))
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        hit_positions, item_ids = set(), set()
        for i, width in (
            (i, width) for width in widths for i in range(len(words) - width + 1)
        ):
            if words[i : i + width] in items_by_ngram:
                hit_positions.update(range(i, i + width))
                item_ids |= items_by_ngram[words[i : i + width]]
        starts = sorted(i for i in hit_positions if i - 1 not in hit_positions)
        ends = sorted(i + 1 for i in hit_positions if i + 1 not in hit_positions)
        yield doc_id, len(words), len(hit_positions), list(zip(starts, ends)), sorted(
            item_ids - {None}
        )


def test_flags_ten_word_overlap_but_not_nine(spark, corpus):
    item = "one two three four five six seven eight nine ten eleven"
    texts = [
        "So: ONE, two-three four five six seven eight nine ten!",
        item.replace("ten", "10"),
        "Who wrote it?",
    ]
    result = find_contamination(
        corpus(texts), spark.createDataFrame([(7, item), (8, "wrote it")], ITEMS_SCHEMA)
    )
    assert_rows_equal(
        result,
        [(0, 11, 10, [(1, 11)], [7]), (1, 11, 0, [], []), (2, 3, 2, [(1, 3)], [8])],
    )


@pytest.mark.parametrize("gram", [2, 5])
def test_small_vocabulary_and_edge_case_rows_match_brute_force(spark, corpus, gram):
    rng = random.Random(gram)

    def make_random_text(num_words):
        return " ".join(rng.choices(["a", "B", "é"], k=num_words))

    items = [
        (item_id, make_random_text(size))
        for item_id, size in enumerate([5, 7, 9, 10, 11, *[60] * 20])
    ]
    items += [
        (30, "a " * 30),
        (31, None),
        (32, "?!"),
        (None, generate_text(909, 12)),
        (1, generate_text(907, 15)),
        (33, "😀"),
        items[0],
    ]
    rows = [
        *((doc_id, make_random_text(rng.randint(0, 90))) for doc_id in range(150)),
        (200, "a " * 500),
        *make_edge_case_rows(),
    ]
    result = find_contamination(
        with_conflicting_columns(corpus(rows)),
        spark.createDataFrame(items, ITEMS_SCHEMA),
        gram=gram,
    )
    assert_rows_equal(result, brute_force_contamination(rows, items))


def test_instructions_shared_by_many_items_match_once_per_window(
    spark, corpus, step_sizes
):
    instructions = generate_text(1, 60)
    items = [
        (item_id, f"{instructions} {generate_text(1_000 + item_id, 12)}")
        for item_id in range(100)
    ]
    rows = [
        *(
            (doc_id, f"{generate_text(2_000 + doc_id, 20)} {instructions}")
            for doc_id in range(100)
        ),
        (100, items[7][1][150:]),
    ]
    assert_rows_equal(
        find_contamination(corpus(rows), spark.createDataFrame(items, ITEMS_SCHEMA)),
        brute_force_contamination(rows, items),
    )
    assert max(step_sizes) < 100 * len(rows)


def test_drops_only_contaminated_rows(spark, corpus):
    docs = with_conflicting_columns(corpus(make_edge_case_rows()))
    decontaminated = drop_contaminated(
        docs, spark.createDataFrame([(1, generate_text(907, 15))], ITEMS_SCHEMA)
    )
    assert decontaminated.columns == docs.columns
    assert_rows_equal(
        decontaminated.select("doc_id", "text"),
        [row for row in make_edge_case_rows() if row[1] != generate_text(907, 80)],
    )


def test_empty_inputs(spark, corpus):
    assert_rows_equal(
        find_contamination(corpus(["a b"]), spark.createDataFrame([], ITEMS_SCHEMA)),
        [(0, 2, 0, [], [])],
    )
    assert_rows_equal(
        find_contamination(corpus([]), spark.createDataFrame([(1, "a")], ITEMS_SCHEMA)),
        [],
    )


def test_benchmark_overlap_query_matches_brute_force(spark, sample_dirs):
    data_dir = sample_dirs["medium"]
    rows = read_rows(data_dir, "documents", "doc_id", "text")
    items = read_rows(data_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids)))),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, _, item_ids in brute_force_contamination(
            rows, items
        )
    ]
    assert any(contaminated for *_, contaminated in expected)
    assert_rows_equal(benchmark_overlap(spark, data_dir), expected)
