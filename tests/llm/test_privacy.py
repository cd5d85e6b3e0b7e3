"""Tests for PII sanitization. All names, addresses and numbers are synthetic."""

import math
import random
import re
from collections import Counter

import pytest

from shelfwright.llm.privacy import sanitize
from shelfwright.llm.queries import personal_data
from tests.llm.support import (
    make_edge_case_rows,
    generate_text,
    read_rows,
    assert_rows_equal,
    sha256,
    with_conflicting_columns,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_digits = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(text)))
    ]
    return 16 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_entities(text):
    candidates = (
        (kind, is_valid, re.finditer(pattern, text or ""))
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
    )
    return [
        (*match.span(), kind)
        for kind, is_valid, matches in candidates
        for match in matches
        if is_valid(match[0])
    ]


def brute_force_sanitize(texts, threshold):
    """Sanitize texts of lowercase words and phone numbers by counting co-occurrences of every (word, phone) pair."""
    word_sets = {text: set(text.split()) for text in texts}
    pairs = {
        text: [(word, phone) for word in words for phone in words if phone[0] == "+"]
        for text, words in word_sets.items()
    }
    doc_freq = Counter(word for text in texts for word in word_sets[text])
    cooccurrences, support = (
        Counter(pair for text in source for pair in pairs[text])
        for source in (texts, word_sets)
    )

    def discloses(pair_count, term_count, phone):
        return math.log(term_count / pair_count) <= (1 - threshold) * math.log(
            len(texts) / doc_freq[phone]
        )

    def mask_word(word):
        candidate_phones = [phone for phone in doc_freq if support[word, phone] >= 3]
        disclosed_phones = [
            phone
            for phone in candidate_phones
            if discloses(cooccurrences[word, phone], doc_freq[word], phone)
        ]
        if word[0] == "+" or not disclosed_phones:
            return "[PHONE]" if word[0] == "+" else word
        prefix_freq = max(
            count for other, count in doc_freq.items() if other[:2] == word[:2]
        )
        return (
            "[REDACTED]"
            if any(
                discloses(doc_freq[phone], prefix_freq, phone)
                for phone in disclosed_phones
            )
            else f"{word[:2]}*"
        )

    return [" ".join(map(mask_word, text.split())) for text in texts]


def test_masks_entities_and_preserves_other_text(corpus):
    long_gaps = ["é😀\n" * size for size in (83, 200)]
    cases = {
        "😀 Write to ann.b@mail.example.org, é.": "😀 Write to [EMAIL], é.",
        "From 10.0.0.255\nnot 10.0.0.256": "From [IP]\nnot 10.0.0.256",
        "4111 1111 1111 1111 but 4111 1111 1111 1112": "[CARD] but 4111 1111 1111 1112",
        "+1 (202) 555-0147 or +1 23": "[PHONE] or +1 23",
        **{
            f"{gap} a@b.c {gap[5:]} a@b.c\n"
            * 9: f"{gap} [EMAIL] {gap[5:]} [EMAIL]\n"
            * 9
            for gap in long_gaps
        },
        "root@192.168.10.1 and +192.168.10.2 x": "[EMAIL] and [PHONE] x",
    }
    rows = [
        *enumerate(cases),
        *make_edge_case_rows(),
        (10, "7" * 200_000),
        (11, "a" * 200_000 + "@"),
        (12, "a@b" + ".c" * 50_000),
    ]
    expected = [
        (doc_id, "[EMAIL]" if doc_id == 12 else cases.get(text, text))
        for doc_id, text in rows
    ]
    assert_rows_equal(
        sanitize(with_conflicting_columns(corpus(rows))).select("doc_id", "sanitized"),
        expected,
    )


def test_entity_spans_match_reference_patterns(corpus):
    rng = random.Random(1)
    parts = [
        *"a@.-+_ (1é😀",
        "b@c.d",
        "1.2",
        "0255.3",
        ".256",
        "+45",
        "4111 1111 ",
        "1111-1111",
        "00000000",
        "555 0147",
    ]
    rows = [
        (doc_id, "".join(rng.choices(parts, k=rng.randint(1, 25))))
        for doc_id in range(1_500)
    ]
    expected = [(doc_id, sorted(reference_entities(text))) for doc_id, text in rows]
    assert {kind for _, spans in expected for *_, kind in spans} == set(
        REFERENCE_PATTERNS
    )
    assert_rows_equal(
        sanitize(corpus(rows)).selectExpr(
            "doc_id", "filter(spans, s -> s.kind <> 'term')"
        ),
        expected,
    )


def test_quasi_identifiers_are_generalized_or_redacted(corpus):
    background = [
        f"the harbour office {generate_text(seed, 10, 'east')}" for seed in range(60)
    ]
    pii_texts = [
        f"{verb} the office (!) Hartvig Qvist: qvist@example.org"
        for verb in ("Ask", "Call", "See")
    ]
    duplicates = ["Zebulon wrote from zz@example.org"] * 5
    rows_by_id = {
        row.doc_id: row
        for row in sanitize(corpus([*pii_texts, *duplicates, *background])).collect()
    }
    # The prefix "Ha" is safe to keep because other words share it; no other word starts with "Qv".
    assert rows_by_id[0].sanitized == "Ask the office (!) Ha* [REDACTED]: [EMAIL]"
    assert [tuple(span) for span in rows_by_id[0].spans] == [
        (19, 26, "term"),
        (27, 32, "term"),
        (34, 51, "email"),
    ]
    assert rows_by_id[3].sanitized == "Zebulon wrote from [EMAIL]"
    assert all(
        rows_by_id[8 + i].sanitized == text and not rows_by_id[8 + i].spans
        for i, text in enumerate(background)
    )


def test_quasi_identifier_is_masked_in_documents_without_its_entity(corpus):
    pii_texts = [
        f"Quillfeather at q@example.org, letter {number}" for number in range(9)
    ]
    prefix = f"{'😀 é' * 99}{'x' * 300}, {'-' * 121}"
    texts = [f"{prefix}QUILLFEATHER was treated for cancer."] * 2 + [
        "Quillfeathers at 10.0.0.1",
        None,
        *pii_texts,
    ]
    docs = with_conflicting_columns(
        corpus([*texts, *(f"quite a letter at {number}" for number in range(150))])
    )
    sanitized_df = (
        sanitize(docs, keep=["doc_id", "a.b", "row"])
        .filter("doc_id < 5")
        .drop("a.b", "row")
    )
    expected = [
        (doc_id, [(720, 732, "term")], f"{prefix}QU* was treated for cancer.")
        for doc_id in (0, 1)
    ]
    expected += [(2, [(17, 25, "ip")], "Quillfeathers at [IP]"), (3, [], None)]
    assert_rows_equal(
        sanitized_df,
        [
            *expected,
            (4, [(0, 12, "term"), (16, 29, "email")], "Qu* at [EMAIL], letter 0"),
        ],
    )


@pytest.mark.parametrize(
    ("max_disclosure", "expected"), [(0.74, "[REDACTED] [IP] a"), (0.76, "Fyr [IP] a")]
)
def test_disclosure_threshold_is_fraction_of_information_content(
    corpus, max_disclosure, expected
):
    # The IP address is in 4 of 64 documents (4 bits). The term makes it 8 times as likely, disclosing 3 of those bits.
    texts = [
        *(f"Fyr 10.1.2.3 {letter}" for letter in "abcd"),
        *["fyr"] * 4,
        *["other"] * 56,
    ]
    assert (
        sanitize(corpus(texts), max_disclosure).filter("doc_id = 0").first().sanitized
        == expected
    )


@pytest.mark.parametrize("few_entities", [1, 1_000])
def test_quasi_identifier_masking_matches_brute_force(corpus, few_entities):
    rng = random.Random(2)
    people = [
        (f"{rng.choice(['ha', 'qv', 'lo'])}name{i}", f"+45{i:08}", rng.random() ** 3)
        for i in range(60)
    ]

    def sample_mentions():
        for i, (name, phone, mention_prob) in enumerate(people):
            if rng.random() < mention_prob:
                yield from (
                    word for word in (name, phone) if i % 2 or rng.random() < 0.7
                )

    contact_lists = [" ".join(sample_mentions()) for _ in range(40)]
    texts = [
        *contact_lists,
        *contact_lists[:3],
        *["harbour"] * 200,
        *["lodge"] * 40,
        *(name for name, _, _ in people[::3] * 4),
    ]
    expected = brute_force_sanitize(texts, 0.9)
    assert all(
        marker in " ".join(expected[:40])
        for marker in ("ha*", "lo*", "[REDACTED]", "name")
    )
    assert_rows_equal(
        sanitize(corpus(texts), few_entities=few_entities).select(
            "doc_id", "sanitized"
        ),
        enumerate(expected),
    )


def test_contact_lists_do_not_cross_join_names_and_emails(corpus, step_sizes):
    rng = random.Random(3)
    people = [f"name{i} user{i}@example.org" for i in range(400)]
    contact_lists = [" ".join(rng.sample(people, 300)) for _ in range(16)]
    actual = (
        sanitize(corpus([*contact_lists, *["other"] * 100]))
        .filter("doc_id < 16")
        .collect()
    )
    assert {row.sanitized for row in actual} == {" ".join(["[REDACTED] [EMAIL]"] * 300)}
    assert max(step_sizes) < 30 * 16 * 300


def test_empty_input(corpus):
    assert_rows_equal(sanitize(corpus([])), [])


def test_personal_data_query_matches_reference(spark, sample_dirs):
    rows_by_id = {
        row.doc_id: row for row in personal_data(spark, sample_dirs["medium"]).collect()
    }
    input_rows = read_rows(sample_dirs["medium"], "documents", "doc_id", "text")
    assert len(rows_by_id) == len(input_rows)
    for doc_id, text in input_rows:
        spans = reference_entities(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        counts = [
            sum(kind == span_kind for *_, span_kind in spans)
            for kind in REFERENCE_PATTERNS
        ]
        assert rows_by_id[doc_id][1:6] == (*counts, sha256(serialized_spans))
        assert rows_by_id[doc_id].spans.startswith(serialized_spans) and bool(
            rows_by_id[doc_id].spans
        ) == bool(spans)
