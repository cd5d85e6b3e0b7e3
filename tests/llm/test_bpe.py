import json
import random
import struct

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwright.llm.bpe import decode, encode, load_vocabulary
from shelfwright.llm.queries import token_round_trip
from shelfwright.llm.texts import TEXT_TERMINATOR
from shelfwright.llm.transducer import Decoder, Encoder, Vocabulary, compute_lookahead
from tests.llm.support import (
    make_edge_case_rows,
    read_rows,
    assert_rows_equal,
    sha256,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"ast'1 \n\t.<|>é中😀²  \x85\x1c\x00",
    "  ",
    "'s",
    "'re",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|end",
]
edge_case_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map(
    "".join
) | st.text(max_size=30)


def encode_in_chunks(vocabulary, texts, chunk_size):
    encoder = Encoder(vocabulary)
    raw = b"".join(text.encode() + TEXT_TERMINATOR for text in texts)
    return [
        token_id
        for offset in range(0, len(raw), chunk_size)
        for token_id in encoder.feed(raw[offset : offset + chunk_size]).tolist()
    ]


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(edge_case_texts, max_size=3),
    chunk_size=st.sampled_from([1, 3, 17, 1000]),
)
def test_encoding_matches_reference_for_any_chunk_size(
    vocabulary, tokenizer, texts, chunk_size
):
    expected = [
        token_id
        for text in texts
        for token_id in [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            vocabulary.end_id,
        ]
    ]
    assert encode_in_chunks(vocabulary, texts, chunk_size) == expected


@pytest.mark.parametrize(
    "alphabet", ["a", "etaoinshr", "0123456789", "=-", " ", "\n", "中文字"]
)
def test_encodes_long_word_with_bounded_state(vocabulary, tokenizer, alphabet):
    word = "".join(random.Random(1).choices(alphabet, k=20_000))
    encoder = Encoder(vocabulary)
    raw = word.encode() + TEXT_TERMINATOR
    ids = []
    for offset in range(0, len(raw), 1_001):
        ids += encoder.feed(raw[offset : offset + 1_001]).tolist()
        assert len(encoder.held) < vocabulary.lookahead + vocabulary.sizes.max() < 2_000
    assert ids[:-1] == tokenizer.encode(word).ids


def test_lookahead_accounts_for_chained_merges():
    # Whether "ab" is merged depends on "bc", which depends on "cd", which depends on whether an "e" follows.
    merges = [(b"d", b"e"), (b"c", b"d"), (b"b", b"c"), (b"a", b"b")]
    assert compute_lookahead(merges) == 4
    assert compute_lookahead(merges[::-1]) == 1


@pytest.mark.parametrize("seed", range(25))
def test_lookahead_is_sufficient_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b", b"c"]
    merges = []
    while len(merges) < 12:
        left = rng.choice(tokens)
        right = rng.choice(tokens)
        if left + right not in tokens and len(left + right) < 5:
            tokens.append(left + right)
            merges.append((left, right))
    token_to_id = {
        token: token_id
        for token_id, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *tokens[3:]]
        )
    }
    word = "".join(rng.choices("abc", k=120))
    parts = [letter.encode() for letter in word]
    for pair in merges:
        for i in range(len(parts)):
            if tuple(parts[i : i + 2]) == pair:
                parts[i : i + 2] = [b"".join(pair)]
    assert encode_in_chunks(Vocabulary(token_to_id, merges, {}), [word], 1)[:-1] == [
        token_to_id[part] for part in parts
    ]


@settings(deadline=None)
@given(ids=st.lists(st.integers(90, 300) | st.integers(50_250, 50_260), max_size=12))
def test_incremental_decoding_matches_reference_including_invalid_utf8(
    vocabulary, tokenizer, ids
):
    decoder = Decoder(vocabulary)
    text = "".join(
        decoder.feed(np.array([token_id])) for token_id in ids
    ) + decoder.feed(np.empty(0, int), final=True)
    assert text == tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(corpus, vocabulary, tokenizer, packed):
    encoded = encode(
        with_conflicting_columns(corpus(make_edge_case_rows())),
        vocabulary,
        packed,
        chunk_size=50_000,
    )
    decoded = decode(encoded, vocabulary, chunk_size=1_001, keep=["doc_id", "n_tokens"])
    assert_rows_equal(
        decoded,
        [
            (doc_id, len(tokenizer.encode(text or "").ids), text or "")
            for doc_id, text in make_edge_case_rows()
        ],
    )


def test_handles_null_ids_and_empty_input(spark, corpus, vocabulary):
    df = spark.createDataFrame(
        [(1, None), (2, [None, 64, -1, 10**6])], "doc_id bigint, ids array<int>"
    )
    assert_rows_equal(decode(df, vocabulary), [(1, ""), (2, "a")])
    assert_rows_equal(decode(encode(corpus([]), vocabulary), vocabulary), [])


def test_rejects_unsupported_vocabulary(tokenizer, tmp_path):
    spec = json.loads(tokenizer.to_str()) | {"normalizer": {"type": "Lowercase"}}
    (tmp_path / "lower.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="normalizer"):
        load_vocabulary(tmp_path / "lower.json")
    with pytest.raises(ValueError, match="comes before"):
        compute_lookahead([(b"ab", b"c"), (b"a", b"b")])


def test_token_round_trip_query_matches_reference(spark, sample_dirs, tokenizer):
    expected = []
    for doc_id, text in read_rows(sample_dirs["medium"], "documents", "doc_id", "text"):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        expected.append(
            (doc_id, len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(text))
        )
    assert_rows_equal(token_round_trip(spark, sample_dirs["medium"]), expected)
