"""Encode and decode documents with a pretrained byte-level BPE vocabulary.

Both operations run in a single pass without a shuffle. Each task streams its texts through the transducers in
`shelfwright.llm.transducer` in fixed-size chunks, so its working memory is independent of text length.
"""

import json
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.arrays import flatten_list_array, to_list_array
from shelfwright.llm.tasks import BATCH_BYTES, ID_COLUMNS, Columns, annotate
from shelfwright.llm.texts import TextBuffer, to_binary_array
from shelfwright.llm.transducer import Decoder, Encoder, Vocabulary

CHUNK_SIZE = 1 << 20

# Vocabulary files map these bytes to the same Latin-1 code point, and all other bytes to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def load_vocabulary(path: str) -> Vocabulary:
    """Load a byte-level BPE file in `tokenizers` format, rejecting options that would change the tokenization."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _check_supported(config)
    non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    to_latin1 = {0x100 + i: byte for i, byte in enumerate(non_printable_bytes)}

    def to_bytes(token: str) -> bytes:
        return token.translate(to_latin1).encode("latin-1")

    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    merge_pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    return Vocabulary(
        {
            to_bytes(token): token_id
            for token, token_id in config["model"]["vocab"].items()
            if token not in special_tokens
        },
        [(to_bytes(left), to_bytes(right)) for left, right in merge_pairs],
        {token.encode(): token_id for token, token_id in special_tokens.items()},
    )


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    chunk_size: int = CHUNK_SIZE,
    keep: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Tokenize documents, adding `n_tokens` and `ids` columns.

    `ids` is an array or, if `packed` is set, binary little-endian 32-bit integers as used in training shards.
    Token IDs match those of the `tokenizers` library. Special tokens are not inserted, but any that appear literally
    in the text map to their IDs. Empty text yields no tokens. `chunk_size` is in bytes and affects only performance.
    """

    def encode_batch(column: pa.Array) -> Columns:
        encoder = Encoder(vocabulary)
        raw = TextBuffer(column).raw
        stream = np.concatenate(
            [
                encoder.feed(raw[i : i + chunk_size])
                for i in range(0, len(raw), chunk_size)
            ]
        )
        is_end = stream == vocabulary.end_id
        ids = stream[~is_end]
        offsets = np.append(0, np.flatnonzero(is_end) - np.arange(len(column)))
        return [
            np.diff(offsets),
            (
                to_binary_array(ids.astype("<u4"), 4 * offsets)
                if packed
                else to_list_array(ids, offsets)
            ),
        ]

    schema = f"n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    return annotate(docs_df, encode_batch, schema, keep, block_bytes=BATCH_BYTES // 2)


def decode(
    encoded_df: DataFrame,
    vocabulary: Vocabulary,
    chunk_size: int = CHUNK_SIZE,
    keep: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Decode `ids` into a `text` column, accepting both the array and packed formats from `encode`.

    Special tokens decode to their literal text. Null and unknown IDs are skipped, null lists are treated as empty, and
    invalid UTF-8 is replaced with U+FFFD. `chunk_size` is in tokens and affects only performance.
    """
    packed = dict(encoded_df.dtypes)["ids"] == "binary"

    def decode_batch(column: pa.Array) -> Columns:
        if packed:
            rows = [np.frombuffer(ids or b"", "<u4") for ids in column.to_pylist()]
        else:
            values, offsets = flatten_list_array(column)
            rows = [values[start:end] for start, end in pairwise(offsets)]
        decoder = Decoder(vocabulary)

        def decode_ids(ids: np.ndarray) -> str:
            starts = range(0, len(ids), chunk_size)
            return "".join(
                decoder.feed(ids[i : i + chunk_size], final=i == starts[-1])
                for i in starts
            )

        return [[decode_ids(ids) for ids in rows]]

    return annotate(
        encoded_df,
        decode_batch,
        "text string",
        keep,
        [F.col("ids") if packed else F.array_compact("ids")],
    )


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError(
            "Only byte-level BPE with the standard word pattern is supported."
        )
    if (
        config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or any(map(model.get, unsupported_options))
    ):
        raise ValueError(
            f"A normalizer, add_prefix_space and {', '.join(unsupported_options)} are not supported."
        )
    if any(
        token[option]
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip")
    ):
        raise ValueError(
            "Added tokens that depend on their surroundings are not supported."
        )
    token_texts = [token["content"] for token in added_tokens]
    prefixes = {text[:size] for text in token_texts for size in range(1, len(text))}
    suffixes = {text[size:] for text in token_texts for size in range(1, len(text))}
    if prefixes & suffixes or any(
        text in other for text in token_texts for other in token_texts if text != other
    ):
        raise ValueError("Added tokens that can overlap have no bounded lookahead.")
