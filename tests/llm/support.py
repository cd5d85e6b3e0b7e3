"""Synthetic texts and helpers for testing the corpus operators."""

import hashlib
import io
import os
import random
import re
import zlib
from contextlib import redirect_stdout

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwright.llm.queries import BYTE_VOCABULARY

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "north": "sk vor hei dal ny fjo rø ty ulv bre knu så".split(),
    "south": "ca lo mi ña que ri zo ba te ción pu ga".split(),
    "east": "ши ка ро де му зя по ли ве ны гу та".split(),
}


def generate_text(seed, num_words, language="south"):
    """Generate sentences of random words in a synthetic language."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words))


def replace_random_words(text, seed, num_replacements):
    """Return the text with `num_replacements` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows():
    """Return rows with null, empty, blank, very long and duplicate texts, and null and duplicate IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n"),
        (903, "…"),
        (904, generate_text(904, 60_000)),
        (905, "ab" * 3_000),
        (906, "naïve \x00 😀 İstanbul ΟΔΟΣ"),
        (907, generate_text(907, 80)),
        (907, generate_text(907, 80)),
        (907, generate_text(908, 80)),
        (None, generate_text(909, 80)),
        (None, None),
    ]


def with_conflicting_columns(docs):
    """Add columns whose names collide with the operators' output and intermediate columns."""
    names = "score spans digest node size row ids key label word _0 _kept copies component n_words rejected a.b".split()
    return docs.select("*", *(F.lit(name).alias(name) for name in names))


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def is_in_fold(doc_id, num_folds):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == 2


def read_rows(data_dir, table, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table}.parquet")
        .select(columns)
        .to_pylist()
    ]


def plain(value):
    """Recursively convert Rows and lists to tuples."""
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


def assert_rows_equal(df, expected):
    """Assert that a DataFrame contains exactly the expected rows, in any order."""
    assert sorted(plain(df.collect()), key=repr) == sorted(
        plain(list(expected)), key=repr
    )


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def load_reference_tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY)
    )
