import pytest

from shelfwright.llm.queries import load_byte_vocabulary
from shelfwright.llm.steps import CheckpointWorkspace
from tests.llm.support import DOCUMENTS_SCHEMA, load_reference_tokenizer


@pytest.fixture
def corpus(spark):
    """Return a factory that builds a DataFrame from texts, numbered from 0, or from `(doc_id, text)` pairs."""

    def make_corpus(texts):
        rows = [
            text if isinstance(text, tuple) else (doc_id, text)
            for doc_id, text in enumerate(texts)
        ]
        return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(3)

    return make_corpus


@pytest.fixture
def step_sizes(monkeypatch):
    """Record the row count of every intermediate DataFrame that an operator checkpoints."""
    original_store = CheckpointWorkspace.store
    row_counts = []

    def store_and_count(workspace, df):
        stored = original_store(workspace, df)
        row_counts.append(stored.count())
        return stored

    monkeypatch.setattr(CheckpointWorkspace, "store", store_and_count)
    return row_counts


@pytest.fixture(scope="session")
def vocabulary():
    return load_byte_vocabulary()


@pytest.fixture(scope="session")
def tokenizer():
    return load_reference_tokenizer()
