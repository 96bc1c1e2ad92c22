import os

import pyarrow.parquet as pq
import pytest

from respframe.llm.tokenizing import TokenizerFile
from tests.llm.helpers import EDGE_CASE_ROWS, COLLIDING_COLUMN_NAMES, DOCUMENTS_SCHEMA


@pytest.fixture(scope="session")
def documents(learnable_dir):
    return pq.read_table(os.path.join(learnable_dir, "documents.parquet")).to_pylist()


@pytest.fixture(scope="session")
def awkward_docs(frame):
    """Return documents with nulls, empty and very long texts, duplicates, and names that collide with internal columns."""
    schema = ", ".join(
        [DOCUMENTS_SCHEMA, *[f"`{name}` string" for name in COLLIDING_COLUMN_NAMES]]
    )
    return frame(schema, [(*row, *COLLIDING_COLUMN_NAMES) for row in EDGE_CASE_ROWS])


@pytest.fixture(scope="session")
def no_docs(frame):
    return frame(DOCUMENTS_SCHEMA, [])


@pytest.fixture(scope="session")
def tokenizer():
    return TokenizerFile("word_bpe_49k.json")
