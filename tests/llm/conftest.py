"""Shared fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from fleetlens.llm.queries import TOKENIZER_FILE
from fleetlens.llm.tokenizer import Vocabulary
from tests.support import read_rows


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    """Return the sample document texts, ordered by `doc_id`."""
    return [
        row["text"]
        for row in sorted(
            read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder that converts a full text to token ids using `tokenizers` directly."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
