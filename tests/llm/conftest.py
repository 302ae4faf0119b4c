"""Fixtures for the corpus preparation tests."""

from __future__ import annotations

import os

import pytest
from odd_texts import ODD_TEXTS


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, with columns named like those the operators add."""
    rows = [(i, t, "en" if i % 2 else None, "a", -1, "b", 0.5) for i, t in ODD_TEXTS]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, id string, n_tokens int, sha string, score double")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def vocabularies() -> str:
    return os.environ["TOKENIZER_DIR"]
