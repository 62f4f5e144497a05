"""Shared table and tokenizer fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pytest

from tests.llm.texts import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Edge cases: nulls, empty and long texts, duplicate rows and IDs, conflicting column names."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])
