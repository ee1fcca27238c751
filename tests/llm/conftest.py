"""Fixtures for the corpus tests."""

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    """Return the directory containing the public tokenizer vocabulary files."""
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
