"""Shared tokenizer fixtures."""

import pytest
from tokenizers import Tokenizer

from comeback.llm.inputs import resolve_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_path():
    return resolve_tokenizer_path()


@pytest.fixture(scope="session")
def tokenizer(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path)


@pytest.fixture(scope="session")
def ids_of(tokenizer):
    """Return a function that encodes a full text to token IDs with the tokenizers library."""
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
