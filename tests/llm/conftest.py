"""Fixtures for the corpus tests."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from windlass.llm import plans
from windlass.llm.vocabulary import resolve_tokenizer_path


@pytest.fixture(scope="session")
def large_dir(data_dir: str) -> str:
    return os.path.join(os.path.dirname(data_dir), "sf0.1")


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return resolve_tokenizer_path(plans.TOKENIZER)


@pytest.fixture(scope="session")
def encode(tokenizer_path: str):
    """Return a reference encoder that maps a full text to token IDs using ``tokenizers`` directly."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
