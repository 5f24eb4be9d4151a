from __future__ import annotations

import os
from collections.abc import Callable

import pytest

from haulhouse.llm.tokenizer import tokenizer_file
from tests.llm.corpora import read_rows


@pytest.fixture(scope="session")
def tokenizer_path() -> Callable[[str], str]:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return tokenizer_file


@pytest.fixture(scope="session")
def sample_texts(data_root) -> list[str]:
    return [text for _, text in read_rows(data_root / "sf0.001")]
