from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from foldspar.llm.jobs import default_tokenizer_path
from foldspar.runtime import small_table
from tests.llm.texts import CLASHING_COLUMNS


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return default_tokenizer_path()


@pytest.fixture(scope="session")
def encode(tokenizer_path):
    """Return a function that encodes text to token ids by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def documents(spark):
    """Build documents from (doc_id, text), adding columns that clash with operators' columns."""

    def build_documents(rows):
        docs = small_table(spark, rows, "doc_id bigint, text string")
        return docs.selectExpr(
            "*", *[f"'x' AS {name}" for name in CLASHING_COLUMNS]
        ).coalesce(3)

    return build_documents
