"""Small documents with odd rows, made up for the tests."""

from __future__ import annotations

import os

import pytest
from made_up_prose import prose


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null and empty texts, a null id, a repeated row, white space only, and a long text."""
    rows = [(1, prose(1, 80)), (2, None), (3, ""), (None, prose(2, 30)), (5, prose(5, 40)), (5, prose(5, 40)),
            (6, " \t\n "), (7, prose(7, 9000)), (8, "one"), (9, prose(1, 80)), (10, "a  b\n\n c<|endoftext|>")]
    return spark.createDataFrame(rows, "doc_id long, text string")


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
