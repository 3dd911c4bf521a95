import os

import pytest

#: Texts made up for the tests: null, empty, blank, unusual white space, very long, repeated.
ODD_TEXTS = [
    None, "", " \n\t ", "one", "Same text again, word for word.", "Same text again, word for word.",
    "\x0b a\x0cb \x85c", "漢字😀 é é ▁ x", "a b c d e f g h " * 3, "x" * 30_000, "1 " * 9_000, "Line.\n" * 400,
]


@pytest.fixture(scope="session")
def odd(spark):
    """Rows (doc_id, text) with columns named like those that operators add, one row twice."""
    rows = [(i, text, "x", 0.5, "y") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, lang string, score double, kept string")


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]
