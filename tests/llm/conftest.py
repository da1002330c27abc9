"""Small tables that the tests of the corpus operators share."""

from __future__ import annotations

import os

import pytest

ODD_SCHEMA = "doc_id long, text string, lang string, source string, toxic string, score int, copies string, shard int, N_tokens int"


@pytest.fixture(scope="session")
def corpus(spark):
    """The documents of the smallest table."""
    return spark.read.parquet(os.environ["TEST_DATA_DIR"] + "/sf0.001/documents.parquet")


@pytest.fixture(scope="session")
def odd_documents(spark):
    """NULLs in every column, empty and very long texts, repeated rows, and columns named like results."""
    long_text = "ein Wort und noch eins, " * 20_000
    rows = [(1, "the cat sat on the mat and looked at the other cat", "en", "a"), (1, "the cat sat on the mat and looked at the other cat", "en", "a"),
            (2, None, "en", "a"), (3, "", None, None), (4, "  \n\t ", "de", "b"), (None, "a text without any key at all", "en", None), (None, None, None, None),
            (5, long_text, "de", "b"), (6, long_text, "de", "b"), (7, "12345 ... !!", None, "a"), (8, "naïve café 中文 😀\x00 end", "fr", "c"), (-9, "one", "en", "a")]
    return spark.createDataFrame([(*row, "x", i, None, i, None) for i, row in enumerate(rows)], ODD_SCHEMA)


@pytest.fixture(params=["odd", "empty"])
def unusual(request, odd_documents):
    return odd_documents if request.param == "odd" else odd_documents.limit(0)
