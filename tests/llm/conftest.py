"""Helpers of the tests in this folder."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table of documents from (id, text) pairs, with a column whose name operators also use."""

    def build(rows):
        return spark.createDataFrame([(i, t, None, None, None, 7) for i, t in rows], SCHEMA + ", id int")

    return build


@pytest.fixture(scope="session")
def word_bpe():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
