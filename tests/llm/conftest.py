"""A documents table with odd rows, made up for the tests."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, n_lines string, shard string, rejected_by string"

STOCK = "All rights reserved."
LONG = " ".join(f"word{i % 977} and{i % 31}" for i in range(6000))
TEXTS = [
    None, "", " ", "\n\n", "one", "Two words", STOCK, "a\tb  c\r\n d ", "naïve café №½ 漢字 🙂 it's <|endoftext|>", LONG,
    *[f"Document {i} tells of thing {i * 7} in its own {i * 31} words.\n{STOCK}\n  {STOCK.upper()} \nEnd {i}" for i in range(12)],
    "the same text twice, with enough words to count as one", "the same text twice, with enough words to count as one",
]


@pytest.fixture(scope="session")
def documents():
    """(doc_id, text) rows: nulls, blanks, one very long text, repeated rows and a null id."""
    return [(i, text) for i, text in enumerate(TEXTS)] + [(3, TEXTS[3]), (None, "without an id")]


@pytest.fixture(scope="session")
def docs(spark, documents):
    """The documents with further columns whose names clash with those that operators add."""
    return spark.createDataFrame([(i, text, "x", "y", "z") for i, text in documents], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def piece_model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
