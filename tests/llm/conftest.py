"""Helpers for tests of the corpus operators."""

from __future__ import annotations

import os

import pytest

DOCS = "doc_id long, text string, lang string, source string, _place int, name string"


@pytest.fixture
def make_docs(spark):
    """Documents from (id, text) pairs, with extra columns whose names operators use themselves."""
    def make(rows, partitions=3):
        full = [(i, text, "en", None if i is None else f"s{i % 2}", 0, "x") for i, text in rows]
        return spark.createDataFrame(full, DOCS).repartition(partitions)
    return make


@pytest.fixture
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
