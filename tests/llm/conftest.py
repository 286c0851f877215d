"""Small tables for the corpus operators' tests; all their texts are made up."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture()
def documents(spark):
    """Builds a documents table from (doc_id, text) or (doc_id, text, lang, source)."""

    def build(rows):
        rows = [(*row, "en", "web")[:4] if len(row) == 2 else row for row in rows]
        rows = [(*row, len(row[1]) if row[1] is not None else None) for row in rows]
        return spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string, n_chars long")

    return build
