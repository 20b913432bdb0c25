from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    """Makes a documents table of the given texts, with ids in order."""

    def make(texts, start=0):
        rows = [(start + i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return make
