from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aerotag.llm import jobs


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")
def test_stages_take_effect_and_keep_the_columns(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = jobs.table(spark, folder, "documents")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.schema.names == docs.schema.names
        assert 0.6 * docs.count() < after.count() <= docs.count(), name
        assert after.where(F.length("text") != F.col("n_chars")).count() == 0
        docs = after
    assert docs.count() < before
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() == docs.count()


def test_other_columns_are_carried_along(spark):
    """Columns named like those that an operator adds keep their values."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    names = ["toxic", "score", "replaced", "removed_bytes", "removed_spans", "others", "a.b"]
    docs = jobs.table(spark, folder, "documents").withColumns({n: F.concat(F.lit(n), F.col("doc_id")) for n in names})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.schema.names == docs.schema.names, name
        for n in names:
            assert after.where(F.col(f"`{n}`") != F.concat(F.lit(n), F.col("doc_id"))).count() == 0
    assert after.count() > 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")
def test_empty_table(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for table in ("documents", "labels"):
        jobs.table(spark, folder, table).where("false").write.parquet(str(tmp_path / f"{table}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
