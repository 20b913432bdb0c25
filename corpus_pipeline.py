"""Makes packed training sequences from a table of documents.

In order: toxic documents go, one document of each class of near duplicates
stays, passages that an earlier document has are removed, personal numbers and
dates get pseudonyms, and the tokenised texts are packed. Each stage takes (spark,
docs, tables_dir) and works on what the one before has left; all but the last return
the columns of ``documents``. ``run`` writes every stage to the shared work folder
(``spark.checkpoint.dir``), so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotag.llm import jobs, near_duplicates, packing, passages, pseudonyms
from aerotag.llm.tables import saved


def _rewritten(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` with the texts that ``operator`` makes of (doc_id, text), and n_chars as they now have it.

    All other columns are carried along as they are, whatever their names.
    """
    others = [c for c in docs.columns if c != "text"]
    texts = operator(docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in others)).alias("others")))

    def column(name: str) -> Column:
        if name == "text":
            return F.col("text")
        return (F.length("text").cast(docs.schema[name].dataType) if name == "n_chars" else F.col(f"others.`{name}`")).alias(name)

    return texts.select(*map(column, docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score less than 0.5 for toxicity."""
    return docs.where(jobs.fitted_toxicity(docs, jobs.table(spark, tables_dir, "labels"))(F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each class that shares 80 % of its runs of five words."""
    classes = near_duplicates.near_duplicate_components(docs)
    return docs.join(classes.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has."""
    return _rewritten(docs, passages.without_repeated_passages)


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with pseudonyms for personal numbers and dates."""
    key = spark.conf.get(jobs.KEY_SETTING, jobs.OPEN_KEY)
    return _rewritten(docs, lambda texts: pseudonyms.with_pseudonyms(texts, key))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every piece and its place in sequences of 1024 tokens."""
    return packing.packed(packing.token_pieces(docs, jobs.tokenizer_json()))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stage in turn, from ``documents`` in ``tables_dir`` to packed sequences."""
    docs = jobs.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
