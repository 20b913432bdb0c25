"""Text jobs over a folder of tables, each a function of (spark, tables_dir).

They apply the operators of this package to whole tables and reduce texts, ids
and spans to digests where a report needs no more.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotag.llm import (
    byte_pairs, mixing, near_duplicates, packing, passages, pseudonyms, ranked_search, repeats, term_fingerprints, toxicity, url_verdicts,
    vector_search, whitening,
)
from aerotag.llm.tables import whole_text

TOKENIZER = "byte_bpe_50k.json"
# Setting with the secret key of the pseudonyms; without it, a key that everybody can read here is used.
KEY_SETTING, OPEN_KEY = "spark.aerotag.pseudonymKey", "not a secret"
# Weights of the sources in a mix, in turn by name.
SOURCE_WEIGHTS = (5, 2, 1)


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return byte_pairs.read_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the text they decode to."""
    texts = table(spark, tables_dir, "documents").select("doc_id", whole_text().alias("text"))
    return byte_pairs.round_trips(texts, tokenizer_json()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is repeated strings of 200 bytes, and a digest of the rest."""
    left = repeats.without_repeats(table(spark, tables_dir, "documents"))
    removed = (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed")
    return left.select("doc_id", "n_bytes", removed, F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and how near an edited version and the next document come."""
    prints = term_fingerprints.edited_fingerprints(table(spark, tables_dir, "documents"))
    return prints.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 1024 tokens."""
    pieces = packing.token_pieces(table(spark, tables_dir, "documents"), tokenizer_json())
    return packing.packed(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return passages.without_repeated_passages(table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth vec_id, by inner product."""
    return vector_search.nearest(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the URL of every page is allowed or blocked, and by which rule."""
    return url_verdicts.url_verdicts(table(spark, tables_dir, "pages").select("page_id", "url"))


def held_out(doc_id: str = "doc_id"):
    """Documents whose labels no model learns from: a fifth, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def fitted_toxicity(docs: DataFrame, labels: DataFrame) -> Callable[[Column], Column]:
    """The toxicity score of a text column, fitted on the labels that are not held out."""
    return toxicity.toxicity_score(*toxicity.fitted_weights(docs.select("doc_id", "text"), labels.where(~held_out())))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; held-out ones test the model."""
    docs = table(spark, tables_dir, "documents")
    score = fitted_toxicity(docs, table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", score(F.col("text")).alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near duplicates of every document (85 % of runs of three words), and the one that stays."""
    classes = near_duplicates.near_duplicate_components(table(spark, tables_dir, "documents"), words=3, percent=85)
    return classes.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with personal numbers and dates replaced by pseudonyms."""
    return pseudonyms.with_pseudonyms(table(spark, tables_dir, "documents"), spark.conf.get(KEY_SETTING, OPEN_KEY))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the 32 strongest principal components, in standard deviations."""
    return whitening.whitened(table(spark, tables_dir, "embeddings"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix takes that draws on all sources by weight.

    Documents labelled as good are likelier to be drawn than others, and those labelled as bad less likely.
    """
    labels = table(spark, tables_dir, "labels").groupBy("doc_id").agg(F.max("quality").alias("label"))
    quality = F.when(F.col("label") == 1, 2.0).when(F.col("label") == 0, 0.5).otherwise(1.0)
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", mixing.word_count(whole_text()).alias("size"))
    return mixing.mixed(docs.join(labels, "doc_id", "left").withColumn("quality", quality), SOURCE_WEIGHTS)


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 documents that score highest for the words of each benchmark item."""
    return ranked_search.ranked(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
