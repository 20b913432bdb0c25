"""Removing passages that an earlier document already has.

A gear rolling hash of the last 16 bytes cuts texts into chunks wherever their
content says so: an insertion moves only the cuts around it. A few neighbouring
chunks make a passage, known by its digest. The first document that holds a
passage keeps it; the chunks that it covers in later ones go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from aerotag.llm.tables import saved, whole_text

# Bytes from one cut to the next, on average in prose.
CHUNK_BYTES = 36
# Cuts closer than this to the one before are left out.
LEAST_BYTES = 8
# A chunk without a cut ends after so many bytes.
MOST_BYTES = 2048
# Neighbouring chunks that must repeat together, and how long they must be in all.
CHUNKS, PASSAGE_BYTES = 3, 64
# Documents whose passages, or texts without them, a task holds as Python objects at once.
CUT_TOGETHER = 200

GEAR = np.random.default_rng(31).integers(0, 2**16, 256, dtype=np.uint16)


def chunk_edges(raw: bytes) -> np.ndarray:
    """Where the chunks of ``raw`` (UTF-8) begin and end; never within a character."""
    text = np.frombuffer(raw, np.uint8)
    h, n = GEAR[text], 1
    while n < 16:  # h[i] = sum of gear[text[i - j]] << j over the last 16 bytes
        h[n:] = h[n:] + (h[:-n] << np.uint16(n))
        n *= 2
    cuts = np.flatnonzero(h[:-1] < 65536 // (CHUNK_BYTES - LEAST_BYTES)) + 1
    cuts = cuts[(text[cuts] & 0xC0) != 0x80]
    cuts = cuts[np.diff(cuts, prepend=-LEAST_BYTES) >= LEAST_BYTES]
    edges = np.concatenate([[0], cuts, [len(text)]])
    if len(long := np.flatnonzero(np.diff(edges) > MOST_BYTES)):
        more = np.concatenate([np.arange(edges[i] + MOST_BYTES, edges[i + 1], MOST_BYTES) for i in long])
        edges = np.union1d(edges, more[(text[more] & 0xC0) != 0x80])
    return edges


def passage_digests(raw: bytes) -> tuple[list[int], list[int]]:
    """(first chunk, digest) of every passage of ``raw``; a shorter text is one passage."""
    edges = chunk_edges(raw).tolist()
    span = min(CHUNKS, len(edges) - 1)
    at = [i for i in range(len(edges) - span) if edges[i + span] - edges[i] >= PASSAGE_BYTES]
    return at, [xxh3_64_intdigest(raw[edges[i] : edges[i + span]]) for i in at]


def passages_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The passages of every document (doc_id, text), from a few documents at a time."""
    for batch in (whole.slice(at, CUT_TOGETHER) for whole in batches for at in range(0, len(whole), CUT_TOGETHER)):
        found = [passage_digests(t.as_py().encode()) if t.as_py() else ([], []) for t in batch.column("text")]
        ids = np.repeat(batch.column("doc_id").to_numpy(zero_copy_only=False), [len(at) for at, _ in found])
        digests = np.array([d for _, some in found for d in some], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array([i for at, _ in found for i in at], pa.int32()), pa.array(digests)], ["doc_id", "place", "digest"])


def passages(texts: DataFrame) -> DataFrame:
    """doc_id, place (number of the first chunk) and digest of every passage."""
    return texts.mapInArrow(passages_of, "doc_id long, place int, digest long")


def _without(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
    out = []
    for text, gone in zip(texts, places, strict=True):
        if gone is None or text is None:
            out.append((text, 0, 0))
            continue
        raw = text.encode()
        edges = chunk_edges(raw)
        keep = np.ones(len(edges) + 1, bool)
        for i in range(min(CHUNKS, len(edges) - 1)):
            keep[np.asarray(gone) + i] = False
        keep = keep[: len(edges) - 1]
        kept = b"".join(raw[a:b] for a, b, k in zip(edges, edges[1:], keep, strict=False) if k)
        out.append((kept.decode(), len(raw) - len(kept), int((~keep & np.append(True, keep[:-1])).sum())))
    return pd.DataFrame(out, columns=["text", "removed_bytes", "removed_spans"])


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` without the passages that a document with a smaller doc_id, or an earlier part of the text, has.

    Passages are about a hundred bytes; shorter repeats stay. All columns stay;
    ``text`` holds what is left, ``removed_bytes`` and ``removed_spans`` (maximal
    removed runs) are added, in place of columns of those names. Of equal texts
    of ``PASSAGE_BYTES`` or more, the first stays whole and the others become
    empty. Null and empty texts stay as they are. ``doc_id`` should be unique:
    rows that share it count as one document.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    found = passages(texts)
    first = found.groupBy("digest").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("times"))
    first = saved(first.where("times > 1").select("digest", "first"), "repeated-passages")
    later = found.join(first, "digest").where(F.struct("doc_id", "place") != F.col("first"))
    gone = later.groupBy("doc_id").agg(F.collect_list("place").alias("gone")).select(F.col("doc_id").alias("gone_id"), "gone")
    columns = [c for c in docs.columns if c not in ("removed_bytes", "removed_spans")]
    row = docs.select(F.struct(*columns).alias("row"))
    joined = row.join(gone, F.col("row.doc_id") == F.col("gone_id"), "left")

    @F.pandas_udf("text string, removed_bytes long, removed_spans long")
    def remove(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, places in batches:
            for at in range(0, len(texts), CUT_TOGETHER):
                yield _without(texts[at : at + CUT_TOGETHER], places[at : at + CUT_TOGETHER])

    left = joined.select("row", remove("row.text", "gone").alias("left"))
    return left.select(*(F.col("left.text" if c == "text" else f"row.`{c}`").alias(c) for c in columns), "left.removed_bytes", "left.removed_spans")
