"""The documents that score highest for the words of each query, most of them never scored.

Documents are taken in blocks, sorted by id. In a block every term has a posting
list with the most that it adds to a document's score, and a sparse table that
gives the greatest such impact of any stretch of the list at once. The greatest
impacts of a query's terms in a range of documents add up to a bound on their
scores. Starting with the whole block, the ranges of the highest bounds are split
at a document of greatest impact, which alone is scored; ranges whose bound does
not reach the best documents found are dropped unread.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotag.llm.tables import saved, saved_for_now, whole_text

# ASCII letters become lower-case, other ASCII characters but digits separate terms.
TERM_BYTES = bytes(ord(chr(b).lower()) if b >= 128 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
# Queries searched for in one pass, postings of a block, and ranges split at a time.
QUERIES_TOGETHER, POSTINGS_TOGETHER, RANGES_TOGETHER = 5_000, 1_500_000, 512


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of ``documents`` have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(weight: np.ndarray, times: np.ndarray, length: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """What each posting adds to its document's score."""
    lengthiness = 100 - 75 + 75 * length * documents // max(1, terms)
    return weight * (1_000_000_000 * times // (1000 * times + 8 * lengthiness))


class Block:
    """Posting lists of some documents, end to end and sorted by term and document."""

    def __init__(self, term: np.ndarray, document: np.ndarray, impact: np.ndarray, documents: int, vocabulary: int):
        self.documents = documents
        self.place = term * documents + document
        order = np.argsort(self.place)
        self.place, self.impact = self.place[order], impact[order]
        self.starts = np.searchsorted(self.place, np.arange(vocabulary + 1) * documents)
        # tables[k][i] is the posting of greatest impact among the 2**k from i on.
        self.tables, reach = [np.arange(len(order), dtype=np.int32)], 1
        longest = int(np.diff(self.starts).max(initial=0))
        while 2 * reach <= longest:
            left = self.tables[-1]
            right = np.concatenate([left[reach:], left[len(left) - reach :]])
            self.tables.append(np.where(self.impact[right] > self.impact[left], right, left))
            reach *= 2
        self.tables = np.stack(self.tables)

    def greatest(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The greatest impact from ``start`` to before ``end`` in a posting list, 0 if empty, and its posting."""
        some = end > start
        level = np.frexp(np.maximum(end - start, 1))[1] - 1
        left = self.tables[level, np.where(some, start, 0)]
        right = self.tables[level, np.where(some, end - (1 << level), 0)]
        best = np.where(self.impact[right] > self.impact[left], right, left)
        return np.where(some, self.impact[best], 0), best

    def search(self, terms: np.ndarray, times: np.ndarray, most: int, known: Sequence[int] = ()) -> list[tuple[int, int]]:
        """Score and number of the ``most`` best documents with a score, lower numbers first among equals.

        Documents below all of ``most`` scores ``known`` from other blocks may be missing.
        """
        top: list[tuple[int, int]] = []
        needed = max(1, min(known) if len(known) >= most else 1)
        if not len(self.place):
            return top

        def bounded(start: np.ndarray, end: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
            """Ranges that may hold a document of the best: their postings, first document, bound, and where to split."""
            impact, posting = self.greatest(start, end)
            impact = impact * times
            bound = impact.sum(axis=1)
            may = bound >= needed
            split = posting[np.arange(len(bound)), impact.argmax(axis=1)]
            return start[may], end[may], first[may], bound[may], self.place[split[may]] % self.documents

        ranges = bounded(self.starts[terms][None], self.starts[terms + 1][None], np.zeros(1, np.int64))
        while len(ranges[0]):
            bound = ranges[3]
            now = np.ones(len(bound), bool)
            if len(bound) > RANGES_TOGETHER:
                now[np.argpartition(-bound, RANGES_TOGETHER)[RANGES_TOGETHER:]] = False
            start, end, first, _, split = (r[now] for r in ranges)
            wanted = terms * self.documents + split[:, None]
            posting = np.searchsorted(self.place, wanted)
            inside = np.minimum(posting, len(self.place) - 1)
            has = self.place[inside] == wanted
            score = (np.where(has, self.impact[inside], 0) * times).sum(axis=1)
            top = sorted([*top, *zip((-score).tolist(), split.tolist(), strict=True)])[:most]
            halves = bounded(np.concatenate([start, posting + has]), np.concatenate([posting, end]), np.concatenate([first, split + 1]))
            ranges = tuple(np.concatenate([r[~now], h]) for r, h in zip(ranges, halves, strict=True))
            if len(top) == most:
                least, last = -top[-1][0], top[-1][1]
                needed = max(needed, least)
                may = (ranges[3] > least) | (ranges[3] == least) & (ranges[2] < last)
                ranges = tuple(r[may & (ranges[3] >= needed)] for r in ranges)
        return [(-score, document) for score, document in top if -score >= needed]


def postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Number of terms of each document, and which of ``vocabulary`` it has how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found = [], []
            for text in batch.column(1):
                terms = terms_of(text.as_py())
                lengths.append(len(terms))
                found.append(Counter(filter(vocabulary.__contains__, terms)))
            terms = pa.array([[vocabulary[t] for t in f] for f in found], pa.list_(pa.int32()))
            times = pa.array([list(f.values()) for f in found], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), terms, times], ["doc_id", "length", "terms", "times"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    return texts.mapInArrow(count, "doc_id long, length long, terms array<int>, times array<int>")


def best_documents(found: DataFrame, queries: list[tuple[int, dict[int, int]]], weights: np.ndarray, documents: int, terms: int, most: int) -> DataFrame:
    """The ``most`` best documents of each task's blocks for each of ``queries`` (id, times by term)."""
    asked = [(np.array(list(q), np.int64), np.array(list(q.values()), np.int64)) for _, q in queries]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, Block]]:
        held, size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                held.append(batch.slice(start, 1000))
                size += len(held[-1].column(2).flatten())
                if size >= POSTINGS_TOGETHER:
                    yield block(pa.Table.from_batches(held))
                    held, size = [], 0
        if held:
            yield block(pa.Table.from_batches(held))

    def block(rows: pa.Table) -> tuple[np.ndarray, Block]:
        rows = rows.sort_by("doc_id").combine_chunks()
        ids, length = rows["doc_id"].to_numpy(), rows["length"].to_numpy()
        of = np.repeat(np.arange(len(ids)), rows["terms"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False))
        term, times = (rows[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
        return ids, Block(term, of, impacts(weights[term], times, length[of], documents, terms), len(ids), len(weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in asked]
        for ids, own in blocks(batches):
            for i, (wanted, times) in enumerate(asked):
                new = own.search(wanted, times, most, [-score for score, _ in best[i]])
                best[i] = sorted([*best[i], *((-score, int(ids[document])) for score, document in new)])[:most]
        rows = [(queries[i][0], i, doc_id, -score) for i, top in enumerate(best) for score, doc_id in top]
        columns = zip(*rows, strict=True) if rows else ([], [], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns], ["item_id", "query", "doc_id", "score"])

    return found.where("doc_id is not null and size(terms) > 0").mapInArrow(search, "item_id long, query long, doc_id long, score long")


def ranked(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` documents that score highest for each item's text: item_id, rank, doc_id, score.

    A document scores for each term of the item, repeats included, by how rare the term is
    and how often the document has it for its length. Equal scores rank by doc_id; documents
    that share no term with the item are not returned, so items without terms, null texts
    and an empty table on either side give no rows. Repeated items count once, repeated
    documents each for themselves; those without an id count in the statistics alone.

    Items are searched for in groups of about ``QUERIES_TOGETHER``, each in one pass over
    all documents.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), whole_text().alias("text")).distinct()
    groups = -(-items.count() // QUERIES_TOGETHER)
    results = docs.sparkSession.createDataFrame([], "item_id long, group int, query long, doc_id long, score long")
    for group in range(groups):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        asked = [(row["item_id"], Counter(terms_of(row["text"]))) for row in rows]
        vocabulary = {term: i for i, term in enumerate(sorted({t for _, terms in asked for t in terms}))}
        queries = [(item_id, {vocabulary[t]: n for t, n in terms.items()}) for item_id, terms in asked if terms]
        if not queries:
            continue
        with saved_for_now(postings(docs, vocabulary), "postings") as found:
            documents, terms = found.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
            holding = np.zeros(len(vocabulary), np.int64)
            for term, n in found.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
                holding[term] = n
            weights = np.array([term_weight(documents, int(n)) for n in holding], np.int64)
            best = saved(best_documents(found, queries, weights, documents, terms, most), "best-documents")
        results = results.unionByName(best.withColumn("group", F.lit(group)))
    order = Window.partitionBy("group", "query").orderBy(F.desc("score"), "doc_id")
    return results.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")
