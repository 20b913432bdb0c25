"""Near-duplicate documents: an exact similarity join of word-shingle sets.

Candidates come from chosen paths. In each of several independent trees, a
document goes to the child of its node that a minwise token picks; every node
draws its own token position, sometimes two, so that a pair at the threshold is
expected to stay together once. Small nodes, and those left after the last
branching, are compared exhaustively by their minwise tokens. Documents joined by
pairs that might be alike then meet with their whole texts, and links are
confirmed on full shingle sets. Documents with equal sets take
part once, and a class hands on a spanning tree of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from aerotag.llm.tables import saved, whole_text
from aerotag.operators.components import connected_components

TREES = 12
DEPTH = 5
# Minwise tokens of a document. With 64, the estimate for a pair at the threshold
# falls 0.2 short about once in a million pairs.
TOKENS, MARGIN = 64, 0.2
# Nodes of at most so many documents are compared exhaustively.
SMALL_NODE = 300
# Shingles confirmed together in one task; larger classes are dealt out in pairs of blocks.
BLOCK_SHINGLES = 3_000_000
# Documents of a node that are compared together by their minwise tokens after the last branching.
BLOCK_DOCUMENTS = 8_000

_ODD = np.random.default_rng(21).integers(0, 2**63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words; a shorter text is one run, one without words has none.

    Words are what ASCII white space separates; A-Z count as a-z.
    """
    w = np.fromiter(map(xxh3_64_intdigest, text.encode().lower().split()), np.uint64)
    if len(w) == 0:
        return w
    span = min(words, len(w))
    h = np.zeros(len(w) - span + 1, np.uint64)
    for i in range(span):
        h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + w[i : len(w) - span + 1 + i]
    h ^= h >> np.uint64(29)
    return np.unique(h * np.uint64(0x94D049BB133111EB))


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    out = np.full(TOKENS, 0xFFFFFFFF, np.uint64)
    for i in range(0, len(shingles), 4096):
        part = shingles[i : i + 4096]
        out = np.minimum(out, (((part ^ (part >> np.uint64(32)))[:, None] * _ODD) >> np.uint64(32)).min(0))
    return out.astype(np.uint32).view(np.int32)


def _sketches(texts: DataFrame, words: int) -> DataFrame:
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("same", pa.binary()), ("tokens", pa.list_(pa.int32()))])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), words) for t in batch.column("text")]
            tokens = [minwise_tokens(s) for s in sets]
            edges = pa.array(np.arange(len(sets) + 1) * TOKENS, pa.int32())
            tokens = pa.ListArray.from_arrays(edges, pa.array(np.concatenate(tokens) if tokens else [], pa.int32()))
            same = pa.array([xxh3_128_digest(s.tobytes()) for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), same, tokens], schema=schema)

    return texts.mapInArrow(sketch, "doc_id long, n_shingles long, same binary, tokens array<int>")


def _in_groups(rows: DataFrame, key: list[str], work, schema: pa.Schema, ddl: str) -> DataFrame:
    """``work(table)`` for the rows of each ``key``, with many small groups in one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def done() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            keys = np.stack([table.column(k).to_numpy() for k in key])
            edges = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(0)))
            pairs = [work(table.slice(a, b - a)) for a, b in zip(edges, np.append(edges[1:], len(table)), strict=True)]
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*pairs, strict=True)], schema=schema)

        for batch in batches:
            while len(batch):
                keys = np.stack([batch.column(k).to_numpy() for k in key])
                last = int(np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(0)))[-1])
                if last == 0 and held and all(held[-1].column(k)[-1].as_py() == batch.column(k)[0].as_py() for k in key):
                    held.append(batch)
                    break
                if last:
                    held.append(batch.slice(0, last))
                if held:
                    yield done()
                held = [batch.slice(last)]
                break
        if held:
            yield done()

    return rows.repartition(*key).sortWithinPartitions(*key).mapInArrow(run, ddl)


PAIRS, PAIRS_DDL = pa.schema([("a", pa.int64()), ("b", pa.int64())]), "a long, b long"


def _in_blocks(rows: DataFrame, key: str, size: Column, most: int) -> DataFrame:
    """``rows`` dealt out in pairs of blocks (low, high) of their ``key``, so that any two of a key meet in one pair.

    A pair holds about ``most`` of what ``size`` adds up to.
    """
    blocks = rows.groupBy(key).agg(F.ceil(2 * F.sum(size) / most).alias("blocks"))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    dealt = rows.join(blocks, key).withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    # A key of several blocks needs no pair of a block with itself: its rows meet in every other pair.
    dealt = dealt.withColumn("other", F.explode(every)).where("blocks = 1 or block != other")
    return dealt.select(*rows.columns, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))


def _alike(least: float):
    """A spanning forest of the pairs of a node that may be as alike as ``least``."""

    def compare(node: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = node.column("doc_id").to_numpy()
        tokens = node.column("tokens").combine_chunks().flatten().to_numpy().reshape(-1, TOKENS)
        left, rest = np.arange(len(ids)), tokens  # documents that no pair has reached yet
        a, b, queue = [], [], []
        while len(left):
            if not queue:
                queue, left, rest = [int(left[0])], left[1:], rest[1:]
                continue
            i = queue.pop()
            near = (rest == tokens[i]).sum(1) >= least * TOKENS
            if near.any():
                reached = left[near]
                a.append(ids[reached])
                b.append(np.full(len(reached), ids[i]))
                queue += reached.tolist()
                left, rest = left[~near], rest[~near]
        return np.concatenate([ids[:0], *a]), np.concatenate([ids[:0], *b])

    return compare


def _candidates(sketches: DataFrame, threshold: float) -> DataFrame:
    """Edges (a, b) whose components hold every pair that may reach ``threshold``."""
    twice = int(1000 * (1 / threshold - 1))  # in a thousand nodes, so many branch on two tokens

    def children(of: str, level: int):
        token = lambda i: F.struct(F.lit(i).alias("i"), F.element_at("tokens", (F.pmod(F.xxhash64(of, F.lit(level * 2 + i)), F.lit(TOKENS)) + 1).cast("int")).alias("t"))
        both = F.pmod(F.xxhash64(of, F.lit(-1 - level)), F.lit(1000)) < twice
        chosen = F.explode(F.when(both, F.array(token(0), token(1))).otherwise(F.array(token(0))))
        return chosen, F.xxhash64(of, "chosen.i", "chosen.t")

    tokens = sketches.select("doc_id", "tokens")
    chosen, child = children("node", 0)
    roots = tokens.select("*", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(TREES).cast("long"))).alias("node"))
    nodes = roots.select("doc_id", "node", chosen.alias("chosen")).select("doc_id", child.alias("node"))
    edges = None
    for level in range(1, DEPTH + 1):
        sizes = nodes.groupBy("node").count().where("count > 1")
        nodes = saved(nodes.join(sizes, "node"), "nodes")
        small = nodes.where(F.col("count") <= SMALL_NODE).join(tokens, "doc_id").select("node", "doc_id", "tokens")
        found = _in_groups(small, ["node"], _alike(threshold - MARGIN), PAIRS, PAIRS_DDL)
        edges = found if edges is None else edges.union(found)
        nodes = nodes.where(F.col("count") > SMALL_NODE).drop("count")
        if level == DEPTH or nodes.isEmpty():
            break
        chosen, child = children("node", level)
        nodes = nodes.join(tokens, "doc_id").select("doc_id", "node", chosen.alias("chosen")).select("doc_id", child.alias("node"))
    # Documents still together share DEPTH minwise tokens, as those with a common passage do: few need be alike.
    large = _in_blocks(nodes, "node", F.lit(1), BLOCK_DOCUMENTS).join(tokens, "doc_id").select("node", "low", "high", "doc_id", "tokens")
    return edges.union(_in_groups(large, ["node", "low", "high"], _alike(threshold - MARGIN), PAIRS, PAIRS_DDL))


def _confirmed(words: int, percent: int):
    """A spanning forest of the links among the texts of one group.

    Two linked sets share one of their rarest shingles: of n, at most those beyond
    ``percent`` % and one more can come before the first that they share. Only texts
    that meet in such a shingle are compared.
    """

    def confirm(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = group.column("doc_id").to_numpy()
        if len(ids) < 2:
            return ids[:0], ids[:0]
        sets = [shingle_set(t.as_py(), words) for t in group.column("text")]
        sizes = np.array([len(s) for s in sets])
        _, codes, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(found), np.int64)
        rank[np.argsort(found, kind="stable")] = np.arange(len(found))
        sets = [np.sort(s) for s in np.split(rank[codes], np.cumsum(sizes)[:-1])]  # rarest first
        rare = [s[: len(s) + percent * len(s) // -100 + 1] for s in sets]
        held = np.zeros(len(found), bool)
        left = np.ones(len(ids), bool)  # documents that no link has reached yet
        first, remaining, indexed = 0, len(ids), 2 * len(ids) + 1
        a, b, queue = [], [], []
        while remaining:
            if not queue:
                first += int(np.argmax(left[first:]))
                queue, left[first], remaining = [first], False, remaining - 1
                continue
            if 2 * remaining < indexed:  # drop those reached from the index
                indexed, at = remaining, np.flatnonzero(left)
                holders = np.repeat(at, [len(rare[j]) for j in at])
                shingles = np.concatenate([rare[j] for j in at])
                order = np.argsort(shingles, kind="stable")
                holders, edges = holders[order], np.searchsorted(shingles[order], np.arange(len(found) + 1))
            i = queue.pop()
            near = np.concatenate([holders[edges[c] : edges[c + 1]] for c in rare[i]])
            near = np.unique(near[left[near]])
            if not len(near):
                continue
            held[sets[i]] = True
            common = np.add.reduceat(held[np.concatenate([sets[j] for j in near])], np.cumsum(sizes[near]) - sizes[near], dtype=np.int64)
            held[sets[i]] = False
            reached = near[100 * common >= percent * (sizes[near] + sizes[i] - common)]
            a.append(ids[reached])
            b.append(np.full(len(reached), ids[i]))
            queue += reached.tolist()
            left[reached] = False
            remaining -= len(reached)
        return np.concatenate([ids[:0], *a]), np.concatenate([ids[:0], *b])

    return confirm


def near_duplicate_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The class of near duplicates of every document.

    Documents are linked if 100 * shared >= ``percent`` * all of their distinct runs
    of ``words`` words. Returns doc_id, n_shingles and component_id: the smallest
    doc_id reachable over links, the document's own included. Null, empty and
    blank texts have no shingles and no links; a text of fewer words is one run.
    ``doc_id`` must be unique; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    sketches = saved(_sketches(texts, words), "sketches")
    first = saved(sketches.where("n_shingles > 0").groupBy("same").agg(F.min("doc_id").alias("first")), "same-sets")
    distinct = saved(sketches.join(first.select(F.col("first").alias("doc_id")), "doc_id").select("doc_id", "n_shingles", "tokens"), "distinct-sets")
    coarse = connected_components(_candidates(distinct, percent / 100)).withColumnRenamed("id", "doc_id")
    coarse = saved(coarse.join(distinct.select("doc_id", "n_shingles"), "doc_id"), "coarse")
    dealt = _in_blocks(coarse, "component", F.col("n_shingles"), BLOCK_SHINGLES).drop("n_shingles")
    links = _in_groups(texts.join(dealt.hint("merge"), "doc_id"), ["component", "low", "high"], _confirmed(words, percent), PAIRS, PAIRS_DDL)
    classes = connected_components(links).withColumnRenamed("id", "first")
    of_set = first.join(classes, "first", "left").select("same", F.coalesce("component", "first").alias("component"))
    out = sketches.select("doc_id", "n_shingles", "same").join(of_set, "same", "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
