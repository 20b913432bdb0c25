"""Nearest neighbours by largest inner product, with an adaptive scan of the dimensions.

Vectors get one more component that makes them equally long, so that the largest
inner product is the smallest distance, and are dealt to inverted lists. Inside a
list, randomly rotated vectors are compared in blocks of columns: after each
block a hypothesis test on the partial distance drops candidates that are too
far to matter. Those that remain are scored exactly on the original vectors.
The lists nearest to a query are searched first; a query that finds too few
neighbours there is searched again in twice as many, by a test twice as cautious.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerotag.llm.tables import saved

# Vectors that the lists are fitted on, drawn by hash; every vector is indexed.
FITTED_VECTORS = 16_000
MOST_LISTS = 256
# Share of true neighbours that the probed lists must hold for sampled queries.
RECALL = 0.97
# Columns of a block, and how many standard deviations too far a candidate must seem to be dropped.
BLOCK_COLUMNS, CAUTION = 16, 2.1
# Vectors and queries that one task compares at a time.
VECTORS_TOGETHER, QUERIES_TOGETHER = 4096, 2048


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


class Lists:
    """Inverted lists fitted on a sample, and how near a query's neighbours are at least."""

    def __init__(self, sample: np.ndarray, ids: np.ndarray, longest: float, neighbours: int):
        rng = np.random.default_rng(41)
        self.longest, self.neighbours = longest, neighbours
        self.sample, self.ids = sample, ids
        self.rotation = np.linalg.qr(rng.normal(size=(sample.shape[1] + 1,) * 2))[0]
        points = self.levelled(sample)
        centres = points[rng.permutation(len(points))[: min(MOST_LISTS, 1 + len(points) // 40)]]
        for _ in range(10):
            owner = self._order(points, centres)[:, 0]
            sums = np.zeros_like(centres)
            np.add.at(sums, owner, points)
            size = np.bincount(owner, minlength=len(centres))[:, None]
            centres = np.where(size > 0, sums / np.maximum(size, 1), centres)
        self.centres = centres
        self.probed = self._lists_to_probe(points)

    def levelled(self, vectors: np.ndarray) -> np.ndarray:
        """``vectors`` with the component that makes them as long as the longest."""
        rest = self.longest**2 - (vectors**2).sum(1)
        return np.column_stack([vectors, np.sqrt(np.maximum(0, rest))])

    @staticmethod
    def _order(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return np.argsort((centres**2).sum(1) / 2 - points @ centres.T, axis=1, kind="stable")

    def lists(self, vectors: np.ndarray) -> np.ndarray:
        return self._order(self.levelled(vectors), self.centres)[:, 0]

    def probes(self, queries: np.ndarray, most: int | None = None) -> np.ndarray:
        return self._order(np.column_stack([queries, np.zeros(len(queries))]), self.centres)[:, : most or self.probed]

    def least_scores(self, queries: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The score that each query's last neighbour reaches at least: that of the last one in the sample."""
        scores = queries @ self.sample.T
        scores[ids[:, None] == self.ids] = -np.inf
        n = min(self.neighbours, len(self.sample))
        if n < self.neighbours:
            return np.full(len(queries), -np.inf)
        last = -np.partition(-scores, n - 1, axis=1)[:, n - 1]
        return last - 1e-9 * np.abs(last) - 1e-12

    def _lists_to_probe(self, points: np.ndarray) -> int:
        if len(self.sample) <= 10 * self.neighbours:
            return len(self.centres)
        queries = np.arange(min(400, len(self.sample)))
        scores = self.sample[queries] @ self.sample.T
        scores[queries, queries] = -np.inf
        near = np.argpartition(-scores, self.neighbours, axis=1)[:, : self.neighbours]
        owner = self._order(points, self.centres)[:, 0]
        self.probed = len(self.centres)
        rank = np.argsort(self.probes(self.sample[queries]), axis=1)
        return 1 + int(np.quantile(rank[queries[:, None], owner[near]], RECALL))


def allowed_share(seen: int, size: int, caution: float) -> float:
    """The share of the greatest distance that a candidate may show in ``seen`` of ``size`` rotated columns.

    At 1 only those are dropped whose partial distance alone is too large, so none is missed.
    """
    return 1.0 if seen >= size else min(1.0, seen / size * (1 + caution / np.sqrt(seen)) ** 2)


def scan(lists: Lists, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, caution: float = CAUTION) -> tuple[np.ndarray, ...]:
    """(query, vector, score) of the nearest vectors of one list that reach each query's least score."""
    size = vectors.shape[1] + 1
    turned = (lists.levelled(vectors) @ lists.rotation).astype(np.float32)
    asked = (np.column_stack([queries, np.zeros(len(queries))]) @ lists.rotation).astype(np.float32)
    # Squared distance of a vector whose score is just the least one.
    most = lists.longest**2 + (queries**2).sum(1) - 2 * least
    found = []
    for begin in range(0, len(queries), 64):
        own = asked[begin : begin + 64]
        first = slice(0, BLOCK_COLUMNS)
        a, b = own[:, first], turned[:, first]
        partial = (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T
        seen = min(BLOCK_COLUMNS, size)
        limit = lambda seen: most[begin : begin + 64] * allowed_share(seen, size, caution) + 1e-4 * lists.longest**2
        q, v = np.nonzero(partial <= limit(seen)[:, None])
        partial = partial[q, v]
        while seen < size and len(q):
            block = slice(seen, seen + BLOCK_COLUMNS)
            partial = partial + ((own[q, block] - turned[v, block]) ** 2).sum(1)
            seen = min(seen + BLOCK_COLUMNS, size)
            near = partial <= limit(seen)[q]
            q, v, partial = q[near], v[near], partial[near]
        q = q + begin
        scores = (queries[q] * vectors[v]).sum(1)
        good = (scores >= least[q]) & (query_ids[q] != ids[v])
        q, v, scores = q[good], v[good], scores[good]
        order = np.lexsort((ids[v], -scores, q))
        q, v, scores = q[order], v[order], scores[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        top = place < lists.neighbours
        found.append((query_ids[q[top]], ids[v[top]], scores[top]))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True)) if found else (ids[:0], ids[:0], np.zeros(0))


def _searched(lists: Lists, members: DataFrame, asking: DataFrame, most: int, caution: float) -> DataFrame:
    """(query_id, vec_id, score) that the scan finds for ``asking`` in the ``most`` nearest lists of each."""

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, len(batch), 256)):
                queries, ids = _matrix(part["v"]), part["vec_id"].to_numpy()
                probed = lists.probes(queries, most)
                row = pa.array(np.repeat(np.arange(len(part)), probed.shape[1]))
                least = pa.array(lists.least_scores(queries, ids))
                yield pa.RecordBatch.from_arrays([pa.array(probed.ravel()), part["vec_id"].take(row), part["v"].take(row), least.take(row)], ["list", "vec_id", "v", "least"])

    def compare(some: pa.Table, asking: pa.Table) -> pa.Table:
        found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        if len(some) and len(asking):
            found = scan(lists, some["vec_id"].to_numpy(), _matrix(some["v"]), asking["vec_id"].to_numpy(), _matrix(asking["v"]), asking["least"].to_numpy(), caution)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    queries = asking.mapInArrow(asked, "list long, vec_id long, v array<double>, least double")
    blocks = lambda rows, most, name: rows.groupBy("list").agg(F.ceil(F.count("*") / most).alias(name))
    grid = F.broadcast(blocks(members, VECTORS_TOGETHER, "rows").join(blocks(queries, QUERIES_TOGETHER, "columns"), "list"))  # MOST_LISTS rows
    own = lambda name: F.pmod(F.xxhash64("vec_id"), F.col(name)).alias(f"own_{name}")
    every = lambda name: F.explode(F.sequence(F.lit(0).cast("long"), F.col(name) - 1)).alias(f"own_{name}")
    members = members.join(grid, "list").select("list", own("rows"), every("columns"), "vec_id", "v")
    queries = queries.join(grid, "list").select("list", every("rows"), own("columns"), "vec_id", "v", "least")
    key = ["list", "own_rows", "own_columns"]
    return members.groupBy(key).cogroup(queries.groupBy(key)).applyInArrow(compare, "query_id long, vec_id long, score double")


def _ranked(found: DataFrame, neighbours: int) -> DataFrame:
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= neighbours)


def nearest(vectors: DataFrame, is_query: Column, neighbours: int = 20) -> DataFrame:
    """The vectors with the largest inner product for each query among ``vectors`` (vec_id, embedding).

    Returns query_id, rank (from 1; ties go to the smaller vec_id), vec_id and score,
    in double precision. A query is never its own neighbour. Vectors that are null,
    zero, of another length than most, or hold a component that is null or not
    finite take no part. Equal vectors are searched once: only the smallest ids among
    them can be neighbours. Fewer rows come back only if there are fewer candidates.
    """
    numbers = F.col("embedding").cast("array<double>")
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), numbers.alias("v"), is_query.alias("asks"))
    usable = usable.where(F.col("v").isNotNull() & finite & F.exists("v", lambda x: x != 0))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    sizes = usable.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("count"), F.max(length).alias("longest")).orderBy(F.desc("count"), "size").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], schema)
    usable = usable.where(F.size("v") == sizes["size"])
    share = int(2**20 * min(1.0, 0.95 * FITTED_VECTORS / sizes["count"]))
    distinct = usable.withColumn("copy", F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))).where(F.col("copy") <= neighbours + 1)
    sample = distinct.where((F.pmod(F.xxhash64("vec_id"), F.lit(2**20)) < share)).select("vec_id", "v").toArrow().sort_by("vec_id")
    if not len(sample):
        raise ValueError("the sample for the lists is empty")
    lists = Lists(_matrix(sample["v"]), sample["vec_id"].to_numpy(), sizes["longest"], neighbours)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([pa.array(lists.lists(_matrix(batch["v"]))), batch["vec_id"], batch["v"]], ["list", "vec_id", "v"])

    members = distinct.select("vec_id", "v").mapInArrow(dealt, "list long, vec_id long, v array<double>")
    asking = usable.where("asks").select("vec_id", "v")
    probed, caution, complete = lists.probed, CAUTION, None
    while True:
        found = saved(_ranked(_searched(lists, members, asking, probed, caution), neighbours), "neighbours")
        served = found.where(F.col("rank") == neighbours).select("query_id")
        short = asking.join(served, F.col("vec_id") == F.col("query_id"), "left_anti")
        all_seen = probed == len(lists.centres) and allowed_share(BLOCK_COLUMNS, sizes["size"] + 1, caution) == 1
        if all_seen or short.isEmpty():
            return found if complete is None else complete.union(found)
        found = found.join(served, "query_id", "left_semi").select(*found.columns)
        complete = found if complete is None else complete.union(found)
        asking, probed, caution = short, min(2 * probed, len(lists.centres)), 2 * caution
