from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerotag.llm import vector_search


@pytest.mark.parametrize("spread", [0.0, 1.0])
def test_recall_and_scores(spark, monkeypatch, spread):
    monkeypatch.setattr(vector_search, "FITTED_VECTORS", 1500)
    monkeypatch.setattr(vector_search, "VECTORS_TOGETHER", 200)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 24))
    vectors = (centres[rng.integers(0, 30, 4000)] + rng.normal(size=(4000, 24))) * (1 + spread * rng.random((4000, 1)))
    vectors = vectors.astype(np.float32)
    vectors[100:400] = vectors[100]
    odd = [(5000, None), (5020, []), (5040, [0.0] * 24), (5060, [float("nan")] * 24), (5080, [None] * 24), (5100, [1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.nearest(df, F.col("vec_id") % 20 == 0).toPandas()
    exact, hits = vectors.astype(float), 0
    assert set(found.query_id) == set(range(0, 4000, 20))
    for query, own in found.sort_values("rank").groupby("query_id"):
        scores = exact @ exact[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(4000), -scores.round(9)))[:20]
        assert own["rank"].tolist() == list(range(1, 21))
        assert np.allclose(own.score, scores[own.vec_id])
        hits += len(set(own.vec_id) & set(best))
    assert hits >= 0.9 * len(found)


def test_small_tables(spark):
    few = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(5)], "vec_id long, embedding array<double>")
    got = vector_search.nearest(few, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [1, 2, 3, 4]
    assert vector_search.nearest(few.where("false"), F.lit(True)).count() == 0


def test_lists_alone_hold_most_neighbours():
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(40, 32))[rng.integers(0, 40, 6000)] + rng.normal(size=(6000, 32))
    ids, asking = np.arange(6000), np.arange(0, 6000, 30)
    longest = np.sqrt((vectors**2).sum(1).max())
    lists = vector_search.Lists(vectors[::4], ids[::4], longest, 20)
    owner, probed = lists.lists(vectors), lists.probes(vectors[asking])
    least = lists.least_scores(vectors[asking], asking)
    scores = vectors[asking] @ vectors.T
    scores[np.arange(len(asking)), asking] = -np.inf
    best = {(q, v) for q, row in zip(asking, np.argsort(-scores, axis=1)[:, :20], strict=True) for v in row}
    assert probed.shape[1] < len(lists.centres)
    for caution, recall in ((vector_search.CAUTION, 0.9), (np.inf, 1.0)):
        found = set()
        for i in range(len(lists.centres)):
            own, asks = owner == i, np.full(len(asking), True) if caution == np.inf else (probed == i).any(1)
            query, vector, _ = vector_search.scan(lists, ids[own], vectors[own], asking[asks], vectors[asking[asks]], least[asks], caution)
            found |= set(zip(query, vector, strict=True))
        assert len(found & best) >= recall * len(best)


def test_every_neighbour_comes_from_the_scan(spark, monkeypatch):
    rng = np.random.default_rng(9)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(600, 8)))]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest(vectors, F.col("vec_id") % 20 == 0)
    assert found.count() == 30 * 20
    monkeypatch.setattr(vector_search, "scan", lambda lists, ids, *rest: (ids[:0], ids[:0], np.zeros(0)))
    assert vector_search.nearest(vectors, F.col("vec_id") % 20 == 0).count() == 0


def test_queries_without_enough_neighbours_are_searched_again(spark, monkeypatch):
    """From one list and a test that drops nearly everything, in steps, to all there is."""
    searched, search = [], vector_search._searched

    def recorded(lists, members, asking, most, caution):
        searched.append((most, caution))
        return search(lists, members, asking, most, caution)

    monkeypatch.setattr(vector_search, "_searched", recorded)
    monkeypatch.setattr(vector_search, "CAUTION", 1.0)
    monkeypatch.setattr(vector_search.Lists, "_lists_to_probe", lambda *_: 1)
    values = np.random.default_rng(5).normal(size=(500, 40))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<double>")
    found = vector_search.nearest(vectors, F.col("vec_id") % 50 == 0).toPandas()
    assert len(searched) > 2 and all(b[0] >= a[0] and b[1] == 2 * a[1] for a, b in zip(searched, searched[1:], strict=False))
    assert found.groupby("query_id")["rank"].apply(lambda r: sorted(r) == list(range(1, 21))).all() and len(found) == 200
    assert np.allclose(found.score, (values[found.query_id] * values[found.vec_id]).sum(1))
