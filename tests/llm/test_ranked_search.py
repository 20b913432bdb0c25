"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from aerotag.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def expected(texts, items, most=10):
    docs = [Counter(terms(t)) for t in texts]
    n = [sum(d.values()) for d in docs]
    count, total, holding = sum(x > 0 for x in n), sum(n), Counter(t for d in docs for t in d)
    out = []
    for item_id, text in items:
        scores = []
        for i, d in enumerate(docs):
            m = 100 - 75 + 75 * n[i] * count // total if total else 0
            score = 0
            for t in terms(text):
                w = math.floor(1000 * math.log((2 * count + 2) / (2 * holding[t] + 1)))
                score += w * (1_000_000_000 * d[t] // (1000 * d[t] + 8 * m))
            if score > 0:
                scores.append((-score, i))
        out += [(item_id, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:most], 1)]
    return sorted(out)


@pytest.fixture
def texts():
    """Zipf-like words, many copies of one text, and odd texts."""
    r = random.Random(6)
    words = [f"{a}{i}" for i in range(150) for a in ("w", "É", "x-", "ß")]
    weights = [1 / (i + 1) for i in range(len(words))]
    some = [" ".join(r.choices(words, weights, k=r.choice([3, 20, 90]))) for _ in range(500)]
    same = " ".join(words[3:40])
    return [None, "", " .,; ", "W1 w1_w1", *some[:200], *[same] * 60, *some[200:], " ".join(words * 300)]


@pytest.fixture
def items(texts):
    r = random.Random(7)
    return [(1, None), (2, "..."), (3, "nowhere"), (4, "w0 W0 w0"), *((10 + i, r.choice(texts[4:400])) for i in range(25))]


@pytest.mark.parametrize("together", [10**6, 700])
def test_matches_scoring_every_document(spark, monkeypatch, documents, texts, items, together):
    monkeypatch.setattr(ranked_search, "POSTINGS_TOGETHER", together)
    monkeypatch.setattr(ranked_search, "RANGES_TOGETHER", 40)
    monkeypatch.setattr(ranked_search, "QUERIES_TOGETHER", 10 if together == 700 else 5000)
    asked = spark.createDataFrame([*items, items[-1]], "item_id long, text string")
    got = ranked_search.ranked(documents(texts).repartition(3), asked).collect()
    assert sorted(map(tuple, got)) == expected(texts, items)


def test_most_documents_are_never_scored(texts, monkeypatch):
    import numpy as np

    counts = [Counter(terms(t)) for t in texts]
    vocabulary = {t: i for i, t in enumerate(sorted({t for c in counts for t in c}))}
    rows = [(vocabulary[t], d, n * 1000 // (d % 7 + 1)) for d, c in enumerate(counts) for t, n in c.items()]
    term, document, impact = np.array(rows).T
    block = ranked_search.Block(term, document, impact, len(texts), len(vocabulary))
    splits = []
    monkeypatch.setattr(ranked_search, "RANGES_TOGETHER", 1)
    real = block.greatest
    block.greatest = lambda start, end: (splits.append(1), real(start, end))[1]
    rare = np.array([vocabulary[t] for t in ("w90", "w120")])
    top = block.search(rare, np.ones(2, np.int64), 3)
    score = np.zeros(len(texts), np.int64)
    for t in rare:
        np.add.at(score, document[term == t], impact[term == t])
    assert top == sorted(((int(s), d) for d, s in enumerate(score) if s), key=lambda x: (-x[0], x[1]))[:3]
    assert len(splits) < 0.2 * len(texts)


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.ranked(documents(["a"]), none).count() == 0
    assert ranked_search.ranked(documents([]), one).count() == 0
    assert [tuple(r) for r in ranked_search.ranked(documents(["a", "b"]), one).collect()][0][:3] == (1, 1, 0)
