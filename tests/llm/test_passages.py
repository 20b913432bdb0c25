from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from aerotag.llm.passages import CUT_TOGETHER, chunk_edges, passage_digests, passages_of, without_repeated_passages


def prose(r, n):
    return " ".join("".join(r.choice("abcdeéñö") for _ in range(r.randint(2, 9))) for _ in range(n))


def test_insertions_move_only_nearby_cuts():
    r = random.Random(1)
    text = prose(r, 3000).encode()
    cuts, moved = set(chunk_edges(text).tolist()), set((chunk_edges(text[:5000] + b"inserted" + text[5000:]) - 8).tolist())
    assert {c for c in cuts if c > 5100} <= moved
    assert len(text) / len(cuts) < 80
    for raw in (b"", b"a", b"a" * 10_000, "日本".encode() * 3000):
        edges = chunk_edges(raw)
        assert edges[0] == 0 and edges[-1] == len(raw)
        assert "".join(raw[a:b].decode() for a, b in zip(edges, edges[1:])) == raw.decode()


def test_later_copies_of_a_passage_go(documents):
    r = random.Random(2)
    shared = prose(r, 60)
    clean = [prose(r, n) for n in (1, 5, 80, 900)]
    texts = [None, "", *clean, f"{prose(r, 40)} {shared} {prose(r, 40)}", *[f"{prose(r, 20)} {shared} {prose(r, 9)}" for _ in range(5)], clean[2], "short", "short"]
    docs = documents(texts).withColumn("removed_bytes", F.lit("clash")).withColumn("left", F.lit(1))
    got = {x.doc_id: x for x in without_repeated_passages(docs).collect()}
    assert [got[i].text for i in range(7)] == texts[:7]
    for i in range(7, 12):
        assert got[i].removed_bytes > 0.6 * len(shared.encode()) and got[i].removed_spans == 1
        assert got[i].text.startswith(texts[i][:40]) and len(got[i].text.encode()) + got[i].removed_bytes == len(texts[i].encode())
    assert got[12].text == "" and got[13].text == got[14].text == "short"
    assert got[3].left == 1 and got[3].lang == "en"


def test_passages_of_a_few_documents_at_a_time():
    r = random.Random(5)
    texts = [None, "", *(prose(r, 30) for _ in range(2 * CUT_TOGETHER))]
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array(range(len(texts)), pa.int64()), "text": texts})
    found = list(passages_of(iter([batch])))
    assert len(found) == 3
    rows = [(r["doc_id"], r["digest"] % 2**64) for part in found for r in part.to_pylist()]
    assert rows == [(i, d) for i, t in enumerate(texts) if t for d in passage_digests(t.encode())[1]]


def test_empty_table(documents):
    assert without_repeated_passages(documents([])).count() == 0
    assert np.array_equal(chunk_edges(b""), [0, 0])
