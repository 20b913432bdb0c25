from __future__ import annotations

import os
import random

import numpy as np
import pytest

from aerotag.llm import packing
from aerotag.llm.byte_pairs import byte_pairs, read_vocabulary


def fewest(pieces, capacity):
    """The least number of sequences, by trying every place for every piece."""
    pieces, best = sorted(pieces, reverse=True), [len(pieces)]

    def place(i, room):
        if len(room) >= best[0]:
            return
        if i == len(pieces):
            best[0] = len(room)
            return
        for k in {r: k for k, r in enumerate(room) if r >= pieces[i]}.values():
            room[k] -= pieces[i]
            place(i + 1, room)
            room[k] += pieces[i]
        place(i + 1, [*room, capacity - pieces[i]])

    place(0, [])
    return best[0]


def test_plans_use_the_fewest_sequences():
    r = random.Random(5)
    for _ in range(150):
        capacity = r.choice([10, 20, 50])
        pieces = [r.randint(1, capacity) for _ in range(r.randint(1, 11))]
        plan = packing.plan_sequences(np.bincount(pieces, minlength=capacity + 1), capacity)
        assert sorted(p for sizes, times in plan for p in sizes * times) == sorted(pieces)
        assert all(sum(sizes) <= capacity for sizes, _ in plan)
        assert sum(times for _, times in plan) == fewest(pieces, capacity)
    assert packing.plan_sequences(np.zeros(11, int), 10) == []


def test_plans_of_many_pieces_are_no_worse_than_best_fit():
    for seed in range(3, 7):
        pieces = np.sort(np.random.default_rng(seed).integers(200, 700, 300))[::-1]
        room = []
        for piece in pieces:
            fits = [k for k, r in enumerate(room) if r >= piece]
            at = min(fits, key=room.__getitem__) if fits else len(room)
            room[at:at + 1] = [(room[at] if fits else 1024) - piece]
        counts = np.bincount(pieces, minlength=1025)
        assert sum(times for _, times in packing.best_fit(counts, 1024)) == len(room)
        plan = packing.plan_sequences(counts, 1024)
        assert sorted(p for sizes, times in plan for p in sizes * times) == sorted(pieces)
        assert all(sum(sizes) <= 1024 for sizes, _ in plan)
        assert sum(times for _, times in plan) <= len(room)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")
def test_pieces_fill_sequences_without_gaps(documents, monkeypatch):
    monkeypatch.setattr(packing, "NUMBERED_TOGETHER", 5)
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    r = random.Random(6)
    texts = [None, "", "x", *[" ".join(r.choice(["the", "of", "thon"]) for _ in range(r.randint(1, 90))) for _ in range(80)]]
    rows = packing.packed(packing.token_pieces(documents(texts), vocabulary, 32), 32).collect()
    by_document, by_sequence = {}, {}
    for x in sorted(rows, key=lambda x: (x.doc_id, x.piece)):
        by_document.setdefault(x.doc_id, []).append(x)
        by_sequence.setdefault(x.sequence_id, []).append((x.offset, x.length))
    for i, text in enumerate(texts):
        own = by_document[i]
        assert b"".join(x.ids for x in own) == byte_pairs(vocabulary).encode(text or "") + packing.END_OF_TEXT.to_bytes(4, "little")
        assert all(x.length == 32 for x in own[1:]) and [x.start for x in own] == [sum(y.length for y in own[:k]) for k in range(len(own))]
    for places in by_sequence.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 32
    assert packing.packed(packing.token_pieces(documents([]), vocabulary)).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")
def test_documents_cut_a_few_at_a_time_give_the_same_pieces(documents, monkeypatch):
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = documents([None, "", *(f"text {i} " * i for i in range(30))])
    together = sorted(map(tuple, packing.token_pieces(texts, vocabulary, 32).collect()))
    monkeypatch.setattr(packing, "CUT_TOGETHER", 3)
    assert sorted(map(tuple, packing.token_pieces(texts, vocabulary, 32).collect())) == together
    assert {row[0] for row in together} == set(range(32))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")
def test_long_runs_of_blanks(documents):
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    blanks = " " * packing.LONG_BLANKS
    texts = [" " * 3_000_000, f"a{blanks}b {blanks}\n", f"x y{blanks}<|endoftext|>{blanks}<|endoftext|>\n{blanks}\t1", "\n" * 400_000 + "é"]
    rows = packing.token_pieces(documents(texts), vocabulary).orderBy("doc_id", "piece").collect()
    for i, text in enumerate(texts):
        ids = b"".join(r.ids for r in rows if r.doc_id == i)
        assert ids == byte_pairs(vocabulary).encode(text) + packing.END_OF_TEXT.to_bytes(4, "little")


def test_earlier_places_are_replaced(spark):
    pieces = spark.createDataFrame([(1, 0, 5, "a", "b"), (2, 0, 6, "a", "b")], "doc_id long, piece int, length long, offset string, sequence_id string")
    got = packing.packed(pieces, 10)
    assert got.columns == ["doc_id", "piece", "length", "sequence_id", "offset"]
    assert sorted(tuple(r)[3:] for r in got.collect()) == [(0, 0), (1, 0)]


def test_pieces_are_numbered_without_their_ids(spark):
    """Groups of one length are large, so what they are sorted with must be small. Repeated rows keep a place each."""
    rows = [(i // 2, 0, 4, b"abcd" * 4) for i in range(6)]
    placed = packing.packed(spark.createDataFrame(rows, "doc_id long, piece int, length long, ids binary"), capacity=8)

    def windows(plan):
        if plan.nodeName() == "Window":
            yield plan.output().mkString(" ")
        for i in range(plan.children().size()):
            yield from windows(plan.children().apply(i))

    found = list(windows(placed._jdf.queryExecution().optimizedPlan()))
    assert found and not any("ids#" in columns for columns in found)
    assert placed.columns == ["doc_id", "piece", "length", "ids", "sequence_id", "offset"]
    assert sorted((r.sequence_id, r.offset) for r in placed.collect()) == [(s, o) for s in range(3) for o in (0, 4)]
