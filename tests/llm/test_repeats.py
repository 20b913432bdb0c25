"""Repeated strings against a count of every window, on small texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from aerotag.llm import repeats
from aerotag.llm.suffix_index import repeated_starts


def expected(texts, length):
    raw = [(t or "").encode() for t in texts]
    times = Counter(r[i : i + length] for r in raw for i in range(len(r) - length + 1))
    out = []
    for r in raw:
        gone = bytearray(len(r))
        for i in range(len(r) - length + 1):
            if times[r[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        out.append(bytes(b for b, g in zip(r, gone, strict=True) if not g))
    return out


@pytest.mark.parametrize("length", [2, 5, 9])
def test_suffix_index_finds_every_repeated_start(length):
    r = random.Random(length)
    for _ in range(100):
        text = bytes(r.choice(b"ab" if r.random() < 0.5 else b"abcd") for _ in range(r.randint(1, 200)))
        times = Counter(text[i : i + length] for i in range(len(text) - length + 1))
        want = [i + length <= len(text) and times[text[i : i + length]] > 1 for i in range(len(text))]
        assert repeated_starts(np.frombuffer(text, np.uint8), length).tolist() == want


@pytest.fixture
def odd_texts():
    r = random.Random(4)
    words = ["the", "über", "ea", "naïve", "of", "日本", "thon", "x"]
    passage = " ".join(r.choice(words) for _ in range(40))
    other = lambda n: " ".join(r.choice(words) + str(r.randint(0, 999)) for _ in range(n))
    return [
        None, "", "short", other(30), f"{other(20)} {passage} {other(9)}", f"{passage}{other(30)}", passage, passage,
        "a" * 700, f"{other(3)}{'a' * 120}{other(4)}", "ab" * 150, other(800), *[f"{other(5)}{passage[:110]}{other(5)}" for _ in range(20)],
    ]


@pytest.mark.parametrize("crowded", [False, True])
def test_repeated_strings_go(documents, odd_texts, monkeypatch, crowded):
    if crowded:
        monkeypatch.setattr(repeats, "CROWDED_BYTES", 500)
    monkeypatch.setattr(repeats, "INDEX_BYTES", 2000)
    got = {r.doc_id: r for r in repeats.without_repeats(documents(odd_texts), 60).collect()}
    assert [bytes(got[i].kept) for i in range(len(odd_texts))] == expected(odd_texts, 60)
    for i, text in enumerate(odd_texts):
        assert got[i].n_bytes == len((text or "").encode())
        assert len(got[i].kept) == got[i].n_bytes - sum(s.stop - s.first for s in got[i].spans)


def test_empty_table(documents):
    assert repeats.without_repeats(documents([])).count() == 0
