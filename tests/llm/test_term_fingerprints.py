from __future__ import annotations

import random

from pyspark.sql import functions as F

from aerotag.llm import term_fingerprints
from aerotag.llm.term_fingerprints import edited_fingerprints, lexicon, with_next


def prose(r, n):
    return " ".join(f"w{int(r.paretovariate(0.4)) % 3000}" for _ in range(n))


def test_next_text_follows_the_ids(documents):
    r = random.Random(1)
    ids = r.sample(range(10_000), 700)
    docs = documents([]).sparkSession.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    got = {x.doc_id: x.next_text for x in with_next(docs, "text").collect()}
    order = sorted(ids)
    assert got == {i: f"t{j}" for i, j in zip(order, order[1:] + order[:1])}


def test_edited_texts_are_nearer_than_the_next_ones(documents):
    r = random.Random(3)
    texts = [prose(r, r.choice([12, 60, 300, 2000])) for _ in range(300)]
    texts += [None, "", "!?", texts[0], texts[0], "один два три", "a"]
    got = {x.doc_id: x for x in edited_fingerprints(documents(texts)).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        t, following = t or "", texts[(i + 1) % len(texts)] or ""
        cut = len(t) // 4
        assert got[i].n_chars == len(t)
        assert got[i].edited == t[: len(t) - cut] + following[:cut]
        assert 0 <= got[i].near_next <= 1
    assert got[303].fingerprint == got[304].fingerprint == got[0].fingerprint and got[303].near_next == 1
    nearer = [got[i].near_edited > got[i].near_next for i in range(299)]
    assert sum(nearer) > 0.9 * len(nearer)


def test_lexicon_is_the_band(documents, monkeypatch):
    monkeypatch.setattr(term_fingerprints, "LEAST_DOCUMENTS", 1)
    docs = documents(["common rare"] + ["common middle"] * 3 + ["common"] * 6)
    bucket = docs.select(F.pmod(F.xxhash64(F.lit("middle")), F.lit(term_fingerprints.BUCKETS))).first()[0]
    bits = lexicon(docs, 10, 0.2, 0.5)
    assert {i: b & (2**64 - 1) for i, b in enumerate(bits) if b} == {bucket // 64: 1 << bucket % 64}
    assert edited_fingerprints(documents([])).count() == 0


def test_long_texts_with_few_other_terms_differ(documents):
    """Pairs of texts of 5,000 terms, one in fifty of which is another one."""
    r = random.Random(4)
    words = [f"w{i}" for i in range(12_000)]
    texts = []
    for _ in range(12):
        own = r.sample(words, 5000)
        texts += [" ".join(own), " ".join(own[100:] + r.sample(sorted(set(words) - set(own)), 100))]
    every_term = F.array_repeat(F.lit(-1).cast("long"), term_fingerprints.BUCKETS // 64)
    prints = documents(texts).select("doc_id", term_fingerprints.fingerprint(F.col("text"), every_term).alias("print"))
    pairs = prints.groupBy(F.floor(F.col("doc_id") / 2)).agg(F.min("print").alias("a"), F.max("print").alias("b"))
    for pair in pairs.select("a", "b", term_fingerprints.likeness(F.col("a"), F.col("b")).alias("near")).collect():
        assert pair.a != pair.b and 0.6 < pair.near < 1
