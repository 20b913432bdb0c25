"""Encoding against the tokenizers library, and the round trip."""

from __future__ import annotations

import os
from sys import getsizeof

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerotag.llm import byte_pairs

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json") if "TOKENIZER_DIR" in os.environ else ""
pytestmark = pytest.mark.skipif(not PATH, reason="TOKENIZER_DIR names no tokenizers")
ODD = ["", " ", "a", "don't we'll", " \n\n x\t ", "<|endoftext|>", "a<|endoftext|><|endoftext|> b", "日本語 ñandú \u3000x", "a" * 3000, "😀\u200d x²½ 12ab"]


@pytest.fixture(scope="module")
def both():
    return byte_pairs.byte_pairs(byte_pairs.read_vocabulary(PATH)), Tokenizer.from_file(PATH)


def same(both, text):
    ours, theirs = both
    ids = theirs.encode(text, add_special_tokens=False).ids
    assert list(memoryview(ours.encode(text)).cast("I")) == ids
    assert ours.decode(ours.encode(text)) == theirs.decode(ids, skip_special_tokens=False) == text


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.one_of(st.sampled_from(" \n\t'abest1!é"), st.characters(exclude_categories=["Cs"]))))
def test_ids_equal_those_of_the_library(both, text):
    same(both, text)


def test_odd_texts(both, documents, monkeypatch):
    for text in ODD:
        same(both, text)
    monkeypatch.setattr(byte_pairs, "REMEMBERED_BYTES", 300)
    monkeypatch.setattr(byte_pairs, "TEXTS_TOGETHER", 3)
    same(both, "one two three one four two five one")
    vocabulary = byte_pairs.read_vocabulary(PATH)
    ids = documents([*ODD, None]).select("text", byte_pairs.encoded(F.col("text"), vocabulary).alias("ids"))
    rows = ids.select("text", "ids", byte_pairs.decoded(F.col("ids"), vocabulary).alias("back")).collect()
    assert [r.back for r in rows] == [r.text for r in rows] == [*ODD, None]
    trips = byte_pairs.round_trips(documents([*ODD, None]), vocabulary).orderBy("doc_id").collect()
    assert [(t.decoded, t.ids) for t in trips] == [(r.text, r.ids) for r in rows]
    assert byte_pairs.round_trips(documents([]), vocabulary).count() == 0


def test_memory_of_encoded_strings_is_bounded(both, monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED_BYTES", 100_000)
    ours = byte_pairs.BytePairs(byte_pairs.read_vocabulary(PATH))
    ours.encode(" ".join(f"{chr(97 + i % 26)}" * (i % 3000) + str(i) for i in range(6000)))
    for cache in (ours.words, ours.after_space):
        for held in (cache, cache.older):
            assert sum(getsizeof(k) + getsizeof(v) for k, v in held.items()) <= 100_500
            assert max(map(len, held), default=0) <= byte_pairs.REMEMBERED_LENGTH
