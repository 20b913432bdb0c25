"""Byte-level byte-pair encoding of whole texts, and decoding.

A text is split at special tokens and then into words; each word starts as one
symbol per byte in a doubly linked list. A priority queue holds the mergeable
neighbours by merge rank, the leftmost first; entries whose symbols have been
merged since are stale and skipped. Decoding concatenates the vocabulary's
strings. The vocabulary is read from a tokenizer file in the JSON format of the
``tokenizers`` library (byte-level BPE without a normaliser).
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from struct import pack
from sys import getsizeof

import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A space before white space: only there can a word boundary not be told from the space alone.
LOOSE_SPACE = regex.compile(r" \s")
# Memory for encoded strings that a task remembers of late: each of two caches fills so many bytes, and keeps
# as many of older ones. Longer strings than these are encoded anew each time.
REMEMBERED_BYTES, REMEMBERED_LENGTH = 40_000_000, 64
# About what an entry takes beside its two strings, and texts whose ids and decoded strings a task holds at once.
ENTRY_BYTES, TEXTS_TOGETHER = 80, 200


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Remembered(dict):
    """Values of a function by argument, for the arguments of late."""

    def __init__(self, function: Callable[[str], bytes]):
        super().__init__()
        self.function, self.older, self.bytes = function, {}, 0

    def __missing__(self, key: str) -> bytes:
        if len(key) > REMEMBERED_LENGTH:
            return self.function(key)
        if self.bytes >= REMEMBERED_BYTES:
            self.older = dict(self)
            self.clear()
            self.bytes = 0
        self[key] = out = self.older.pop(key, None) or self.function(key)
        self.bytes += getsizeof(key) + getsizeof(out) + ENTRY_BYTES
        return out


class BytePairs:
    """A vocabulary with its merges; ids are little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model, of = spec["model"], byte_characters()
        to_bytes = lambda token: bytes(map(of.__getitem__, token))
        self.id_of = {to_bytes(token): i for token, i in model["vocab"].items() if all(c in of for c in token)}
        self.special_ids = special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        for token in special:
            self.id_of.pop(token.encode(), None)
        self.strings = {i: b for b, i in self.id_of.items()} | {i: t.encode() for t, i in special.items()}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merged_id = [self.id_of[to_bytes(a + b)] for a, b in pairs]
        # The last id stands for a symbol that its left neighbour has taken in; nothing follows it.
        self.merged = max(self.id_of.values(), default=-1) + 1
        # For each symbol, the queue entries of merges with what follows: the merge's rank, above 32 bits for a place.
        self.merges: list[dict[int, int]] = [{} for _ in range(self.merged + 1)]
        for rank, (a, b) in enumerate(pairs):
            self.merges[self.id_of[to_bytes(a)]][self.id_of[to_bytes(b)]] = rank << 32
        self.first_ids = [self.id_of.get(bytes([b]), self.merged) for b in range(256)]
        self.first_merges = [[self.merges[a].get(b) for b in self.first_ids] for a in self.first_ids]
        self.special = {t: pack("<I", i) for t, i in special.items()}
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.words = Remembered(self.encode_word)
        self.after_space = Remembered(lambda piece: (self.encode_word if piece.isalpha() else self.encode_words)(" " + piece))

    def encode_word(self, word: str) -> bytes:
        """The ids of one word after every merge, lowest rank first and leftmost among equals."""
        raw, merges, first, merged = word.encode(), self.merges, self.first_merges, self.merged
        ids, n = [self.first_ids[b] for b in raw], len(raw)
        queue = [merge | i for i, (a, b) in enumerate(zip(raw, raw[1:])) if (merge := first[a][b]) is not None]
        heapify(queue)
        numbers = list if n < 10_000 else partial(array, "i")  # very long words in a tenth of the memory
        after, before = numbers(range(1, n + 1)), numbers(range(-1, n))
        while queue:
            entry = heappop(queue)
            left = entry & 0xFFFFFFFF
            right = after[left]
            if right >= n or merges[ids[left]].get(ids[right]) != entry - left:
                continue  # stale: one of the two symbols has been merged since
            new = ids[left] = self.merged_id[entry >> 32]
            ids[right] = merged
            after[left] = following = after[right]
            before[following] = left
            if following < n and (merge := merges[new].get(ids[following])) is not None:
                heappush(queue, merge | left)
            if (previous := before[left]) >= 0 and (merge := merges[ids[previous]].get(new)) is not None:
                heappush(queue, merge | previous)
        return array("I", [i for i in ids if i != merged]).tobytes()

    def encode_words(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, WORDS.findall(text)))

    def encode_plain(self, text: str) -> bytes:
        """The ids of ``text`` without special tokens. A space before a letter or sign starts a word."""
        if LOOSE_SPACE.search(text):
            return self.encode_words(text)
        first, *pieces = text.split(" ")
        return self.encode_words(first) + b"".join(map(self.after_space.__getitem__, pieces))

    def encode(self, text: str) -> bytes:
        parts = self.at_special.split(text) if self.at_special else [text]
        return b"".join(self.special[p] if i % 2 else self.encode_plain(p) for i, p in enumerate(parts))

    def decode(self, ids: bytes) -> str:
        """The text of encoded ``ids``; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.strings.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def byte_pairs(tokenizer_json: str) -> BytePairs:
    """One set of merges for all tasks that a Python worker runs, with the words it remembers."""
    return BytePairs(tokenizer_json)


def read_vocabulary(path: str) -> str:
    """The text of a tokenizer file on the driver; it travels to the tasks inside the function."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encoded(text: Column, tokenizer_json: str) -> Column:
    """The token ids of a text column as binary: little-endian unsigned 32-bit integers.

    Whole texts of any length; an empty text has no ids, a null text stays null.
    """

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pairs = byte_pairs(tokenizer_json)
        for texts in batches:
            yield texts.map(pairs.encode, na_action="ignore")

    return encode(text)


def decoded(ids: Column, tokenizer_json: str) -> Column:
    """The text of a column of token ids, as ``encoded`` makes them; null stays null."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pairs = byte_pairs(tokenizer_json)
        for texts in batches:
            yield texts.map(pairs.decode, na_action="ignore")

    return decode(ids)


def round_trips(texts: DataFrame, tokenizer_json: str) -> DataFrame:
    """``texts`` (doc_id, text) with the token ids of each whole text, and the text that they decode to.

    Returns doc_id, ids and decoded, a row for every row: repeated ones stay, an empty
    table gives an empty one. Both directions run in one pass, a few texts at a time.
    A null text has neither ids nor a decoded text.
    """

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(tokenizer_json)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_TOGETHER):
                part = batch.slice(start, TEXTS_TOGETHER)
                ids = [None if t is None else pairs.encode(t) for t in part.column(1).to_pylist()]
                back = [None if i is None else pairs.decode(i) for i in ids]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary()), pa.array(back, pa.string())], ["doc_id", "ids", "decoded"])

    rows = texts.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(both, "doc_id long, ids binary, decoded string")
