"""Removing strings of a minimum length that occur more than once in a corpus, byte for byte.

Every window of ``length`` bytes chooses an anchor: the k-gram in it with the
smallest hash. Equal windows choose equal anchors, so neighbouring windows with
one anchor travel as one segment, and all occurrences of a string meet in the
task of its anchor. There a suffix index of the segments finds the windows that
start more than once (``aerotag.llm.suffix_index``). Equal segments are indexed
once and carry their number, which keeps copies from piling up in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotag.llm.suffix_index import repeated_starts
from aerotag.llm.tables import saved, saved_for_now, whole_text

ANCHOR_BYTES = 32
# Window starts looked at together; memory of a task does not grow with a text's length.
SLICE_BYTES = 1 << 20
# Text indexed together: suffix arrays of this size stay in the processor's cache.
INDEX_BYTES = 512 * 1024
# An anchor with more distinct text than this has its windows counted one by one instead.
CROWDED_BYTES = 16 << 20

SEGMENTS = "doc_id long, anchor long, content long, start long, windows long, anchors long"
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PRIME = 0x100000001B3


def _byte_codes(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base % 2**64, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


class Anchors:
    """Cuts text into segments of windows that share an anchor."""

    def __init__(self, length: int):
        self.length = length
        self.gram = min(ANCHOR_BYTES, 1 << (length // 2).bit_length() - 1) if length > 1 else 1
        self.codes, self.content_codes = _byte_codes(11), _byte_codes(12)
        self.up = _powers(_PRIME, SLICE_BYTES + length)
        self.down = _powers(pow(_PRIME, -1, 2**64), SLICE_BYTES + length)

    def gram_hashes(self, text: np.ndarray) -> np.ndarray:
        """A hash of the ``gram`` bytes (a power of two) that start at each place."""
        h, n = self.codes[text], 1
        while n < self.gram:
            h = h[:-n] * (_MIX + np.uint64(2 * n)) + h[n:]
            h ^= h >> np.uint64(29)
            n *= 2
        return h * np.uint64(0x94D049BB133111EB)

    def window_anchors(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each window of ``text``, the hash and place of its anchor (of equal ones, the first)."""
        h = self.gram_hashes(text)
        places = np.uint64((1 << 24) - 1)
        low = (h & ~places) | np.arange(len(h), dtype=np.uint64)
        width, n = self.length - self.gram + 1, 1
        while 2 * n <= width:
            low = np.minimum(low[:-n], low[n:])
            n *= 2
        if n < width:
            low = np.minimum(low[: n - width], low[width - n :])
        at = (low & places).astype(np.int64)
        return h[at], at

    def segments(self, text: np.ndarray, edges: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """(text number, anchor, content, start, windows, anchors) of the texts between ``edges``.

        Neighbouring anchors with one hash, as in text that repeats itself, share a segment.
        """
        for begin in range(int(edges[0]), int(edges[-1]) - self.length + 1, SLICE_BYTES):
            part = text[begin : min(begin + SLICE_BYTES + self.length - 1, int(edges[-1]))]
            anchor, at = self.window_anchors(part)
            n = len(anchor)
            first, last = np.searchsorted(edges, [begin, begin + len(part)], "left")
            ends = edges[first : last + 1] - begin
            cut = np.zeros(n + 1, np.int64)  # windows that run over the end of a text are not windows
            np.add.at(cut, np.clip(ends - self.length + 1, 0, n), 1)
            np.add.at(cut, np.clip(ends, 0, n), -1)
            inside = np.cumsum(cut[:-1]) == 0
            new = np.ones(n, bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])
            new[ends[(ends >= 0) & (ends < n)]] = True
            start = np.flatnonzero(new)
            windows = np.diff(np.append(start, n))
            moves = np.cumsum(np.append(0, at[1:] != at[:-1]))
            anchors = moves[start + windows - 1] - moves[start] + 1
            kept = inside[start]
            start, windows, anchors = start[kept], windows[kept], anchors[kept]
            if len(start):
                sums = np.zeros(len(part) + 1, np.uint64)
                np.cumsum(self.content_codes[part] * self.up[: len(part)], out=sums[1:])
                content = (sums[start + windows + self.length - 1] - sums[start]) * self.down[start]
                content ^= content >> np.uint64(32)
                owner = np.searchsorted(edges, start + begin, "right") - 1
                yield owner, anchor[start].view(np.int64), content.view(np.int64), start + begin - edges[owner], windows, anchors


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column (without nulls) and the n + 1 edges between its values."""
    column = column.cast(pa.large_binary())
    edges = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8), edges


def text_segments(texts: DataFrame, length: int) -> DataFrame:
    """The segments of every text (columns doc_id, text)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors(length)
        for batch in batches:
            if not len(batch):
                continue
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for owner, *columns in anchors.segments(*_bytes_of(batch.column("text"))):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[owner], *columns)], ["doc_id", "anchor", "content", "start", "windows", "anchors"])

    return texts.mapInArrow(cut, SEGMENTS)


def _flags_to_runs(flags: np.ndarray, edges: np.ndarray) -> pa.Array:
    """Runs of set flags between ``edges``, as a list of (first, stop) for each part, relative to its edge."""
    turn = np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8))
    first, stop = np.flatnonzero(turn == 1), np.flatnonzero(turn == -1)
    owner = np.searchsorted(edges, first, "right") - 1
    runs = pa.StructArray.from_arrays([pa.array(first - edges[owner]), pa.array(stop - edges[owner])], ["first", "stop"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(edges))), pa.int32()), runs)


def indexed_runs(segments: DataFrame, length: int) -> DataFrame:
    """Runs of windows of each distinct segment that start more than once among all segments.

    ``segments``: anchor, content, windows, copies, bytes; those of an anchor must lie together.
    """

    def runs(batch: pa.Table) -> pa.RecordBatch:
        data, edges = _bytes_of(batch.column("bytes").combine_chunks())
        size = np.diff(edges)
        places = np.arange(edges[-1] - edges[0]) + np.repeat(np.arange(len(size)), size)
        text = np.full(len(places) + len(size), 0xFF, np.uint8)  # a byte that UTF-8 never holds ends each segment
        text[places] = data[edges[0] : edges[-1]]
        begin = edges[:-1] - edges[0] + np.arange(len(size))
        flags = repeated_starts(text, length)
        edge = np.append(begin, len(text))
        many = batch.column("copies").to_numpy() > 1
        windows = batch.column("windows").to_numpy()
        owner = np.repeat(np.arange(len(size)), np.diff(edge))
        flags = (flags | many[owner]) & (np.arange(len(text)) - begin[owner] < windows[owner])
        keys = [batch.column(c).combine_chunks() for c in ("anchor", "content", "windows")]
        return pa.RecordBatch.from_arrays([*keys, _flags_to_runs(flags, edge)], ["anchor", "content", "windows", "runs"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            while len(batch):
                anchor = batch.column("anchor").to_numpy()
                total = size + np.cumsum(np.diff(_bytes_of(batch.column("bytes"))[1]))
                # The text held ends with its anchor, once there is enough of it.
                changes = np.flatnonzero(anchor != np.append([held[-1].column("anchor")[-1].as_py() if held else anchor[0]], anchor[:-1]))
                before = np.append([size], total)[changes]
                full = changes[before >= INDEX_BYTES]
                if not len(full):
                    held.append(batch)
                    size = int(total[-1])
                    break
                if full[0]:
                    held.append(batch.slice(0, full[0]))
                yield runs(pa.Table.from_batches(held))
                held, size, batch = [], 0, batch.slice(full[0])
        if held:
            yield runs(pa.Table.from_batches(held))

    gathered = segments.repartition("anchor").sortWithinPartitions("anchor")
    return gathered.mapInArrow(index, "anchor long, content long, windows long, runs array<struct<first:long,stop:long>>")


def counted_runs(segments: DataFrame, length: int) -> DataFrame:
    """The same runs as ``indexed_runs``, found by counting single windows.

    For anchors in so many different surroundings that one task cannot hold
    them: windows are summed by digest, map-side first, so no key is crowded.
    """
    key = ["anchor", "content", "windows"]
    window = F.substring("bytes", F.col("at") + 1, F.lit(length))
    single = segments.select(*key, "copies", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("windows") - 1)).alias("at"))
    single = single.select(*key, "copies", "at", F.md5(window).alias("digest"))
    often = single.groupBy("digest").agg(F.sum("copies").alias("times")).where("times > 1").select("digest")
    run = F.struct(F.col("at").alias("first"), (F.col("at") + 1).alias("stop"))
    return single.join(often, "digest").groupBy(key).agg(F.collect_list(run).alias("runs"))


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Each document without the bytes that a repeated string of ``length`` bytes covers.

    A string is repeated if it also starts anywhere else in ``text``, in the same
    document or another; overlaps count, and no string crosses documents. All
    occurrences go, the first one too. Returns doc_id, n_bytes, spans (maximal
    removed runs, as byte offsets first and stop) and kept (the remaining bytes).

    A null text counts as empty; texts shorter than ``length``, empty ones
    included, stay as they are. Rows with the same doc_id are told apart only by
    their texts, so ids should be unique. Other columns are ignored.
    """
    if length < 2:
        raise ValueError("length must be 2 at least")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    key = ["anchor", "content", "windows"]
    found = saved(text_segments(texts, length), "segments")
    distinct = found.groupBy(key).agg(F.count("*").alias("copies"), F.sum("anchors").alias("anchors"), F.min(F.struct("doc_id", "start")).alias("at"))
    size = F.col("windows") + (length - 1)
    totals = distinct.groupBy("anchor").agg(F.sum("anchors").alias("times"), F.sum(size).alias("bytes_in_all"))
    shared = distinct.join(totals.where("times > 1"), "anchor")
    wanted = shared.select("at.doc_id", F.struct(*key, "copies", (F.col("bytes_in_all") > CROWDED_BYTES).alias("crowded"), F.col("at.start").alias("start")).alias("s"))
    wanted = wanted.groupBy("doc_id").agg(F.collect_list("s").alias("segments"))
    cut = texts.join(wanted, "doc_id").select(F.encode("text", "UTF-8").alias("bytes"), F.explode("segments").alias("s"))
    cut = cut.select("s.*", F.substring("bytes", F.col("s.start").cast("int") + 1, (F.col("s.windows") + (length - 1)).cast("int")).alias("bytes"))
    with saved_for_now(cut.drop("start"), "shared-segments") as cut:
        runs = indexed_runs(cut.where("not crowded"), length).unionByName(counted_runs(cut.where("crowded"), length))
        runs = saved(runs.where(F.size("runs") > 0), "runs")
    spans = F.transform("runs", lambda r: F.struct((F.col("start") + r["first"]).alias("first"), (F.col("start") + r["stop"] + (length - 1)).alias("stop")))
    covered = found.join(runs, key).select("doc_id", F.explode(spans).alias("span")).groupBy("doc_id").agg(F.collect_list("span").alias("spans"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans")), strict=True):
                raw, merged = text.encode(), []
                for first, stop in sorted((s["first"], s["stop"]) for s in spans or ()):
                    if merged and first <= merged[-1]["stop"]:
                        merged[-1]["stop"] = max(merged[-1]["stop"], stop)
                    else:
                        merged.append({"first": first, "stop": stop})
                stops = [0, *(s["stop"] for s in merged)]
                firsts = [*(s["first"] for s in merged), len(raw)]
                out.append({"doc_id": doc_id, "n_bytes": len(raw), "spans": merged, "kept": b"".join(raw[a:b] for a, b in zip(stops, firsts, strict=True))})
            yield pa.RecordBatch.from_pylist(out, schema=kept_schema)

    span = pa.struct([("first", pa.int64()), ("stop", pa.int64())])
    kept_schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("spans", pa.list_(span)), ("kept", pa.binary())])
    return texts.join(covered, "doc_id", "left").mapInArrow(keep, "doc_id long, n_bytes long, spans array<struct<first:long,stop:long>>, kept binary")
