"""Packing tokenised documents into as few fixed-size sequences as possible.

Only how many pieces there are of each length matters for the plan, so the plan
is made from at most ``capacity`` counts, whatever the size of the corpus. It
starts from best-fit decreasing. Bin completion then looks for a better plan: it
branches over the undominated fillings of the space beside the largest piece left,
fullest first. The best plan found so far bounds the space that a better one may
waste. Spark then numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotag.llm.byte_pairs import WORDS, BytePairs, byte_pairs
from aerotag.llm.tables import saved, whole_text

CAPACITY = 1024
END_OF_TEXT = 2
# Fillings tried in the search for a plan better than best fit. A search that ends before has found the
# fewest sequences; one cut off here is above them by no more than its distance from total length / capacity.
SEARCH_STEPS = 20_000
# The tokenizer's pattern fails on far longer runs of white space; they are encoded apart.
LONG_BLANKS = 50_000
BLANKS = regex.compile(rf"\s{{{LONG_BLANKS},}}")
# Documents whose texts and ids a task holds as Python objects at once.
CUT_TOGETHER = 200
# Pieces of one length numbered together.
NUMBERED_TOGETHER = 50_000

Plan = list[tuple[list[int], int]]


def token_ids(text: str, encoding: tiktoken.Encoding, pairs: BytePairs) -> np.ndarray:
    """The ids of a whole text, special tokens included."""
    if len(text) < LONG_BLANKS or not BLANKS.search(text):
        return encoding.encode_to_numpy(text, allowed_special="all")
    found: list[bytes | np.ndarray] = []
    for i, part in enumerate(pairs.at_special.split(text) if pairs.at_special else [text]):
        if i % 2:
            found.append(pairs.special[part])
            continue
        done = 0
        for run in BLANKS.finditer(part):
            end = run.end() - (run.end() < len(part))  # the last blank belongs to what follows
            found += [encoding.encode_to_numpy(part[done : run.start()]), pairs.encode_word(part[run.start() : end])]
            done = end
        found.append(encoding.encode_to_numpy(part[done:]))
    return np.concatenate([np.frombuffer(f, "<u4") if isinstance(f, bytes) else f for f in found])


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY, end: int = END_OF_TEXT) -> DataFrame:
    """The token ids of each document and ``end``, cut into pieces of ``capacity`` ids.

    Returns doc_id, piece (from 0), start, length and ids (binary, little-endian
    unsigned 32-bit). The first piece takes what does not fill a whole one. A null
    text counts as empty and gives one piece that holds ``end`` alone. Rows that
    share a doc_id are cut one by one.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(tokenizer_json)
        special = pairs.special_ids
        encoding = tiktoken.Encoding("pieces", pat_str=WORDS.pattern, mergeable_ranks=pairs.id_of, special_tokens=special)
        for batch in (whole.slice(at, CUT_TOGETHER) for whole in batches for at in range(0, len(whole), CUT_TOGETHER)):
            out: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = np.append(token_ids(text, encoding, pairs), end).astype("<u4")
                edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                out += [(doc_id, i, a, b - a, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
            columns = list(zip(*out, strict=True)) or [()] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    return texts.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(counts: np.ndarray, capacity: int) -> Plan:
    """The plan of best-fit decreasing: each piece, largest first, goes where it leaves the least space."""
    rooms: dict[int, Plan] = {capacity: [([], int(counts.sum()))]}
    for size in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[size])
        while left:
            room = min(r for r in rooms if r >= size and rooms[r])
            sizes, times = rooms[room].pop()
            each = min(room // size, left)
            filled = min(times, left // each)
            if times > filled:
                rooms[room].append((sizes, times - filled))
            rooms.setdefault(room - each * size, []).append((sizes + [size] * each, filled))
            left -= each * filled
    return [(sizes, times) for plan in rooms.values() for sizes, times in plan if sizes]


def _spread(bits: int, width: int) -> int:
    """``bits`` and the same moved up by 1 to ``width`` - 1."""
    done = 1
    while done < width:
        step = min(done, width - done)
        bits |= bits << step
        done += step
    return bits


def _dominated(chosen: list[int], stock: int, counts: np.ndarray, space: int) -> bool:
    """Whether a piece still in stock could replace smaller ones of ``chosen``, or join them, within ``space``.

    Bit n of ``stock``: there are pieces of length n.
    """
    one, more = 0, 0  # bit n: one piece, or several, of those chosen add up to n
    for size in chosen:
        more |= (more | one) << size
        one |= 1 << size
        if chosen.count(size) == counts[size]:
            stock &= ~(1 << size)
    spare = space - sum(chosen)
    # One longer piece may take the place of a piece or of none, and one at least as long that of several.
    reach = more | _spread((more | one | 1) << 1, spare) if spare else more
    return bool(reach & stock)


def fillings(counts: np.ndarray, space: int, waste: int) -> Iterator[list[int] | None]:
    """All undominated ways to fill ``space`` with pieces in stock, fullest first, leaving at most ``waste``.

    Among equally full ones those with the largest pieces come first. None stands
    for a dominated one, so that the caller can count what was tried.
    """
    sizes = [int(s) for s in np.flatnonzero(counts[: space + 1]) if s]
    stock = sum(1 << s for s in sizes)
    sums = [1]  # bit n: some of the sizes so far add up to n
    mask = (1 << (space + 1)) - 1
    for size in sizes:
        reach = sums[-1]
        for _ in range(min(int(counts[size]), space // size)):
            if (more := reach | (reach << size) & mask) == reach:
                break
            reach = more
        sums.append(reach)

    def adding_up(left: int, kinds: int) -> Iterator[list[int]]:
        if not left:
            yield []
        while left and sums[kinds] >> left & 1:
            kinds -= 1
            size = sizes[kinds]
            for times in range(min(int(counts[size]), left // size), 0, -1):
                if sums[kinds] >> (left - times * size) & 1:
                    yield from ([size] * times + rest for rest in adding_up(left - times * size, kinds))

    for total in range(space, max(-1, space - waste - 1), -1):
        if sums[-1] >> total & 1:
            for chosen in adding_up(total, len(sizes)):
                yield None if _dominated(chosen, stock, counts, space) else chosen


def plan_sequences(counts: np.ndarray, capacity: int) -> Plan:
    """Fillings of ``capacity`` and how often to use each, so that every piece has a place.

    ``counts[n]`` is the number of pieces of length n. Depth first: the largest
    piece left, each undominated filling beside it, used as often as the stock
    allows and then less often. A branch ends when its waste rules out fewer
    sequences than the best plan has.
    """
    counts = counts.astype(np.int64)
    total = int((counts * np.arange(len(counts))).sum())
    fewest = -(-total // capacity)
    best = best_fit(counts, capacity)
    used = sum(times for _, times in best)
    spare = lambda wasted: (used - 1) * capacity - total - wasted

    def branches(left: np.ndarray, wasted: int, before: list[int]) -> Iterator[tuple[list[int], int] | None]:
        largest = int(np.flatnonzero(left)[-1])
        rest = left.copy()
        rest[largest] -= 1
        for chosen in fillings(rest, capacity - largest, min(capacity, spare(wasted))):
            if chosen is None or [largest, *chosen] == before:  # using it more often was tried already
                yield None
                continue
            sizes, each = np.unique([largest, *chosen], return_counts=True)
            for times in range(int((left[sizes] // each).min()), 0, -1):
                yield [largest, *chosen], times

    plan: Plan = []
    stack = [(counts, 0, branches(counts, 0, []))] if used > fewest else []
    for _ in range(SEARCH_STEPS):
        if not stack or used == fewest:
            break
        left, wasted, untried = stack[-1]
        del plan[len(stack) - 1 :]
        if (branch := next(untried, ())) == ():
            stack.pop()
        elif branch:
            sizes, times = branch
            wasted += times * (capacity - sum(sizes))
            if spare(wasted) < 0:
                continue
            plan.append(branch)
            left = left - times * np.bincount(sizes, minlength=len(left))
            if left.any():
                stack.append((left, wasted, branches(left, wasted, sizes)))
            else:
                best, used = plan.copy(), sum(times for _, times in plan)
    return best


def _places(plan: Plan) -> pd.DataFrame:
    """For each length, runs of piece numbers with the first sequence and the offset they go to."""
    rows, taken, sequence = [], {}, 0
    for sizes, times in plan:
        offset = 0
        for size in sizes:
            first = taken.get(size, 0)
            rows.append((size << 40 | first, sequence, offset))
            taken[size] = first + times
            offset += size
        sequence += times
    return pd.DataFrame(rows, columns=["key", "sequence", "offset"], dtype="int64").sort_values("key")


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with sequence_id and offset: their place in sequences of ``capacity`` tokens.

    ``pieces`` has doc_id, piece and length (1 to ``capacity``); other columns stay, but
    for earlier ones named sequence_id and offset.
    Places in a sequence have no gaps. An empty table gives an empty one.
    """
    pieces = pieces.drop("sequence_id", "offset")
    columns = pieces.columns
    pieces = saved(pieces.withColumn("row_", F.monotonically_increasing_id()), "pieces")
    counts = pieces.groupBy("length").count().toPandas()  # a row for each length: capacity rows at most
    stock = np.zeros(capacity + 1, np.int64)
    stock[counts["length"]] = counts["count"]
    places = _places(plan_sequences(stock, capacity))
    keys, sequences, offsets = (places[c].to_numpy() for c in places)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        wanted = length.to_numpy() << 40 | number.to_numpy()
        at = np.searchsorted(keys, wanted, "right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + wanted - keys[at], "offset": offsets[at]})

    parts = 1 + int(stock.max()) // NUMBERED_TOGETHER
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts))
    # Most pieces have the full length, so they are numbered in large groups: without their ids, which would fill a task's memory.
    dealt = pieces.select("row_", "doc_id", "piece", "length", part.alias("part_"))
    before = dealt.groupBy("length", "part_").count()
    before = before.select("length", "part_", (F.sum("count").over(Window.partitionBy("length").orderBy("part_")) - F.col("count")).alias("before_"))
    within = F.row_number().over(Window.partitionBy("length", "part_").orderBy("doc_id", "piece"))
    numbered = dealt.withColumn("within_", within).join(before, ["length", "part_"])
    placed = numbered.select("row_", place("length", F.col("before_") + F.col("within_") - 1).alias("place_"))
    return pieces.join(placed, "row_").select(*columns, "place_.sequence_id", "place_.offset")

