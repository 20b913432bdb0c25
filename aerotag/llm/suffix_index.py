"""Suffix order of a byte block and its common prefixes, derived up to a minimum length.

``repeated_starts`` answers, for one block that fits a task, which positions
start a string of ``length`` bytes that also starts elsewhere in the block.
Suffixes are ordered by prefix doubling; common prefixes then come from the
Burrows-Wheeler transform by breadth-first backward extension: the interval of
every string w is split into the intervals of cw for the bytes c before it, so
common prefix values appear in increasing order and the search stops at
``length``. Boundaries never reached by then have a common prefix of at least
``length`` bytes.
"""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``text`` (uint8) ordered by their first ``depth`` bytes at least."""
    n = len(text)
    padded = np.zeros(n + 8, np.uint64)
    padded[:n] = text.astype(np.uint64) + np.uint64(1)
    word = np.zeros(n, np.uint64)
    for i in range(7):  # nine bits a byte, so that the end sorts before every byte
        word = (word << np.uint64(9)) | padded[i : i + n]
    order = np.argsort(word)
    ordered = word[order]
    fresh = np.empty(n, bool)
    fresh[:1] = True
    np.not_equal(ordered[1:], ordered[:-1], out=fresh[1:])
    rank = np.zeros(n + 1, np.int64)  # 0: past the end
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(1, n + 1), 0))
    done = 7
    while done < depth:
        open_rows = np.flatnonzero(~(fresh & np.append(fresh[1:], True)))
        if not len(open_rows):
            break
        at = order[open_rows]
        key = (rank[at] << 32) | rank[np.minimum(at + done, n)]
        by = np.argsort(key)
        at, key = at[by], key[by]
        order[open_rows] = at
        new = np.empty(len(at), bool)
        new[:1] = True
        np.not_equal(key[1:], key[:-1], out=new[1:])
        fresh[open_rows] = new
        rank[at] = np.maximum.accumulate(np.where(new, open_rows + 1, 0))
        done *= 2
    return order


def shared_prefix_boundaries(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each row of ``order`` but the first: whether it shares ``length`` bytes with the row before.

    Returns n + 1 flags; those before the first row and after the last are False.
    """
    n = len(text)
    row_of = np.empty(n, np.int64)
    row_of[order] = np.arange(n)
    whole = row_of[0]  # nothing comes before the whole text
    before = row_of[order - 1]  # the row of the suffix one byte longer
    first_byte = text[order]
    open_boundary = np.ones(n + 1, bool)
    open_boundary[[0, n]] = False
    low, high = np.array([0]), np.array([n - 1])
    for value in range(length):
        if value and not len(low):
            break
        single = low == high
        ones = low[single]
        ones = before[ones[ones != whole]]
        if value == 1:  # the last byte, followed by the end of the text
            ones = np.append(ones, row_of[n - 1])
        low, high = low[~single], high[~single]
        if len(low):
            size = high - low + 1
            which = np.repeat(np.arange(len(low)), size)
            rows = np.arange(len(which)) + np.repeat(low - (np.cumsum(size) - size), size)
            if value:  # at first, the row before the whole text stands for the last byte
                inside = rows != whole
                rows, which = rows[inside], which[inside]
            packed = np.sort((before[rows] << 32) | which)
            rows, which = packed >> 32, packed & 0xFFFFFFFF
            new = np.empty(len(rows), bool)
            new[0] = True
            new[1:] = (which[1:] != which[:-1]) | (first_byte[rows[1:]] != first_byte[rows[:-1]])
            starts = np.flatnonzero(new)
            low, high = rows[starts], rows[np.append(starts[1:], len(rows)) - 1]
        low, high = np.concatenate([ones, low]), np.concatenate([ones, high])
        reached = open_boundary[high + 1]
        low, high = low[reached], high[reached]
        open_boundary[high + 1] = False
    return open_boundary


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """Flags of the positions whose next ``length`` bytes also start elsewhere in ``text``."""
    if len(text) <= length:
        return np.zeros(len(text), bool)
    order = suffix_order(text, length)
    shared = shared_prefix_boundaries(text, order, length)
    found = np.zeros(len(text), bool)
    found[order[shared[:-1] | shared[1:]]] = True
    return found
