"""Edit distances of many pairs of texts at once.

Myers' bit vectors hold 64 rows of a pair's table of distances in one word.  The words of
all pairs of like length advance together, each one column behind the word above it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words in the table of where each character stands, for the pairs that advance together.
_TABLE = 1 << 20
_ONE, _TOP = np.uint64(1), np.uint64(63)


def edit_distances(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Characters to insert, delete or replace to turn each text of ``a`` into that of ``b``.

    No text is null or empty.
    """
    codes = np.frombuffer("".join(a.to_pylist() + b.to_pylist()).encode("utf-32-le"), dtype=np.uint32)
    present = np.zeros(0x110000, dtype=bool)
    present[codes] = True
    symbols = (np.cumsum(present, dtype=np.int32) - 1)[codes]
    m, n = (pc.utf8_length(x).to_numpy().astype(np.int64) for x in (a, b))
    a_first = np.cumsum(m) - m
    b_first = m.sum() + np.cumsum(n) - n
    words = (m + 63) // 64
    order = np.lexsort((n, words))
    edits = np.zeros(len(m), dtype=np.int64)
    kinds, low = int(present.sum()), 0
    while low < len(order):
        height = int(words[order[low]])
        alike = int(np.searchsorted(words[order], height, side="right"))
        part = order[low : min(alike, low + max(1, _TABLE // (height * kinds)))]
        edits[part] = _advance(symbols, a_first[part], m[part], b_first[part], n[part], height, kinds)
        low += len(part)
    return edits


def _places(first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair, place in the text and place among all symbols of every character."""
    pair = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(pair)) - np.repeat(np.cumsum(counts) - counts, counts)
    return pair, place, place + first[pair]


def _advance(
    symbols: np.ndarray, a_first: np.ndarray, m: np.ndarray, b_first: np.ndarray, n: np.ndarray, height: int, kinds: int
) -> np.ndarray:
    size, width = len(m), int(n.max())
    pair, place, at = _places(a_first, m)
    stands = np.zeros(height * size * kinds, dtype=np.uint64)
    np.add.at(stands, ((place >> 6) * size + pair) * kinds + symbols[at], _ONE << (place & 63).astype(np.uint64))
    pair, place, at = _places(b_first, n)
    columns = np.zeros((width, size), dtype=np.int64)
    columns[place, pair] = symbols[at]
    base = np.arange(height * size).reshape(height, size) * kinds

    # Where distances rise or fall from row to row, and from column to column at the edge of each word.
    rises, falls = np.full((height, size), ~np.uint64(0)), np.zeros((height, size), dtype=np.uint64)
    plus, minus = np.zeros((2, height + 1, size), dtype=np.uint64)
    plus[0] = 1
    last = ((m - 1) & 63).astype(np.uint64)
    edits = m.copy()
    for step in range(width + height - 1):
        low, high = max(0, step - width + 1), min(height, step + 1)
        equal = stands.take(base[low:high] + columns[step - high + 1 : step - low + 1][::-1])
        up, down = rises[low:high], falls[low:high]
        either = equal | down
        equal |= minus[low:high]
        across = (((equal & up) + up) ^ up) | equal
        more, less = down | ~(across | up), up & across
        if high == height:
            change = ((more[-1] >> last) & _ONE).astype(np.int64) - ((less[-1] >> last) & _ONE).astype(np.int64)
            edits += np.where(step - height + 1 < n, change, 0)
        right, left = (more << _ONE) | plus[low:high], (less << _ONE) | minus[low:high]
        plus[low + 1 : high + 1], minus[low + 1 : high + 1] = more >> _TOP, less >> _TOP
        rises[low:high], falls[low:high] = left | ~(either | right), right & either
    return edits
