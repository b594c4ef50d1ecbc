"""64-bit hashes of the words and word shingles of Arrow text columns.

Words are runs of characters other than space and ``\\t`` to ``\\r``, compared
with A-Z lower-cased.  All words of a batch are hashed together with numpy: a
polynomial over the bytes, read off running sums, then mixed.  Work arrays
cover one piece of the batch at a time, so memory does not depend on the length
of a text (only a single word longer than a piece enlarges it).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 18
SHINGLE = 5

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
#: Also every ASCII character that is neither letter nor digit.
PUNCTUATED = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BASE = 0x9E3779B97F4A7C15 | 1
_JOIN = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = h + np.uint64((seed * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64), 7)
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    if n not in _powers:
        _powers.clear()
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(n + 1, base, dtype=np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers[n] = (tables[0], tables[1])
    return _powers[n]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offsets of each; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)), offsets


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): row ``i`` has the words ``hashes[first[i]:first[i + 1]]``."""
    hashes, _, first, _, _ = _hashes(column, _SEPARATOR, 0)
    return hashes, first


def stemmed_hashes(column: pa.Array, stem: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, stems, first): hashes of words that ASCII punctuation separates too,
    and of the first ``stem`` bytes of each."""
    return _hashes(column, PUNCTUATED, stem)[:3]


def placed_hashes(column: pa.Array, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, first, starts, ends) of words cut at the bytes that ``separator`` marks;
    word ``i`` covers the bytes ``starts[i]:ends[i]`` of :func:`text_buffer`."""
    hashes, _, first, starts, ends = _hashes(column, separator, 0, placed=True)
    return hashes, first, starts, ends


def _hashes(column: pa.Array, separator: np.ndarray, stem: int, placed: bool = False) -> tuple[np.ndarray, ...]:
    data, offsets = text_buffer(column)
    none, nowhere = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if not len(column):
        return none, none, np.zeros(1, np.int64), nowhere, nowhere
    begin, total = int(offsets[0]), int(offsets[-1])
    hashes, stems, places, stops = [], [], [], []
    size = PIECE
    while begin < total:
        end = min(begin + size, total)
        piece = data[begin:end]
        # gap[i]: a word cannot continue from byte i - 1 to byte i.
        blank = separator[piece]
        edge = np.zeros(end - begin + 1, dtype=bool)
        edge[0] = True
        inside = offsets[np.searchsorted(offsets, begin) : np.searchsorted(offsets, end, side="right")] - begin
        edge[inside] = True
        if end == total:
            edge[-1] = True
        elif not edge[-1]:
            cuts = np.flatnonzero(blank)
            rows = inside[inside > 0]
            last = max(int(cuts[-1]) + 1 if len(cuts) else 0, int(rows[-1]) if len(rows) else 0)
            if not last:
                size *= 2
                continue
            end = begin + last
            piece, blank, edge = piece[:last], blank[:last], edge[: last + 1]
            edge[-1] = True
        before = np.concatenate(([True], blank[:-1]))
        starts = np.flatnonzero(~blank & (before | edge[:-1]))
        after = np.concatenate((blank[1:], [True]))
        ends = np.flatnonzero(~blank & (after | edge[1:])) + 1
        power, inverse = _power_tables(size)
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(_VALUES[piece] * power[: len(piece)], out=sums[1:])
        hashes.append(mix((sums[ends] - sums[starts]) * inverse[starts]))
        if stem:
            short = np.minimum(starts + stem, ends)
            stems.append(mix((sums[short] - sums[starts]) * inverse[starts]))
        places.append(starts + begin)
        if placed:
            stops.append(ends + begin)
        begin, size = end, PIECE
    if not hashes:
        return none, none, np.zeros(len(offsets), np.int64), nowhere, nowhere
    found = np.concatenate(places)
    first = np.searchsorted(found, offsets)
    return np.concatenate(hashes), np.concatenate(stems) if stem else none, first, found, np.concatenate(stops) if placed else nowhere


def shingle_hashes(words: np.ndarray, k: int = SHINGLE) -> np.ndarray:
    """One hash per run of ``k`` words; the whole sequence as one when shorter."""
    if not len(words):
        return words
    width = min(k, len(words))
    n = len(words) - width + 1
    h = np.full(n, np.uint64(width), dtype=np.uint64)
    for i in range(width):
        h = h * _JOIN + words[i : i + n]
    return mix(h)
