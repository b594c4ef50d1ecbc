"""Compress token ids with an adaptive range coder.

The coder is that of LZMA: adaptive binary odds in the context of what came before,
and repeats of earlier runs of ids by their distance.  Ids are cut into blocks that
share nothing, so each can be read alone.
"""

from __future__ import annotations

import lzma
import zlib

import numpy as np

BLOCK = 65_536
#: Ids take two bytes, so the odds depend on which of the two comes next.
_FILTERS = [
    {
        "id": lzma.FILTER_LZMA2,
        "dict_size": 2 * BLOCK,
        "mode": lzma.MODE_FAST,
        "mf": lzma.MF_HC3,
        "nice_len": 32,
        "depth": 4,
        "lc": 3,
        "lp": 1,
        "pb": 1,
    }
]


def compress(ids: np.ndarray) -> list[bytes]:
    """Blocks of up to :data:`BLOCK` ids (below 65536), each led by its CRC-32."""
    ids = np.ascontiguousarray(ids, dtype="<u2")
    parts = [ids[start : start + BLOCK].tobytes() for start in range(0, len(ids), BLOCK)]
    return [zlib.crc32(p).to_bytes(4, "little") + lzma.compress(p, lzma.FORMAT_RAW, filters=_FILTERS) for p in parts]


def expand(blocks: list[bytes], n: int) -> np.ndarray:
    """The ``n`` ids of consecutive blocks; ValueError if a block is damaged."""
    parts = []
    for i, block in enumerate(blocks):
        try:
            part = lzma.decompress(block[4:], lzma.FORMAT_RAW, filters=_FILTERS)
        except lzma.LZMAError as error:
            raise ValueError(f"block {i} is damaged") from error
        if zlib.crc32(part).to_bytes(4, "little") != block[:4]:
            raise ValueError(f"block {i} fails its checksum")
        parts.append(part)
    ids = np.frombuffer(b"".join(parts), "<u2")
    if len(ids) != n:
        raise ValueError(f"{len(ids)} ids instead of {n}")
    return ids
