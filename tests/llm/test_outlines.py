"""Outlines of shingle sets never rule out a pair that is similar."""

import numpy as np
import pyarrow as pa

from commitlens.llm import jaccard_join


def test_outlines_differ_in_no_more_shingles_than_the_sets():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 5000, dtype=np.uint64)
    sets = []
    for size in (1, 9, 255, 256, 257, 300, 1024, 1025, 1200, 5000):
        for share in (0, 0.05, 0.3):
            other = rng.integers(0, 2**63, int(size * share), dtype=np.uint64)
            sets.append(jaccard_join.distinct(np.concatenate((other, base[len(other) : size]))))
    pairs = [(a, b) for a in range(len(sets)) for b in range(a)]
    outlines = [jaccard_join._outline(s) for s in sets]
    left, right = (pa.array([outlines[p[side]] for p in pairs], pa.binary()) for side in (0, 1))
    bound = jaccard_join._outlines_differ(left, right)
    exact = np.array([len(np.setxor1d(sets[a], sets[b])) for a, b in pairs])
    assert (bound <= exact).all()

    ids = pa.array(range(len(sets)), pa.int64())
    sizes = pa.array([len(s) for s in sets], pa.int64())
    found = jaccard_join._possible_in_block(
        pa.table({"class": ids, "label": ids, "size": sizes, "data": pa.array(outlines, pa.binary())})
    )
    group = list(range(len(sets)))
    for a, b in zip(found["src"].to_pylist(), found["dst"].to_pylist()):
        group = [group[a] if g == group[b] else g for g in group]
    for (a, b), differ in zip(pairs, exact):
        if 9 * differ <= len(sets[a]) + len(sets[b]):
            assert group[a] == group[b]
