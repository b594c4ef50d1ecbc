"""Nearest neighbours against a comparison of all pairs, on made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

from commitlens.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, key long, leaf string, first int"


def nearest(rows, **options):
    """Every fifth id is asked for."""
    return neighbours.nearest(rows, F.col("vec_id") % 5 == 0, **options)


def frame(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 1, "x", 2) for i, v in rows], SCHEMA)


def usable(v):
    return v is not None and len(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)


def brute_force(rows, k):
    rows = {(i, tuple(np.float32(v).astype(float))) for i, v in rows if i is not None and usable(v)}
    found = {}
    for i, v in rows:
        if i % 5 == 0:
            near = [(-np.dot(v, w) / np.sqrt(np.dot(v, v) * np.dot(w, w)), j) for j, w in rows if j != i and len(w) == len(v)]
            found[i] = [(j, -s) for s, j in sorted((round(s, 12), j) for s, j in near)[:k]]
    return found


def collected(result):
    found = {}
    for r in sorted(result.collect(), key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["vec_id"], round(r["score"], 12)))
        assert r["rank"] == len(found[r["query_id"]])
    return found


def test_odd_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=4)) for i in range(60)]
    rows += [(i, [1, 2, 3, 4]) for i in range(60, 90)] + [(60, [1, 2, 3, 4])] * 3
    rows += [(90, None), (95, []), (100, [0, 0, 0, 0]), (105, [1, None, 1, 1]), (110, [1, float("nan"), 1, 1]), (115, [float("inf"), 1, 1, 1])]
    rows += [(120, [1, 2]), (121, [2, 1]), (125, [3, 3]), (130, [1, 2, 3]), (None, [1, 1, 1, 1]), (135, [2, 4, 6, 8])]
    expected = {i: near for i, near in brute_force(rows, 5).items() if near}
    assert collected(nearest(frame(spark, rows))) == expected


def test_split_leaves_reach_the_recall(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    rows = [(i, centres[min(i % 24, 11)] + 0.3 * rng.normal(size=8)) for i in range(1500)]
    got = collected(nearest(frame(spark, rows), leaf=20, sample=150))
    truth = brute_force(rows, 5)
    assert got.keys() == truth.keys() and all(len(near) == 5 for near in got.values())
    hits = sum(len({j for j, _ in got[i]} & {j for j, _ in near}) for i, near in truth.items())
    assert hits >= 0.9 * 5 * len(truth)


def test_walk_meets_every_leaf_once():
    rows = np.random.default_rng(5).normal(size=(500, 6))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    tree = neighbours.Tree.fitted(rows, 10)
    tree = tree.grafted(next(tree.walk(rows[0])), neighbours.Tree.fitted(rows[:200], 10))
    leaves = {i for i, below in enumerate(tree.children) if not len(below)}
    for row in rows[:20]:
        met = list(tree.walk(row))
        assert len(met) == len(leaves) == tree.leaves() and set(met) == leaves
        assert met[0] == tree.file(row[None])[0]


def test_empty_table(spark):
    assert nearest(frame(spark, [])).count() == 0
    assert nearest(frame(spark, [(5, [1, 2])])).count() == 0
