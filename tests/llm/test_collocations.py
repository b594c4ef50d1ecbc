"""Phrases against a plain count of all of them, on made-up texts."""

import re
from collections import Counter

import numpy as np
import pytest

from commitlens.llm.collocations import collocations

SCHEMA = "lang string, text string, phrase string, n long, rank int, total int"


def brute_force(rows, top, least, covered=80):
    found, counts, words = [], {}, Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            own = re.findall(r"[^ \t]+", piece)
            words[lang or "und"] += len(own)
            for size in range(1, 5):
                counts.setdefault(lang or "und", Counter()).update(tuple(own[i : i + size]) for i in range(len(own) - size + 1))
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i : i + size]] = max(inside[p[i : i + size]], a)
        ranked = []
        for p, a in candidates.items():
            if 100 * inside[p] < covered * a or p not in inside:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, p.decode(), -a, left, right, words[lang], -score))
    return sorted(found)


def check(spark, rows, top, least):
    frame = spark.createDataFrame([(*r, "x", 1, 2, 3) for r in rows], SCHEMA).repartition(3)
    assert sorted(map(tuple, collocations(frame, top, least).collect())) == brute_force(rows, top, least)


def sentences(seed, n, size, words):
    rng = np.random.default_rng(seed)
    return [" ".join(words[min(len(words) - 1, int(rng.pareto(0.8)))] for _ in range(size)) for _ in range(n)]


@pytest.mark.parametrize("top", [3, 40, 5000])
def test_phrases_match_a_full_count(spark, top):
    words = [f"w{i}" for i in range(60)] + ["É", "The", "don't"]
    rows = [("en", t) for t in sentences(1, 150, 40, words)] + [("fr", t) for t in sentences(2, 40, 30, words)]
    rows += [("en", "One fixed  passage,\tthat many TEXTS share word for word. a b c d e f g")] * 12
    rows += [(None, "so so so so so"), ("und", "so so, so! So\nso"), ("en", None), ("fr", ""), ("xx", "alone"), ("en", " \t.,")]
    check(spark, rows, top, 4)


def test_long_text_and_ties(spark):
    check(spark, [("en", "a b c. d e f. g h i. " * 40_000), ("de", "x y, " * 5), ("de", "y z, " * 5)], 2, 5)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
