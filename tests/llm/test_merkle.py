"""The Merkle tree against a plain Python one, on small made-up rows."""

import hashlib

from pyspark.sql import functions as F

from commitlens.llm import merkle

FIELDS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, received string, tree long, place long, digest string, path string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(level):
    """The root, and for each leaf the (before, after) siblings on its way up."""
    paths, under = [[] for _ in level], [[i] for i in range(len(level))]
    while len(level) > 1:
        runs = [range(i, min(i + 3, len(level))) for i in range(0, len(level), 3)]
        for run in runs:
            for i in run:
                beside = [level[j] for j in run if j < i], [level[j] for j in run if j > i]
                for own in under[i]:
                    paths[own].append(beside)
        under = [[own for i in run for own in under[i]] for run in runs]
        level = [digest(*[level[i] for i in run]) for run in runs]
    return level[0], paths


def expected(rows):
    """(id, leaf, subroot, root, proof, folded root) of rows (id, source, text, received)."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0], leaf(*r[:3]))) for s in sources]
    lower = [climb([leaf(*r[:3]) for r in tree]) for tree in trees]
    root, upper = climb([subroot for subroot, _ in lower])
    for tree, (subroot, paths), above in zip(trees, lower, upper):
        for row, path in zip(tree, paths):
            node = leaf(row[0], row[1], row[3])
            for before, after in path + above:
                node = digest(*before, node, *after)
            siblings = [s for before, after in path + above for s in before + after]
            yield row[0], leaf(*row[:3]), subroot, root, digest(*siblings), node


def check(spark, rows):
    frame = spark.createDataFrame([(*r, 1, 1, "x", "y") for r in rows], SCHEMA)
    got = merkle.verify_copies(frame.repartition(5), FIELDS, "text", "received").collect()
    assert sorted(tuple(r)[:6] for r in got) == sorted(expected(rows))
    assert all(r["verified"] == (r["folded_root"] == r["root"]) for r in got)
    return {r["doc_id"]: r["verified"] for r in got}


def test_copies_match_a_plain_tree(spark):
    rows = [(i, "hot", f"text {i}", f"text {i}") for i in range(0, 60, 2)]
    rows += [(i, s, "é\n", "é\n") for i, s in enumerate([None, "", "ä", "z", "Z", None, "b"], 100)]
    rows += [(200, "b", None, None), (201, "b", "", ""), (202, "b", "a\nb", "ab"), (203, None, None, ""), (204, "b", "x" * 300_000, "x")]
    assert {i for i, verified in check(spark, rows).items() if not verified} == {202, 203, 204}


def test_repeated_rows_are_leaves_of_their_own(spark):
    check(spark, [(7, "a", "same", "same")] * 5 + [(7, "a", "other", "other"), (8, "a", "same", "same")])


def test_one_row_is_its_own_root(spark):
    assert check(spark, [(1, None, "alone", "alone")]) == {1: True}


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert merkle.verify_copies(empty, FIELDS, "text", "received").count() == 0


def test_other_columns_stay(spark):
    leaves = spark.createDataFrame([(1, "a", "00", 5), (2, "a", "11", 6)], "id long, source string, leaf string, place long")
    rows = merkle.build(leaves).select("id", "place", F.size("path").alias("levels")).collect()
    assert sorted(map(tuple, rows)) == [(1, 5, 1), (2, 6, 1)]
