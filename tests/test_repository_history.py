"""Delays, forks, retention and the audit of loads, on hand-made rows."""

import json
import random
from datetime import datetime, timezone

from pyspark.sql import functions as F

from commitlens.operators import contributors as C
from commitlens.operators.audit import audit_commits
from commitlens.operators.ranks import exact_quantiles
from commitlens.schema import API_PAGES, RAW_COMMITS, REPOS
from tests.fixtures import commits_frame


def raw_frame(spark, rows):
    """Rows of repository, sha, author date and committer date."""
    people = [({"date": a} if a else None, {"date": c} if c else None) for _, _, a, c in rows]
    data = [(1, repo, sha, "n", "u", {"author": a, "committer": c}, None, None) for (repo, sha, *_), (a, c) in zip(rows, people)]
    return spark.createDataFrame(data, RAW_COMMITS)


def test_quantiles_equal_those_of_sorted_lists(spark):
    rnd = random.Random(1)
    groups = {
        "hot": [rnd.choice([rnd.randrange(-5, 5), rnd.randrange(-(10**11), 10**11)]) for _ in range(3000)],
        "same": [7] * 500, "one": [-3], "two": [1, 2], None: [5, -5, 0],
    }
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() if k for v in values], "k string, v bigint")
    got = {r["k"]: tuple(r)[1:] for r in exact_quantiles(rows, "k", "v", {"least": (0, 1), "mid": (1, 2), "p90": (9, 10), "last": (1, 1)}).collect()}
    for key, values in groups.items():
        if key:
            n, ordered = len(values), sorted(values)
            assert got[key][0] == n
            assert got[key][2:] == (ordered[-(-n // 2) - 1], ordered[-(-9 * n // 10) - 1], ordered[-1])


def test_retention(spark):
    days = {"ann": ["2023-12-31T23:59:59Z", "2024-01-01T00:00:00Z", "2024-03-05T00:00:00Z"], "Ann": ["2023-12-01T00:00:00Z"] * 2,
            "bo": ["2024-03-31T23:30:00-01:00"], None: ["2020-01-01T00:00:00Z"]}
    rows = [(f"{name}{i}", name, "e@example.com", day) for name, dates in days.items() for i, day in enumerate(dates)]
    got = {tuple(r) for r in C.committer_retention(commits_frame(spark, rows)).collect()}
    assert got == {("2023-12", 0, 2, 2, 1.0), ("2023-12", 1, 2, 1, 0.5), ("2023-12", 3, 2, 1, 0.5), ("2024-04", 0, 1, 1, 1.0)}


def test_audit_gives_the_first_reason(spark):
    def commit(sha, date="2024-12-31T00:00:00Z", email="e@example.com", author=True):
        return {"sha": sha, "commit": {"author": {"name": None, "email": email, "date": date} if author else None}}

    noon = datetime(2025, 1, 1, 12, tzinfo=timezone.utc)
    repos = spark.createDataFrame([(1, "u", 30, noon), (2, "u", None, noon), (3, "u", None, noon)], REPOS)
    old = "2024-11-01T00:00:00Z"
    bodies = [
        (1, 1, 200, [commit("stored", "junk"), commit("lost"), commit("old", old), commit("bad", author=False), commit(None), 5]),
        (1, 2, 200, [commit("old", old), commit("mixed", old), commit("mixed", "2024"), commit("bad", email=None), commit("x" * 101), commit("cut" + " " * 100)]),
        (1, 2, 200, [commit("mixed", old), commit("late", old), commit("late", "2024-12-02T13:00:00+01:00")]),
        (2, 1, 200, [commit("lost"), commit("stored"), commit("old", old)]), (2, 2, 404, {"message": "gone"}),
        (3, 1, 200, []), (9, 1, 200, [commit("unknown")]),
    ]
    pages = spark.createDataFrame([(r, "u", p, s, json.dumps(b), noon) for r, p, s, b in bodies], API_PAGES)
    commits = commits_frame(spark, [("stored", "n", "e", old), ("STORED", "n", "e", old), ("lost ", "n", "e", old)])
    got = {(r["request_id"], r["commit_id"]): r["state"] for r in audit_commits(repos, pages, commits).collect()}
    assert got == {
        (1, "stored"): "stored", (1, "lost"): "missing", (1, "old"): "too_old", (1, "bad"): "invalid", (1, "mixed"): "too_old",
        (1, "x" * 101): "invalid", (1, "cut" + " " * 100): "missing", (1, "late"): "missing",
        (2, "lost"): "failed_request", (2, "stored"): "stored", (2, "old"): "failed_request",
    }
    assert audit_commits(repos, pages.where(F.lit(False)), commits).count() == 0


def test_audit_of_null_and_repeated_rows(spark):
    noon = datetime(2025, 1, 1, 12, tzinfo=timezone.utc)
    author = {"name": "n", "email": "e@example.com", "date": "2024-11-01T00:00:00Z"}
    body = json.dumps([{"sha": "a", "commit": {"author": author}}, None])
    repos = spark.createDataFrame([(1, "u", 30, noon), (1, "u", 90, noon), (2, "u", 30, noon), (3, "u", 90, noon), (4, "u", 90, None), (None, "u", 90, noon)], REPOS)
    pages = [(1, 200, body), (1, 200, body), (2, 200, body), (2, 200, None), (3, 200, body), (3, None, body), (4, 200, body), (4, 200, "[]"), (None, 200, body)]
    pages = spark.createDataFrame([(r, "u", 1, s, b, noon) for r, s, b in pages], API_PAGES)
    got = sorted(tuple(r) for r in audit_commits(repos, pages, commits_frame(spark)).collect())
    assert got == [(1, "a", "missing"), (2, "a", "failed_request"), (3, "a", "failed_request"), (4, "a", "too_old")]
