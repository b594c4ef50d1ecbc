"""Sequence and graph operators against plain-Python versions on generated data."""

import random
from datetime import datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st

from commitlens.operators import activity as A
from commitlens.operators import identity as I
from tests.fixtures import commits_frame

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def make_rows(seed, n, names, spread_minutes):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        t = START + timedelta(minutes=rnd.randrange(spread_minutes))
        rows.append((f"c{i}", rnd.choice(names), f"{rnd.choice('ab')}@example.com", t.strftime("%Y-%m-%dT%H:%M:%SZ")))
    return rows


def python_sessions(rows, gap_minutes):
    by = {}
    for _, name, _, t in rows:
        if name is not None:
            by.setdefault(name, []).append(datetime.strptime(t, "%Y-%m-%dT%H:%M:%SZ"))
    out = set()
    for name, ts in by.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev > timedelta(minutes=gap_minutes):
                out.add((name, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.add((name, start, prev, n))
    return out


def python_gaps(rows):
    by = {}
    for _, name, _, t in rows:
        if name is not None:
            by.setdefault(name, []).append(datetime.strptime(t, "%Y-%m-%dT%H:%M:%SZ"))
    out = {}
    for name, ts in by.items():
        ts.sort()
        if len(ts) < 2:
            continue
        best = max(range(1, len(ts)), key=lambda i: ((ts[i] - ts[i - 1]).total_seconds(), -i))
        out[name] = (int((ts[best] - ts[best - 1]).total_seconds()), ts[best - 1])
    return out


@settings(max_examples=6, deadline=None)
@given(seed=st.integers(0, 10_000), gap=st.sampled_from([1, 30, 120, 600]))
def test_sessions_match_python(spark, seed, gap):
    rows = make_rows(seed, 120, ["Ann", "Ben", None, "Cy"], 60 * 24 * 5)
    got = {
        (r["committer_name"], r["session_start"].replace(tzinfo=None), r["session_end"].replace(tzinfo=None), r["num_commits"])
        for r in A.commit_sessions(commits_frame(spark, rows), gap).collect()
    }
    assert got == python_sessions(rows, gap)


@settings(max_examples=4, deadline=None)
@given(seed=st.integers(0, 10_000))
def test_gaps_match_python(spark, seed):
    rows = make_rows(seed, 80, ["Ann", "Ben", "Cy", "Di"], 60 * 24 * 9)
    got = {
        r["committer_name"]: (r["max_gap_seconds"], r["gap_start"].replace(tzinfo=None))
        for r in A.activity_gaps(commits_frame(spark, rows)).collect()
    }
    assert got == python_gaps(rows)


def test_gaps_of_names_that_never_rest(spark):
    bot = [(f"b{i}", "bot", "b@example.com", START + timedelta(minutes=7 * i + (i > 40) * 9)) for i in range(90)]
    hour = [(f"h{i}", "one hour", "h@example.com", START + timedelta(minutes=m)) for i, m in enumerate((1, 9, 30, 51))]
    rows = [(i, n, e, t.strftime("%Y-%m-%dT%H:%M:%SZ")) for i, n, e, t in bot + hour]
    rows.append(("x", "once", "x@example.com", "2024-01-01T00:00:00Z"))
    got = {r[0]: (r[1], r[2].replace(tzinfo=None)) for r in A.activity_gaps(commits_frame(spark, rows)).collect()}
    assert got == python_gaps(rows)
    assert got["bot"][0] == 16 * 60 and got["one hour"][0] == 21 * 60


def python_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    return {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


@settings(max_examples=5, deadline=None)
@given(seed=st.integers(0, 10_000), n_nodes=st.integers(2, 40), n_edges=st.integers(1, 60))
def test_connected_components_match_union_find(spark, seed, n_nodes, n_edges):
    rnd = random.Random(seed)
    edges = [(f"n{rnd.randrange(n_nodes):03d}", f"n{rnd.randrange(n_nodes):03d}") for _ in range(n_edges)]
    edges = [e for e in edges if e[0] != e[1]] or [("n000", "n001")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["component"] for r in I.connected_components(df).collect()}
    assert got == python_components(edges)


def test_long_chain_converges(spark):
    edges = [(f"n{i:04d}", f"n{i + 1:04d}") for i in range(300)]
    got = {r["node"]: r["component"] for r in I.connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert set(got.values()) == {"n0000"} and len(got) == 301


def test_sessions_with_equal_times_across_hour_buckets(spark):
    rows = [
        ("t1", "Ben", "b@example.com", "2024-01-04T11:57:00Z"),
        ("t2", "Ben", "b@example.com", "2024-01-04T13:34:00Z"),
        ("t3", "Ben", "b@example.com", "2024-01-04T13:34:00Z"),
        ("t4", "Ben", "b@example.com", "2024-01-04T13:34:00Z"),
    ]
    for gap in (1, 120):
        got = {
            (r["session_start"].replace(tzinfo=None), r["num_commits"])
            for r in A.commit_sessions(commits_frame(spark, rows).repartition(3), gap).collect()
        }
        expected = {(s, n) for _, s, _, n in python_sessions(rows, gap)}
        assert got == expected
