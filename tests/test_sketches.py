"""Approximate answers stay within their stated bounds of the exact ones."""

import math

from commitlens.plans import analysis, raw
from tests.compare import duckdb_rows

RAW_AUTHORS = """
WITH r AS (SELECT repo_url, sha, "commit".author.name AS n, "commit".author.email AS e,
                  TRY_CAST("commit".author.date AS TIMESTAMPTZ) AS d
           FROM raw_commits WHERE "commit".author IS NOT NULL),
rc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY repo_url, sha ORDER BY d, e, n NULLS FIRST) AS rn
                      FROM r WHERE d IS NOT NULL) WHERE rn = 1)
SELECT repo_url, count(DISTINCT n) FROM rc GROUP BY 1
"""


def test_distinct_authors_per_repo_within_five_percent(spark, sf001):
    exact = dict(duckdb_rows(sf001, RAW_AUTHORS)[1])
    approx = {r["repo_url"]: r["approx_authors"] for r in raw.approx_distinct_committers(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for repo, n in exact.items():
        assert abs(approx[repo] - n) <= 0.05 * n


def test_distinct_shas_within_two_percent(spark, sf001):
    exact = duckdb_rows(sf001, "SELECT count(DISTINCT sha) FROM raw_commits")[1][0][0]
    approx = raw.approx_distinct_commits(spark, sf001).collect()[0]["approx_commits"]
    assert abs(approx - exact) <= 0.02 * exact


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    counts = sorted(v for (v,) in duckdb_rows(
        sf001, "SELECT count(*) FROM commits WHERE committer_name IS NOT NULL GROUP BY committer_name")[1])
    n = len(counts)
    for row in analysis.approx_commit_quantiles(spark, sf001).collect():
        rank = math.ceil(row["quantile"] * n)
        lo, hi = max(1, rank - math.floor(0.01 * n)), min(n, rank + math.floor(0.01 * n))
        assert counts[lo - 1] <= row["value"] <= counts[hi - 1]


def test_heavy_committers_bounds(spark, sf001):
    _, rows = duckdb_rows(sf001, "SELECT committer_name, count(*) FROM commits WHERE committer_name IS NOT NULL GROUP BY 1")
    total = sum(c for _, c in rows)
    got = {r["committer_name"]: r["approx_share"] for r in analysis.approx_heavy_committers(spark, sf001).collect()}
    for name, c in rows:
        if c > 0.01 * total:
            assert abs(got[name] - c / total) <= 0.001
        if c < 0.009 * total:
            assert name not in got
