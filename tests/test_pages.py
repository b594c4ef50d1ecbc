"""Page decoding and page ingest on hand-built service responses.

All repositories, people and responses here are made up for the test; the
refused and truncated bodies are deliberately broken."""

import json
import tempfile
from datetime import datetime, timedelta, timezone

from commitlens.plans import ingest as G
from commitlens.plans import store as S
from commitlens.schema import API_PAGES, REPOS
from commitlens.sources import pages as P

T0 = datetime(2025, 1, 1, 12, tzinfo=timezone.utc)


def commit(sha, day=1, name="Ada", email="ada@example.com"):
    date = (T0 - timedelta(days=day)).strftime("%Y-%m-%dT%H:%M:%SZ")
    return {"sha": sha, "commit": {"author": {"name": name, "email": email, "date": date}}}


def shas(prefix, n):
    return [f"{prefix}{i:039d}" for i in range(n)]


def build(spark):
    big = shas("a", 224)
    rows = [
        (1, "https://code.example.com/o/big", 1, 200, json.dumps([commit(s) for s in big[:100]])),
        (1, "https://code.example.com/o/big", 2, 200, json.dumps([commit(s) for s in big[100:200]])),
        (1, "https://code.example.com/o/big", 3, 200, json.dumps([commit(s) for s in big[200:]])),
        (2, "https://code.example.com/o/empty", 1, 200, "[]"),
        (3, "https://code.example.com/o/refused", 1, 200, json.dumps([commit("b" * 40)])),
        (3, "https://code.example.com/o/refused", 2, 403, json.dumps({"message": "limit reached"})),
        (4, "https://code.example.com/o/cut", 1, 200, '[{"sha":'),
        (5, "https://code.example.com/o/overlap", 1, 200, json.dumps([commit("c" * 40), commit("d" * 40)])),
        (5, "https://code.example.com/o/overlap", 2, 200, json.dumps([commit("d" * 40), commit("e" * 40, day=400)])),
        (6, "https://code.example.com/o/gone", 1, 502, "<html>bad gateway</html>"),
    ]
    pages = spark.createDataFrame([r + (T0 + timedelta(minutes=i),) for i, r in enumerate(rows)], API_PAGES)
    repos = spark.createDataFrame(
        [(i, f"https://code.example.com/o/{n}", 180, T0) for i, n in
         [(1, "big"), (2, "empty"), (3, "refused"), (4, "cut"), (5, "overlap"), (6, "gone")]],
        REPOS,
    )
    return repos, pages


def test_decode_and_failures(spark):
    repos, pages = build(spark)
    decoded = P.decode_pages(pages)
    per_request = {r["request_id"]: r["count"] for r in decoded.groupBy("request_id").count().collect()}
    assert per_request[1] == 224 and 2 not in per_request and per_request[5] == 4
    failed = {(r["request_id"], r["status"], r["message"]) for r in P.failed_pages(pages).collect()}
    assert failed == {(3, 403, "limit reached"), (4, 200, None), (6, 502, None)}
    overlap = [(r["sha"], r["num_pages"]) for r in P.page_overlap_report(pages).collect()]
    assert overlap == [("d" * 40, 2)]


def test_ingest_loads_only_good_requests_once(spark):
    repos, pages = build(spark)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    appended = G.ingest_pages(spark, repos, pages, path, T0)
    ids = sorted(r["commit_id"] for r in appended.collect())
    # 224 from the paged repository, c and d once; e is older than the lookback.
    assert ids == sorted(shas("a", 224) + ["c" * 40, "d" * 40])
    assert S.read_store(spark, path).count() == 226
    again = G.ingest_pages(spark, repos, pages, path, T0 + timedelta(hours=1))
    assert again.count() == 0 and S.read_store(spark, path).count() == 226
    work = G.load_folder(path, T0, "pages", repos, pages)
    failed = {r["request_id"] for r in spark.read.parquet(f"{work}/failed_requests").collect()}
    assert failed == {3, 4, 6}
    fetched = {r["request_id"]: (r["num_pages"], r["num_commits"], r["failed"]) for r in spark.read.parquet(f"{work}/fetched_per_request").collect()}
    assert fetched[1] == (3, 224, False) and fetched[2] == (1, 0, False) and fetched[3] == (2, 1, True)
    assert spark.read.parquet(f"{work}/fetched_total").first()["total_commits"] == 224 + 1 + 3
