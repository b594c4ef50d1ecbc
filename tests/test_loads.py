"""Loads never drop each other's rows, whatever their order, clock or stopping point.

All commits and service responses are made up for the tests.
"""

import json
import os
import shutil
import tempfile
from datetime import datetime, timezone

import pytest

from commitlens.plans import ingest as G
from commitlens.plans import store as S
from commitlens.schema import API_PAGES, REPOS
from commitlens.sources import extract as X
from commitlens.sources import pages as P
from tests.fixtures import records_frame

NOW = datetime(2025, 1, 1, 12, tzinfo=timezone.utc)


def folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def commit(sha, name="Ada"):
    author = {"name": name, "email": "ada@example.com", "date": "2024-12-30T10:00:00Z"}
    return {"sha": sha, "commit": {"author": author, "message": "m"}}


def page(request, number, shas, status=200, body=None):
    return (request, "https://code.example.com/a/b", number, status, body or json.dumps([commit(s) for s in shas]), NOW)


def many(prefix, n):
    return [f"{prefix}{i:03d}" for i in range(n)]


@pytest.fixture(scope="module")
def repos(spark):
    rows = [(i, "https://code.example.com/a/b", None, NOW) for i in range(1, 6)]
    return spark.createDataFrame(rows, REPOS)


def pages_frame(spark, rows):
    return spark.createDataFrame(rows, API_PAGES)


def test_default_clock_after_an_empty_load(spark):
    store = folder() + "/store"
    record = lambda i: (1, f"c{i}", "Ada", "ada@example.com", "2024-01-01T00:00:00Z")
    for rows in ([record(1)], [record(1), record(1)], [record(2), record(3)]):
        G.load_records(spark, records_frame(spark, rows), store)
    assert S.read_store(spark, store).count() == 3


def test_different_loads_with_one_clock(spark, repos):
    store = folder() + "/store"
    G.ingest_pages(spark, repos, pages_frame(spark, [page(1, 1, many("a", 20))]), store, NOW)
    G.ingest_pages(spark, repos, pages_frame(spark, [page(2, 1, many("b", 100))]), store, NOW)
    assert S.read_store(spark, store).count() == 120
    G.load_records(spark, records_frame(spark, [(1, "c1", "A", "a@example.com", "2024-01-01T00:00:00Z")]), store, NOW)
    assert S.read_store(spark, store).count() == 121


def test_restart_ignores_a_half_committed_stage(spark, repos):
    store, pages = folder() + "/store", pages_frame(spark, [page(1, 1, many("a", 100))])
    work = G.load_folder(store, NOW, "pages", repos, pages)
    other = folder() + "/store"
    staged = G.stage_pages(spark, repos, pages, other, NOW).repartition(4)
    staged.write.parquet(folder_ := folder() + "/rows")
    os.makedirs(f"{work}/staged/attempt=0")
    part = sorted(f for f in os.listdir(folder_) if f.startswith("part-"))[0]
    shutil.copy(f"{folder_}/{part}", f"{work}/staged/attempt=0/{part}")
    G.ingest_pages(spark, repos, pages, store, NOW)
    assert S.read_store(spark, store).count() == 100


def test_odd_page_bodies(spark, repos):
    mixed = json.dumps([commit("a1"), 5, commit("a2")])
    pages = pages_frame(spark, [page(1, 1, [], body=mixed), page(2, 1, [], body='[{"sha":"x"}] <html>'), page(3, 1, [], body="[] []")])
    decoded = [(r["request_id"], r["commit_id"]) for r in P.decode_pages(pages).collect()]
    assert sorted(decoded, key=str) == [(1, "a1"), (1, "a2"), (1, None)]
    assert {r["request_id"] for r in P.failed_pages(pages).collect()} == {2, 3}
    assert {r["commit_id"] for r in G.ingest_pages(spark, repos, pages, folder() + "/store", NOW).collect()} == {"a1", "a2"}


def test_walk_follows_markers_and_reports_errors(spark, repos):
    def service(endpoint, since, marker):
        assert since == "2024-07-05T12:00:00Z"
        if marker == 1:
            return 200, "[]", "cursor-b"
        if marker == "cursor-b":
            return 200, "[]", "cursor-c"
        raise TimeoutError("no answer")

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        got = X.fetch_pages(X.request_plan(repos.limit(1)), service, 1).orderBy("page_no").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [(r["page_no"], r["status"]) for r in got] == [(1, 200), (2, 200), (3, 0)]
    assert "no answer" in got[2]["body"]
