"""Request plans and the distributed page walk, against a fake service."""

import json
from datetime import datetime, timezone

from pyspark.sql import functions as F

from commitlens.schema import REPOS
from commitlens.sources import extract as X


def requests(spark):
    rows = [
        (1, "https://code.example.com/acme/tool", None, datetime(2025, 1, 1, 12, tzinfo=timezone.utc)),
        (2, "https://code.example.com/acme/tool.git", 7, datetime(2025, 1, 1, 12, tzinfo=timezone.utc)),
        (3, "https://CODE.example.com/acme/other/", 30, datetime(2025, 1, 1, 12, tzinfo=timezone.utc)),
    ]
    return spark.createDataFrame(rows, REPOS)


def test_request_plan(spark):
    got = {r["request_id"]: r for r in X.request_plan(requests(spark)).collect()}
    assert got[1]["endpoint"] == "https://api.code.example.com/repos/acme/tool/commits"
    assert got[2]["endpoint"] == "https://api.code.example.com/repos/acme/tool.git/commits"
    assert got[3]["endpoint"] == "https://CODE.example.com/acme/other//commits"
    assert got[1]["lookback_days"] == 180
    assert got[2]["since"].replace(tzinfo=None) == datetime(2024, 12, 25, 12)


def fake_service(endpoint, since, page_no):
    """Made-up responses: two pages for 'tool', a refusal on page 2 of 'other'."""
    if "acme/tool/" in endpoint or endpoint.endswith("acme/tool/commits"):
        body = json.dumps([{"sha": f"{page_no:040d}"}])
        return 200, body, (page_no + 1 if page_no < 2 else None)
    if page_no == 1:
        return 200, json.dumps([{"sha": "f" * 40}]), 2
    return 403, json.dumps({"message": "limit reached"}), None


def test_fetch_pages_walks_every_request(spark):
    pages = X.fetch_pages(X.request_plan(requests(spark)), fake_service, max_parallel=2)
    got = sorted((r["request_id"], r["page_no"], r["status"]) for r in pages.collect())
    assert got == [(1, 1, 200), (1, 2, 200), (2, 1, 200), (2, 2, 403), (3, 1, 200), (3, 2, 403)]
    assert pages.where(F.col("fetched_at").isNull()).count() == 0


def moody_service(endpoint, since, cursor):
    """Made-up responses behind cursors that can't be counted up."""
    assert since in ("2024-07-05T12:00:00Z", "2024-12-25T12:00:00Z", "2024-12-02T12:00:00Z")
    if endpoint.endswith(".git/commits"):
        raise TimeoutError("no answer")
    if "other" in endpoint:
        return 200, '{"message": "moved"}', "more"
    return {1: (200, "[]", "x9"), "x9": (200, '[{"sha": "a"}, {"sha": "a"}]', "b2"), "b2": (200, "[1]", None)}[cursor]


def test_walk_follows_opaque_markers_and_reports_failures(spark):
    pages = X.fetch_pages(X.request_plan(requests(spark)), moody_service, max_parallel=2)
    got = sorted((r["request_id"], r["page_no"], r["status"], r["body"]) for r in pages.collect())
    assert got == [
        (1, 1, 200, "[]"), (1, 2, 200, '[{"sha": "a"}, {"sha": "a"}]'), (1, 3, 200, "[1]"),
        (2, 1, 0, '{"message": "no answer"}'), (3, 1, 200, '{"message": "moved"}'),
    ]


def test_fetch_summary_reports_total(spark, sf001):
    from commitlens.plans import pages

    summary, obs = pages.fetch_summary_with_total(spark, sf001)
    rows = summary.collect()
    assert obs.get["total_commits"] == sum(r["num_commits"] for r in rows)
