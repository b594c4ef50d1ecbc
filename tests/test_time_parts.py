"""Weekday, hour and hour-block rules on hand-built commits."""

from pyspark.sql import functions as F

from commitlens.operators import contributors as C
from commitlens.operators import heatmap as H
from commitlens.operators import activity as A
from tests.fixtures import commits_frame


def by_id(df, *cols):
    return {r["commit_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_uneven_blocks_and_weekdays(spark):
    parts = by_id(H.commit_time_parts(commits_frame(spark)), "day", "hour", "hour_block")
    assert parts["c01"] == ("MON", 0, "00-03")
    assert parts["c02"] == ("MON", 3, "00-03")
    assert parts["c03"] == ("TUE", 4, "03-06")
    assert parts["c04"] == ("WED", 21, "18-21")
    assert parts["c05"] == ("MON", 22, "21-00")
    assert parts["c06"] == ("SUN", 22, "21-00")
    assert parts["c08"] == ("THU", 13, "12-15")
    assert parts["c10"] == ("FRI", 6, "03-06")


def test_session_time_zone_does_not_change_results(spark):
    before = sorted(H.commit_time_parts(commits_frame(spark)).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = sorted(H.commit_time_parts(commits_frame(spark)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_reporting_zone(spark):
    rows = [("k1", "Kim", "kim@example.com", "2024-01-07T23:00:00Z")]
    parts = by_id(H.commit_time_parts(commits_frame(spark, rows), "Asia/Kolkata"), "day", "hour", "hour_block")
    assert parts["k1"] == ("MON", 4, "03-06")


def test_every_hour_of_a_day(spark):
    rows = [(f"h{h:02d}", "Hal", "hal@example.com", f"2024-03-05T{h:02d}:15:00Z") for h in range(24)]
    counts = {r["hour_block"]: r["num_commits"] for r in H.heatmap_counts(commits_frame(spark, rows)).collect()}
    assert [counts[b] for b in sorted(counts)] == [4, 3, 3, 3, 3, 3, 3, 2]
    even = {r["hour_block"]: r["num_commits"] for r in H.even_block_heatmap(commits_frame(spark, rows)).collect()}
    assert set(even.values()) == {3}


def test_sparse_heatmap_matrix(spark):
    rows = {r["day"]: r.asDict() for r in H.heatmap_matrix(commits_frame(spark)).collect()}
    assert set(rows) == {"MON", "TUE", "WED", "THU", "FRI", "SUN"}
    assert rows["MON"]["h00_03"] == 2 and rows["MON"]["h21_00"] == 1 and rows["MON"]["h03_06"] is None
    total = sum(v for r in rows.values() for k, v in r.items() if k != "day" and v is not None)
    assert total == 11


def test_counts_spans_and_ties(spark):
    df = commits_frame(spark)
    counts = {r["committer_name"]: r["num_counts"] for r in C.commits_per_committer(df).collect()}
    assert counts == {"Ada": 4, "Bo": 2, "Žofie": 2, "ada": 1}
    assert [r["committer_name"] for r in C.top_committers(df, 2).collect()] == ["Ada", "Bo"]
    spans = {r["committer_name"]: r["streak_seconds"] for r in C.activity_spans(df).collect()}
    assert spans == {"Bo": 7_777_800, "Ada": 251_999, "Žofie": 90_000, "ada": 0}
    assert C.longest_span(df).collect()[0]["committer_name"] == "Bo"


def test_span_across_clock_change_is_absolute(spark):
    rows = [("d1", "Dee", "d@example.com", "2024-03-30T12:00:00Z"), ("d2", "Dee", "d@example.com", "2024-03-31T12:00:00Z")]
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        spans = C.activity_spans(commits_frame(spark, rows)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert spans[0]["streak_seconds"] == 86_400


def test_day_runs(spark):
    runs = {r["committer_name"]: r["run_days"] for r in A.longest_day_run(commits_frame(spark)).collect()}
    assert runs == {"Ada": 3, "Žofie": 2, "Bo": 1, "ada": 1}


def test_empty_input_keeps_schemas(spark):
    empty = commits_frame(spark).where(F.lit(False))
    assert C.top_committers(empty).collect() == []
    assert H.heatmap_matrix(empty).columns[0] == "day"
    assert H.heatmap_matrix(empty).collect() == []
    assert A.commit_sessions(empty).collect() == []


def test_data_derived_clocks_ignore_the_python_time_zone(spark, sf001):
    import os
    import time

    from commitlens.plans import analysis, ingest
    from commitlens.sources.tables import read_table

    def run():
        pages = read_table(spark, sf001, "api_pages")
        return (
            analysis.commits_in_lookback(spark, sf001).count(),
            analysis.inactive_committers(spark, sf001).count(),
            ingest.default_page_clock(pages),
        )

    expected = run()
    old = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    try:
        assert run() == expected
    finally:
        if old is None:
            del os.environ["TZ"]
        else:
            os.environ["TZ"] = old
        time.tzset()
