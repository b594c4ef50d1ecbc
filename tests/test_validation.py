"""Record validation, copy choice and the staged load (all rows made up)."""

import tempfile
from datetime import datetime, timezone

from pyspark.sql import functions as F

from commitlens.operators import validation as V
from commitlens.plans import ingest as G
from commitlens.plans import store as S
from tests.fixtures import records_frame


def reasons(spark, rows):
    df = V.with_validation(records_frame(spark, rows).withColumnRenamed("committer_date", "date_text"))
    return {r["commit_id"]: r["reason"] for r in df.collect()}


def test_first_failing_reason(spark):
    z100 = "Ž" * 100
    rows = [
        (1, None, "n", "e@example.com", "2024-01-01T00:00:00Z"),
        (1, "a", "n", None, None),
        (1, "b", "n", "e@example.com", None),
        (1, "c", "n", "e@example.com", "junk"),
        (1, "d", "n", "e@example.com", "2024"),
        (1, "e", "n", "e@example.com", "2024-02-30T10:00:00Z"),
        (1, "x" * 101, "n", "e@example.com", "2024-01-01T00:00:00Z"),
        (1, "g", "n" * 101, "e@example.com", "2024-01-01T00:00:00Z"),
        (1, "h", "n", "e" * 101, "2024-01-01T00:00:00Z"),
        (1, "i", z100, "e@example.com", "2024-01-01T00:00:00Z"),
        (1, "j", "n" * 100 + "  ", "", "2024-01-01T00:00:00.123+05:30"),
        (1, "k", None, "e@example.com", "2024-02-29T10:00:00-08:00"),
    ]
    got = reasons(spark, rows)
    assert got[None] == "missing_id"
    assert got["a"] == "missing_email"
    assert got["b"] == "missing_date"
    assert got["c"] == got["d"] == got["e"] == "bad_date"
    assert got["x" * 101] == "long_id"
    assert got["g"] == "long_name"
    assert got["h"] == "long_email"
    assert got["i"] is None and got["j"] is None and got["k"] is None


def test_name_with_trailing_spaces_is_cut(spark):
    rows = [(1, "j", "n" * 100 + "  ", "e@example.com", "2024-01-01T00:00:00Z")]
    acc = V.accepted(V.with_validation(records_frame(spark, rows).withColumnRenamed("committer_date", "date_text")))
    assert acc.collect()[0]["committer_name"] == "n" * 100


def test_copy_choice_prefers_lowest_date_then_email_then_null_name(spark):
    rows = [
        (1, "a", "Zed", "b@example.com", "2024-01-02T00:00:00Z"),
        (1, "a", "Amy", "b@example.com", "2024-01-01T00:00:00Z"),
        (1, "a", None, "b@example.com", "2024-01-01T00:00:00Z"),
        (1, "a", "Amy", "a@example.com", "2024-01-01T00:00:00Z"),
        (2, "b", "Late", "a@example.com", "2023-01-01T00:00:00Z"),
        (1, "b", "Early", "z@example.com", "2024-01-01T00:00:00Z"),
    ]
    stored = records_frame(spark, []).select(F.col("commit_id"))
    new = G.batch_new_rows(records_frame(spark, rows), stored, "2024-06-01T00:00:00Z")
    got = {r["commit_id"]: (r["batch_id"], r["committer_name"], r["committer_email"]) for r in new.collect()}
    assert got["a"] == (1, "Amy", "a@example.com")
    assert got["b"] == (1, "Early", "z@example.com")
    pick = V.choose_copies(V.accepted(V.with_validation(records_frame(spark, rows[1:3]).withColumnRenamed("committer_date", "date_text"))))
    assert pick.collect()[0]["committer_name"] is None


def test_second_load_adds_nothing_and_keeps_created_at(spark):
    rows = [
        (1, "c1", "Ada", "ada@example.com", "2024-01-01T00:00:00Z"),
        (1, "c1", "Ada", "ada@example.com", "2024-01-01T00:00:00Z"),
        (1, "c2", "Bo", "bo@example.com", "2024-01-02T00:00:00Z"),
        (2, "c3", None, "anon@example.com", "2024-01-03T00:00:00Z"),
        (2, "c4", "Bad", None, "2024-01-03T00:00:00Z"),
    ]
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    first = datetime(2024, 6, 1, tzinfo=timezone.utc)
    G.load_records(spark, records_frame(spark, rows), path, first)
    G.load_records(spark, records_frame(spark, rows), path, datetime(2024, 7, 1, tzinfo=timezone.utc))
    table = S.read_store(spark, path).collect()
    assert sorted(r["commit_id"] for r in table) == ["c1", "c2", "c3"]
    assert {r["created_at"] for r in table} == {datetime(2024, 6, 1)}
    quarantine = spark.read.parquet(G.load_folder(path, first, "records", records_frame(spark, rows)) + "/quarantine").collect()
    assert [(r["commit_id"], r["reason"]) for r in quarantine] == [("c4", "missing_email")]
    repeated = spark.read.parquet(G.load_folder(path, first, "records", records_frame(spark, rows)) + "/repeated_ids").collect()
    assert [(r["commit_id"], r["copies"]) for r in repeated] == [("c1", 2)]


def test_create_table_if_absent_keeps_rows(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    S.create_commits_table(spark, path)
    assert S.read_store(spark, path).count() == 0
    G.load_records(spark, records_frame(spark, [(1, "c1", "A", "a@example.com", "2024-01-01T00:00:00Z")]), path, "2024-06-01T00:00:00Z")
    S.create_commits_table(spark, path)
    assert S.read_store(spark, path).count() == 1
