"""Kept monthly summaries and the lookup of single commits."""

import glob

from pyspark.sql import functions as F

from commitlens.plans import lookup, summaries
from commitlens.plans import store as S
from tests.fixtures import EDGE_COMMITS, commits_frame


def counted(df, *keys):
    return {tuple(r[k] for k in keys): r["num_commits"] for r in df.collect()}


def test_refresh_counts_only_touched_months(spark, tmp_path):
    store, kept, full = (str(tmp_path / n) for n in ("store", "kept", "full"))
    S.write_partitioned_copy(commits_frame(spark), store)
    summaries.build_summaries(spark, store, kept)
    assert {r["last_batch_id"] for r in summaries.monthly_heatmap(spark, kept).collect()} == {None}

    # A commit for an old month, one without a name, and one for a new month.
    late = [("n1", "Ada", "a@example.com", "2023-12-01T06:30:00Z"), ("n2", None, "a@example.com", "2024-01-01T00:00:00Z")]
    rows = commits_frame(spark, late + [("n3", "Cy", "c@example.com", "2025-07-01T23:59:59Z")])
    appended = rows.withColumn("batch_id", F.substring("commit_id", 2, 1).cast("long"))
    S.append_commits(appended, store)
    for _ in range(2):
        assert summaries.refresh_summaries(spark, store, kept, appended) == ["2023-12", "2024-01", "2025-07"]
        summary = summaries.monthly_heatmap(spark, kept)
        batches = {r["commit_month"]: r["last_batch_id"] for r in summary.collect()}
        assert {m: b for m, b in batches.items() if b} == {"2023-12": 1, "2024-01": 2, "2025-07": 3}
        assert sum(r["num_commits"] for r in summary.collect()) == len(EDGE_COMMITS) + 3
        assert set(batches) > {"2024-02", "2024-03", "2024-05"}
    refreshed = spark.read.parquet(f"{kept}/version=00000002/heatmap")
    assert {r[0] for r in refreshed.select("commit_month").distinct().collect()} == {"2023-12", "2024-01", "2025-07"}

    summaries.build_summaries(spark, store, full)
    keys = ("commit_month", "day", "hour_block")
    assert counted(summaries.monthly_heatmap(spark, kept), *keys) == counted(summaries.monthly_heatmap(spark, full), *keys)
    names = counted(summaries.monthly_names(spark, kept), "commit_month", "committer_name")
    assert names == counted(summaries.monthly_names(spark, full), "commit_month", "committer_name")
    assert names["2023-12", "Ada"] == 1 and names["2024-01", "Ada"] == 4


def test_a_refresh_that_stopped_midway_changes_nothing(spark, tmp_path):
    store, kept = str(tmp_path / "store"), str(tmp_path / "kept")
    S.write_partitioned_copy(commits_frame(spark), store)
    summaries.build_summaries(spark, store, kept)
    before = counted(summaries.monthly_heatmap(spark, kept), "commit_month", "day", "hour_block")
    # What a stopped run leaves: counts without the list of months.
    spark.read.parquet(f"{kept}/version=00000001/heatmap").withColumn("num_commits", F.lit(9).cast("long")).write.parquet(
        f"{kept}/version=00000002/heatmap"
    )
    assert counted(summaries.monthly_heatmap(spark, kept), "commit_month", "day", "hour_block") == before
    none = commits_frame(spark).withColumn("batch_id", F.lit(1).cast("long")).where("false")
    assert summaries.refresh_summaries(spark, store, kept, none) == []
    summaries.refresh_summaries(spark, store, kept, commits_frame(spark).withColumn("batch_id", F.lit(1).cast("long")))
    assert counted(summaries.monthly_heatmap(spark, kept), "commit_month", "day", "hour_block") == before


def test_lookup_reads_only_files_that_may_hold_an_id(spark, tmp_path):
    table = str(tmp_path / "by-id")
    lookup.write_lookup_table(commits_frame(spark), table, buckets=8)
    bucket = {r[0]: r[1] for r in commits_frame(spark).select("commit_id", lookup._bucket(8)).collect()}
    # Files of all other folders are deliberately spoilt: reading one would fail.
    for path in glob.glob(f"{table}/buckets=8/bucket=*/*.parquet"):
        if f"/bucket={bucket['c10']}/" not in path:
            with open(path, "wb") as file:
                file.write(b"spoilt for this test")
    wanted = spark.createDataFrame([("c10",), ("c10",), (None,)], "commit_id string")
    (row,) = lookup.find_commits(wanted, table).collect()
    assert (row["commit_id"], row["stored"], row["committer_name"], row["committer_email"]) == ("c10", True, None, "anon@example.com")


def test_lookup_compares_ids_exactly(spark, tmp_path):
    table, empty = str(tmp_path / "by-id"), str(tmp_path / "empty")
    lookup.write_lookup_table(commits_frame(spark), table)
    got = lookup.lookup_commits(spark, "", ["c01", "C01", " c01", "c01", ""], table).collect()
    assert {r["commit_id"]: r["stored"] for r in got} == {"c01": True, "C01": False, " c01": False, "": False}
    assert all(r["committer_email"] is None for r in got if not r["stored"]) and len(got) == 4
    assert lookup.lookup_commits(spark, "", [], table).count() == 0
    lookup.write_lookup_table(commits_frame(spark).where("false"), empty)
    assert [r["stored"] for r in lookup.lookup_commits(spark, "", ["c01"], empty).collect()] == [False]
