"""Plan shape: scans read only needed columns, analyses stay in the JVM,
filters reach the scan, and results do not depend on partitioning."""

from pyspark.sql import functions as F

from commitlens.operators import contributors as C
from commitlens.operators import heatmap as H
from commitlens.plans import analysis
from commitlens.sources.tables import read_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_committers_reads_one_column(spark, sf001):
    plan = plan_text(analysis.top_committers(spark, sf001))
    assert "ReadSchema: struct<committer_name:string>" in plan
    assert "TakeOrderedAndProject" in plan


def test_heatmap_has_no_python_and_prunes(spark, sf001):
    plan = plan_text(analysis.heatmap_counts(spark, sf001))
    assert "ReadSchema: struct<committer_date:timestamp>" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_lookback_filter_is_pushed_to_the_scan(spark, sf001):
    plan = plan_text(analysis.commits_in_lookback(spark, sf001))
    assert "PushedFilters: [IsNotNull(committer_date), GreaterThanOrEqual(committer_date" in plan


def test_partitioning_does_not_change_answers(spark, sf001):
    commits = read_table(spark, sf001, "commits")
    shuffled = commits.repartition(13, F.rand(seed=1))
    for op in (C.commits_per_committer, C.activity_spans, H.heatmap_counts):
        assert sorted(op(commits).collect()) == sorted(op(shuffled).collect())


def test_heatmap_cells_sum_to_rows(spark, sf001):
    commits = read_table(spark, sf001, "commits")
    total = H.heatmap_counts(commits).agg(F.sum("num_commits")).first()[0]
    named = C.commits_per_committer(commits).agg(F.sum("num_counts")).first()[0]
    assert total == commits.count()
    assert named == commits.where(F.col("committer_name").isNotNull()).count()


def test_activity_report_agrees_with_the_separate_answers(spark, sf001):
    from commitlens.operators import heatmap as HM

    commits = read_table(spark, sf001, "commits")
    report = HM.activity_report(commits, 5).collect()
    top = [(r["committer_name"], r["value"]) for r in report if r["section"] == "top_committers"]
    assert top == [(r["committer_name"], r["num_counts"]) for r in C.top_committers(commits, 5).collect()]
    span = [(r["committer_name"], r["value"]) for r in report if r["section"] == "longest_span"]
    assert span == [(r["committer_name"], r["streak_seconds"]) for r in C.longest_span(commits).collect()]
    heat = [(r["day"], r["hour_block"], r["value"]) for r in report if r["section"] == "heatmap"]
    assert heat == [(r["day"], r["hour_block"], r["num_commits"]) for r in H.heatmap_counts(commits).collect()]


def test_page_ingest_never_shuffles_raw_bodies(spark, sf001):
    from commitlens.plans import ingest as G

    repos, pages = read_table(spark, sf001, "repos"), read_table(spark, sf001, "api_pages")
    stored = read_table(spark, sf001, "commits")
    plan = plan_text(G.ingest_new_rows(repos, pages, stored, "2025-01-02T00:00:00Z"))
    for exchange in plan.split("Exchange")[1:]:
        assert "body" not in exchange.split("\n")[0]


def test_lookback_prunes_months_of_a_partitioned_table(spark, sf001):
    import tempfile

    from commitlens.plans import store as S

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    S.write_partitioned_copy(read_table(spark, sf001, "commits"), f"{folder}/commits.parquet")
    df = analysis.commits_in_lookback(spark, folder)
    plan = plan_text(df)
    assert "PartitionFilters: [isnotnull(commit_month" in plan and "commit_month#" in plan
    assert df.count() == analysis.commits_in_lookback(spark, sf001).count()


def test_audit_checks_each_page_once_not_once_per_commit(spark, sf001, monkeypatch):
    from commitlens.operators import audit

    plans = []
    stored = audit.stored
    monkeypatch.setattr(audit, "stored", lambda df, label: plans.append(plan_text(df)) or stored(df, label))
    audit.audit_commits(*[read_table(spark, sf001, name) for name in ("repos", "api_pages", "commits")])
    per_commit, per_page = plans[0].split("Generate", 1)
    assert "lengthOfJsonArray" in per_page and "lengthOfJsonArray" not in per_commit


def test_message_kinds_shuffle_only_the_start_of_messages(spark, sf001):
    from commitlens.plans import raw

    before_first_exchange = plan_text(raw.commit_message_kinds(spark, sf001)).rsplit("Exchange", 1)[1]
    assert "substring(" in before_first_exchange.split("Aggregate", 1)[1]
