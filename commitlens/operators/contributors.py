"""Who commits: counts, spans, rankings and identity checks per committer name.

Names compare exactly (case, spaces and Unicode form matter) and null names
are left out of every per-name result.  All grouping runs as hash aggregation
with a map-side partial step, so a very active name (a bot writing a large
share of all commits) costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitlens.functions.dates import local_date, week_start
from commitlens.functions.timeparts import time_parts
from commitlens.functions.text import email_domain, normalize_name


def named(commits: DataFrame) -> DataFrame:
    """Rows whose committer name is known."""
    return commits.where(F.col("committer_name").isNotNull())


def span_seconds(first, last):
    """Whole seconds of absolute time from ``first`` to ``last`` (floor)."""
    return F.floor((F.unix_micros(last) - F.unix_micros(first)) / 1_000_000).cast("bigint")


def commits_per_committer(commits: DataFrame) -> DataFrame:
    """committer_name, num_counts: rows per non-null name."""
    return named(commits).groupBy("committer_name").agg(F.count(F.lit(1)).alias("num_counts"))


def top_committers(commits: DataFrame, k: int = 5) -> DataFrame:
    """The k names with the most commits; ties go to the smaller name."""
    return (
        commits_per_committer(commits)
        .orderBy(F.desc("num_counts"), F.asc("committer_name"))
        .limit(k)
    )


def activity_spans(commits: DataFrame) -> DataFrame:
    """First and last commit per name and the whole seconds between them."""
    spans = named(commits).groupBy("committer_name").agg(
        F.min("committer_date").alias("first_commit"), F.max("committer_date").alias("last_commit")
    )
    return spans.withColumn("streak_seconds", span_seconds(F.col("first_commit"), F.col("last_commit")))


def longest_span(commits: DataFrame) -> DataFrame:
    """The name with the longest first-to-last span (the "streak")."""
    return (
        activity_spans(commits)
        .orderBy(F.desc("streak_seconds"), F.asc("committer_name"))
        .limit(1)
        .select("committer_name", "streak_seconds")
    )


def weekend_commit_share(commits: DataFrame) -> DataFrame:
    """Per name: commits, those on Saturday or Sunday (UTC), and their share."""
    day = time_parts("committer_date")["day"]
    per = named(commits).groupBy("committer_name").agg(
        F.count(F.lit(1)).alias("num_commits"),
        F.count(F.when(day.isin("SAT", "SUN"), F.lit(1))).alias("weekend_commits"),
    )
    return per.withColumn("weekend_share", F.col("weekend_commits") / F.col("num_commits"))


def weekly_commits_per_committer(commits: DataFrame) -> DataFrame:
    """Commits per (name, Monday-start UTC week)."""
    return (
        named(commits)
        .groupBy("committer_name", week_start(local_date("committer_date")).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("num_commits"))
    )


def new_committers_per_week(commits: DataFrame) -> DataFrame:
    """How many names make their first commit in each Monday-start UTC week."""
    first = named(commits).groupBy("committer_name").agg(F.min("committer_date").alias("first"))
    return first.groupBy(week_start(local_date("first")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("new_committers")
    )


def committer_retention(commits: DataFrame) -> DataFrame:
    """Per month in which names made their first commit, and months since then: how many
    of them commit again.

    One pass reduces the commits to each name's set of active months (UTC).
    """
    date = local_date("committer_date")
    month = (F.year(date) * 12 + F.month(date) - 1).alias("month")
    months = named(commits).groupBy("committer_name").agg(F.collect_set(month).alias("months"))
    active = months.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
    counts = active.groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(F.count(F.lit(1)).alias("num_active"))
    # Every name of a cohort is active in its first month.
    size = F.max("num_active").over(Window.partitionBy("first"))
    cohort = F.format_string("%04d-%02d", F.expr("first div 12").cast("int"), F.col("first") % 12 + 1)
    return counts.withColumn("cohort_size", size).select(
        cohort.alias("cohort_month"), "months_since", "cohort_size", "num_active", (F.col("num_active") / F.col("cohort_size")).alias("retention")
    )


def inactive_committers(commits: DataFrame, cutoff) -> DataFrame:
    """Names whose latest commit lies before ``cutoff`` (an instant column)."""
    last = named(commits).groupBy("committer_name").agg(F.max("committer_date").alias("last_commit"))
    return last.where(F.col("last_commit") < cutoff)


def names_per_email(commits: DataFrame) -> DataFrame:
    """Emails used under two or more distinct non-null names."""
    return (
        commits.groupBy("committer_email")
        .agg(
            F.count_distinct("committer_name").alias("num_names"),
            F.count(F.lit(1)).alias("num_commits"),
        )
        .where(F.col("num_names") >= 2)
    )


def email_domain_counts(commits: DataFrame) -> DataFrame:
    """Commits and distinct lower-cased addresses per lower-cased email domain."""
    return commits.groupBy(email_domain(F.col("committer_email")).alias("domain")).agg(
        F.count(F.lit(1)).alias("num_commits"),
        F.count_distinct(F.lower("committer_email")).alias("num_emails"),
    )


def case_variant_names(commits: DataFrame) -> DataFrame:
    """Names that differ only in case, surrounding space or Unicode form.

    Rows are first reduced to one count per exact name, so the normalising
    Python step sees each distinct name once, not each commit.
    """
    per_name = named(commits).groupBy("committer_name").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_name.withColumn("norm_name", normalize_name(F.col("committer_name")))
        .groupBy("norm_name")
        .agg(F.count(F.lit(1)).alias("num_variants"), F.sum("n").cast("bigint").alias("num_commits"))
        .where(F.col("num_variants") >= 2)
    )
