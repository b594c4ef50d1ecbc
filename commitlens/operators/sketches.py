"""Approximate answers in bounded memory: distinct counts, quantiles, heavy names.

HyperLogLog++ (``approx_count_distinct``) keeps a fixed-size register array
per group, and ``percentile_approx`` a bounded summary, whatever the data size;
both merge partial states across tasks before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlens.operators.contributors import commits_per_committer

# Quantiles reported for the number of commits per name.
QUANTILES = [0.5, 0.9, 0.99]


def approx_distinct_committers(commits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null author names per repository."""
    return commits.groupBy("repo_url").agg(
        F.approx_count_distinct("committer_name", rsd).cast("double").alias("approx_authors")
    )


def approx_distinct_commits(raw: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated number of distinct shas."""
    return raw.agg(F.approx_count_distinct("sha", rsd).cast("double").alias("approx_commits"))


def approx_commit_quantiles(commits: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of commits per name (rank error about 1/accuracy)."""
    counts = commits_per_committer(commits)
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    values = counts.agg(F.percentile_approx("num_counts", qs, accuracy).alias("v"))
    return values.select(F.arrays_zip(qs.alias("quantile"), F.col("v").alias("value")).alias("z")).select(
        F.inline("z")
    ).select(F.col("quantile").cast("double"), F.col("value").cast("bigint"))


def heavy_committers(commits: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Names holding more than ``min_share`` of named commits, with their share.

    Per-name counts come from a partial-then-final hash aggregate, whose
    memory per task is bounded by the names that task sees; the share is exact,
    well within any approximation bound.
    """
    # One row per name: kept so the total and the filter share one scan.
    counts = commits_per_committer(commits).persist()
    total = counts.agg(F.sum("num_counts").alias("n")).first()["n"]
    if not total:
        return counts.select("committer_name", F.lit(None).cast("double").alias("approx_share")).where(F.lit(False))
    return counts.where(F.col("num_counts") > F.lit(min_share * total)).select(
        "committer_name", (F.col("num_counts") / F.lit(float(total))).alias("approx_share")
    )
