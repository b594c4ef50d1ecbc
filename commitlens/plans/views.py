"""SQL access: the stored table and its two layered views.

``commits_view`` adds the weekday and hour of each commit, and
``commits_extended`` adds the uneven hour block on top.  Both are temporary
views over the stored table, so SQL written against them is planned and
optimised together with the table scan (views are inlined; unused columns
are pruned).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens.functions.timeparts import hour_block, time_parts
from commitlens.plans import store as S

# Commits per weekday, asked as SQL over the extended view.
COMMITS_BY_DAY_SQL = "SELECT day, COUNT(*) AS num_commits FROM commits_extended GROUP BY day"


def register_commit_views(spark: SparkSession, commits: DataFrame, tz: str = "UTC") -> DataFrame:
    """Register ``commits``, ``commits_view`` and ``commits_extended``; return the last."""
    commits = commits.select(*S.STORED_COLUMNS)
    commits.createOrReplaceTempView("commits")
    parts = time_parts("committer_date", tz)
    view = commits.withColumns({"day": parts["day"], "hour": parts["hour"]})
    view.createOrReplaceTempView("commits_view")
    extended = spark.table("commits_view").withColumn("hour_block", hour_block(F.col("hour")))
    extended.createOrReplaceTempView("commits_extended")
    return spark.table("commits_extended")


def setup_commit_views(
    spark: SparkSession, data_dir: str, tz: str = "UTC", store_path: str | None = None
) -> DataFrame:
    """Create the stored table if absent, register the views, return the extended one.

    ``store_path`` defaults to ``<data_dir>/commits.parquet``.
    """
    path = store_path or f"{data_dir.rstrip('/')}/commits.parquet"
    S.create_commits_table(spark, path)
    return register_commit_views(spark, S.read_store(spark, path), tz)


def run_sql(spark: SparkSession, text: str, **args) -> DataFrame:
    """Run SQL text (with named ``:param`` arguments) over the registered views."""
    return spark.sql(text, args=args or None)


def adhoc_sql_commits_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits per weekday through SQL text over ``commits_extended``."""
    setup_commit_views(spark, data_dir)
    return run_sql(spark, COMMITS_BY_DAY_SQL)
