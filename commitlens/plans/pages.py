"""Extraction requests and replayed service pages (``repos``, ``api_pages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens.functions.dates import days_before, parse_iso_instant
from commitlens.operators.audit import audit_commits
from commitlens.plans.ingest import fetched_per_request
from commitlens.sources import extract as X
from commitlens.sources.extract import DEFAULT_LOOKBACK_DAYS
from commitlens.sources import pages as P
from commitlens.sources.tables import read_table


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_pages")


def _repos(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "repos")


def request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: the service endpoint and the cutoff sent with it."""
    return X.request_plan(_repos(spark, data_dir))


def fetch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: pages, distinct commits and whether the fetch failed."""
    return fetch_summary_with_total(spark, data_dir)[0]


def fetch_summary_with_total(spark: SparkSession, data_dir: str):
    """The fetch summary and an ``Observation`` reporting the total commits
    fetched, gathered in the same pass as the summary."""
    return X.observe_total(fetched_per_request(_repos(spark, data_dir), _pages(spark, data_dir)))


def failed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed page fetches with the service's message."""
    return P.failed_pages(_pages(spark, data_dir))


def decode_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good page bodies decoded into flat commit records."""
    return P.decode_pages(_pages(spark, data_dir))


def latest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest fetch of every page of every request."""
    return P.latest_pages(_pages(spark, data_dir))


def page_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits returned on more than one page of the same request."""
    return P.page_overlap_report(_pages(spark, data_dir))


def late_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request with good pages: distinct commits and those dated before its cutoff."""
    el = P.page_elements(_pages(spark, data_dir), ["request_id"]).select(
        "request_id", F.col("c.sha").alias("sha"), parse_iso_instant(F.col("c.commit.author.date")).alias("d")
    )
    repos = _repos(spark, data_dir).select(
        "request_id",
        days_before(F.col("requested_at"), F.coalesce("lookback_days", F.lit(DEFAULT_LOOKBACK_DAYS))).alias(
            "cutoff"
        ),
    )
    joined = el.join(repos, "request_id", "left")
    good_requests = (
        _pages(spark, data_dir).where(P.is_good_page()).select("request_id").distinct()
    )
    counts = joined.groupBy("request_id").agg(
        F.count_distinct("sha").alias("num_commits"),
        F.count_distinct(F.when(F.col("d") < F.col("cutoff"), F.col("sha"))).alias("num_late"),
    )
    return good_requests.join(counts, "request_id", "left").select(
        "request_id",
        F.coalesce("num_commits", F.lit(0)).cast("bigint").alias("num_commits"),
        F.coalesce("num_late", F.lit(0)).cast("bigint").alias("num_late"),
    )


def audit_fetched_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every commit on the saved pages: whether it is stored, or why not."""
    return audit_commits(_repos(spark, data_dir), _pages(spark, data_dir), read_table(spark, data_dir, "commits"))
