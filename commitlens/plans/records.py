"""Checks over flat commit record batches (``<data_dir>/commit_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens.functions.dates import has_iso_offset_shape, offset_minutes, parse_iso_instant
from commitlens.operators import heatmap as H
from commitlens.operators import validation as V
from commitlens.schema import COMMIT_FIELDS
from commitlens.sources.tables import read_table


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "commit_records").withColumnRenamed("committer_date", "date_text")


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "commits")


def parse_commit_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """commit_id, date_text and the instant it denotes (null if not valid ISO-8601)."""
    return _records(spark, data_dir).select(
        "commit_id", "date_text", parse_iso_instant(F.col("date_text")).alias("committer_date")
    )


def rejected_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid records with the first failing reason."""
    return V.rejected(V.with_validation(_records(spark, data_dir))).select("batch_id", "commit_id", "reason")


def accepted_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records, text cut to the stored length, dates parsed."""
    return V.accepted(V.with_validation(_records(spark, data_dir))).select("batch_id", *COMMIT_FIELDS)


def duplicate_commit_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids sent more than once within one batch."""
    return V.duplicate_commit_ids(_records(spark, data_dir))


def new_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One chosen valid copy of every id not yet stored."""
    valid = V.accepted(V.with_validation(_records(spark, data_dir)))
    return V.new_commits(valid, _stored(spark, data_dir))


def conflicting_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ids that are already stored, with copies and the stored date."""
    valid = V.accepted(V.with_validation(_records(spark, data_dir)))
    return V.conflicting_commits(valid, _stored(spark, data_dir))


def timezone_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How record date texts spread over written UTC offsets."""
    recs = _records(spark, data_dir).where(has_iso_offset_shape(F.col("date_text")))
    return recs.groupBy(offset_minutes(F.col("date_text")).alias("offset_minutes")).agg(
        F.count(F.lit(1)).alias("num_records")
    )


def local_time_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heatmap in each author's local time, one count per distinct commit id.

    Each id uses its row with the lowest (batch_id, date text); the choice is a
    min over a struct, a map-side reducible aggregate.
    """
    recs = _records(spark, data_dir).where(
        F.col("commit_id").isNotNull() & parse_iso_instant(F.col("date_text")).isNotNull()
    )
    first = recs.groupBy("commit_id").agg(F.min(F.struct("batch_id", "date_text")).alias("b"))
    return H.local_time_heatmap(first.select(F.col("b.date_text").alias("date_text")))
