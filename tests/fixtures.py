"""Small hand-built inputs with awkward rows (all names and emails made up)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens.functions.dates import parse_iso_instant
from commitlens.schema import COMMIT_RECORDS

# commit_id, committer_name, committer_email, date text
EDGE_COMMITS = [
    ("c01", "Ada", "ada@example.com", "2024-01-01T00:00:00Z"),
    ("c02", "Ada", "ada@example.com", "2024-01-01T03:59:59Z"),
    ("c03", "Ada", "ada@example.org", "2024-01-02T04:00:00Z"),
    ("c04", "Ada", "ada@example.com", "2024-01-03T21:59:59Z"),
    ("c05", "Bo", "bo@example.com", "2024-01-01T22:00:00Z"),
    ("c06", "Bo", "bo@example.com", "2024-04-01T00:30:00+02:00"),
    ("c07", "Žofie", "z@example.com", "2024-02-28T12:00:00Z"),
    ("c08", "Žofie", "z@example.com", "2024-02-29T13:00:00Z"),
    ("c09", "ada", "ada@example.com", "2024-01-05T09:00:00Z"),
    ("c10", None, "anon@example.com", "2023-12-01T06:00:00Z"),
    ("c11", None, "anon@example.com", "2024-05-01T18:00:00Z"),
]


def commits_frame(spark: SparkSession, rows=EDGE_COMMITS) -> DataFrame:
    df = spark.createDataFrame(rows, "commit_id string, committer_name string, committer_email string, t string")
    return df.select(
        "commit_id",
        "committer_name",
        "committer_email",
        parse_iso_instant(F.col("t")).alias("committer_date"),
        F.to_timestamp_ntz(F.lit("2024-06-01 00:00:00")).alias("created_at"),
    )


def records_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, COMMIT_RECORDS)
