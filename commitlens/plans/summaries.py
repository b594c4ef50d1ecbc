"""Monthly summaries of the stored table, kept up to date load by load.

Two summaries are stored: commits per month, weekday and hour block, and commits per
month and name.  After a load only the months that it added rows to are counted again,
from their own folders of the stored table, so the cost follows the load and not the
table, and late commits reach their old months.

Each refresh writes a new ``version=<n>`` folder with the months it counted; its list of
months is written last and makes it valid.  Readers take each month from the newest
valid version, so a refresh that stops midway changes nothing and can simply run
again.  One refresh runs at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens.config import matching_paths
from commitlens.operators import heatmap as H
from commitlens.plans import store as S

MONTH = S.PARTITION_COLUMN


def _number(folder: str) -> int:
    return int(folder.rsplit("version=", 1)[1].split("/")[0])


def _write_version(stored: DataFrame, months: DataFrame, path: str) -> None:
    """Count the rows of ``stored`` as a new version that covers ``months``."""
    folders = matching_paths(stored.sparkSession, f"{path}/version=*")
    number = max(map(_number, folders), default=0) + 1
    base = f"{path}/version={number:08d}"
    H.heatmap_per_month(stored).write.parquet(f"{base}/heatmap")
    names = stored.where(F.col("committer_name").isNotNull()).groupBy(MONTH, "committer_name")
    names.agg(F.count(F.lit(1)).alias("num_commits")).write.parquet(f"{base}/names")
    months.select(MONTH, "last_batch_id").coalesce(1).write.parquet(f"{base}/months")


def _current(spark: SparkSession, path: str) -> dict[str, tuple[str, int | None]]:
    """The newest version's folder and the last batch of each month.

    A month has one short row per version, so this list is bounded by the calendar.
    """
    found = {}
    for done in sorted(matching_paths(spark, f"{path}/version=*/months/_SUCCESS"), key=_number):
        base = done.rsplit("/months/", 1)[0]
        for row in spark.read.schema(f"{MONTH} string, last_batch_id long").parquet(f"{base}/months").collect():
            found[row[MONTH]] = (base, row["last_batch_id"])
    return found


def build_summaries(spark: SparkSession, store_path: str, path: str) -> None:
    """Summarise the whole stored table below ``path``; commits without a date have no month."""
    stored = S.read_store(spark, store_path).where(F.col("committer_date").isNotNull())
    months = stored.select(MONTH).distinct().withColumn("last_batch_id", F.lit(None).cast("long"))
    _write_version(stored, months, path)


def refresh_summaries(spark: SparkSession, store_path: str, path: str, appended: DataFrame) -> list[str]:
    """Count again the months that ``appended`` (rows of a load, with ``batch_id``) touched.

    Returns those months.  Refreshing twice for one load gives the same summaries.
    """
    touched = (
        appended.where(F.col("committer_date").isNotNull())
        .groupBy(S.commit_month().alias(MONTH))
        .agg(F.max("batch_id").alias("last_batch_id"))
        .collect()
    )
    if not touched:
        return []
    before = _current(spark, path)
    rows = []
    for month, batch in touched:
        known = [b for b in (batch, before.get(month, (None, None))[1]) if b is not None]
        rows.append((month, max(known, default=None)))
    months = sorted(month for month, _ in rows)
    stored = S.read_store(spark, store_path).where(F.col(MONTH).isin(months))
    _write_version(stored, spark.createDataFrame(rows, f"{MONTH} string, last_batch_id long"), path)
    return months


def _read(spark: SparkSession, path: str, name: str, schema: str) -> DataFrame:
    by_folder: dict[str, list] = {}
    for month, (base, batch) in _current(spark, path).items():
        by_folder.setdefault(base, []).append((month, batch))
    out = spark.createDataFrame([], f"{schema}, last_batch_id long")
    for base, months in by_folder.items():
        batches = F.broadcast(spark.createDataFrame(months, f"{MONTH} string, last_batch_id long"))
        rows = spark.read.schema(schema).parquet(f"{base}/{name}").where(F.col(MONTH).isin([m for m, _ in months]))
        out = out.unionByName(rows.join(batches, MONTH))
    return out


def monthly_heatmap(spark: SparkSession, path: str) -> DataFrame:
    """commit_month, day, hour_block, num_commits and last_batch_id.

    ``last_batch_id`` is the highest batch that added a row to the month since the
    summaries were built, or null.
    """
    return _read(spark, path, "heatmap", f"{MONTH} string, day string, hour_block string, num_commits long")


def monthly_names(spark: SparkSession, path: str) -> DataFrame:
    """commit_month, committer_name and num_commits of every named committer."""
    return _read(spark, path, "names", f"{MONTH} string, committer_name string, num_commits long").drop("last_batch_id")
