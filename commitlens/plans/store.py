"""The stored commit table: created if absent, appended, read back.

The table is a Parquet folder partitioned by ``commit_month`` ('yyyy-MM' of
the commit time in UTC), so time-bounded reads prune whole months.  Its five
columns are commit_id (the key), committer_name, committer_email,
committer_date (an instant) and created_at (UTC wall clock of the load).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commitlens.functions.dates import local_date
from commitlens.schema import COMMITS

PARTITION_COLUMN = "commit_month"
STORED_COLUMNS = [f.name for f in COMMITS.fields]
STORE_SCHEMA = T.StructType(COMMITS.fields + [T.StructField(PARTITION_COLUMN, T.StringType())])


def commit_month(ts: Column | str = "committer_date") -> Column:
    return F.date_format(local_date(ts), "yyyy-MM")


def create_commits_table(spark: SparkSession, path: str) -> None:
    """Create an empty stored table at ``path`` unless something is already there."""
    empty = spark.createDataFrame([], STORE_SCHEMA)
    empty.write.mode("ignore").partitionBy(PARTITION_COLUMN).parquet(path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows with ``commit_month``, which prunes folders once there are any."""
    df = spark.read.schema(COMMITS).parquet(path)
    if PARTITION_COLUMN not in df.columns:
        df = df.withColumn(PARTITION_COLUMN, commit_month())
    return df.select(*STORED_COLUMNS, PARTITION_COLUMN)


def append_commits(rows: DataFrame, path: str) -> None:
    """Append stored rows, partitioned by month.

    Spark's commit protocol publishes only whole task outputs, so a failed
    append leaves either complete files or nothing visible.
    """
    (
        rows.select(*STORED_COLUMNS)
        .withColumn(PARTITION_COLUMN, commit_month())
        # One file per month, more only for months that are large.
        .hint("rebalance", PARTITION_COLUMN)
        .write.mode("append")
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )


def write_partitioned_copy(commits: DataFrame, path: str) -> None:
    """Write ``commits`` as a new month-partitioned stored table at ``path``."""
    (
        commits.select(*STORED_COLUMNS)
        .withColumn(PARTITION_COLUMN, commit_month())
        # One file per month, more only for months that are large.
        .hint("rebalance", PARTITION_COLUMN)
        .write.mode("errorifexists")
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )


# ---------------------------------------------------------------- JDBC


def append_commits_jdbc(
    rows: DataFrame, url: str, table: str = "commits", batch_size: int = 1000, properties: dict | None = None
) -> None:
    """Append stored rows to a database table over JDBC, creating it if absent.

    Each task opens its own connection and sends ``batch_size`` rows per
    round trip.  The key column and email get bounded text types; names keep
    the driver's default text type because they may be null.
    """
    props = dict(properties or {})
    (
        rows.select(*STORED_COLUMNS)
        .write.option("batchsize", batch_size)
        .option("createTableColumnTypes", "commit_id VARCHAR(100), committer_email VARCHAR(100)")
        .jdbc(url, table, mode="append", properties=props)
    )


def read_commits_jdbc(
    spark: SparkSession,
    url: str,
    table: str = "commits",
    num_partitions: int = 8,
    bounds: tuple | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """Read the stored rows over JDBC in ``num_partitions`` parallel range queries.

    Ranges split ``committer_date`` between ``bounds`` (first, last); when not
    given they are read with one small query.  Rows outside the bounds still
    land in the first or last range.
    """
    props = dict(properties or {})
    if bounds is None:
        edge = spark.read.jdbc(
            url, f'(SELECT MIN("committer_date") AS lo, MAX("committer_date") AS hi FROM {table}) edges', properties=props
        ).first()
        bounds = (edge[0], edge[1]) if edge and edge[0] is not None else None
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**props)
    if bounds is not None:
        reader = (
            reader.option("partitionColumn", "committer_date")
            .option("lowerBound", str(bounds[0]))
            .option("upperBound", str(bounds[1]))
            .option("numPartitions", num_partitions)
        )
    df = reader.load()
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in COMMITS.fields])
