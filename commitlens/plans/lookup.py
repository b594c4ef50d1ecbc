"""Look up commits by id without reading the whole stored table.

A lookup table holds the stored rows in folders by a hash of the commit id.  A hash
spreads ids of any form evenly, and a short list of ids then needs only the folders
their hashes name.  Rows are sorted by id within each file, so a few ids also skip
most of a file's row groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens.config import matching_paths, scratch_path
from commitlens.plans import store as S
from commitlens.sources.tables import read_table

#: Rows in a folder, about, and the most folders a table may have.
ROWS_PER_BUCKET = 5_000_000
MOST_BUCKETS = 10_000
#: Lists of up to this many ids are sent to where the table is read.
_BROADCAST_ROWS = 1_000_000


def _bucket(buckets: Column | int) -> Column:
    return F.pmod(F.xxhash64("commit_id"), F.lit(buckets)).cast("int")


def write_lookup_table(commits: DataFrame, path: str, buckets: int | None = None) -> None:
    """Write the stored columns of ``commits`` as a new lookup table at ``path``.

    The number of folders follows the number of rows unless given; the folder names
    carry it, so readers need no setting.
    """
    if buckets is None:
        buckets = min(MOST_BUCKETS, max(16, -(-commits.count() // ROWS_PER_BUCKET)))
    (
        commits.select(*S.STORED_COLUMNS)
        .withColumn("buckets", F.lit(buckets))
        .withColumn("bucket", _bucket(buckets))
        .repartitionByRange("bucket", "commit_id")
        .sortWithinPartitions("bucket", "commit_id")
        .write.mode("errorifexists")
        .partitionBy("buckets", "bucket")
        .parquet(path)
    )


def find_commits(ids: DataFrame, path: str) -> DataFrame:
    """One row per distinct non-null ``commit_id`` of ``ids``: whether it is stored, and its columns.

    Ids compare exactly.  Of repeated rows of an id in the table, the one with the
    earliest date counts.  Columns of ids that are not stored are null.
    """
    spark = ids.sparkSession
    wanted = ids.select("commit_id").where(F.col("commit_id").isNotNull()).distinct()
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in S.COMMITS.fields)}, buckets int, bucket int"
    table = spark.read.schema(schema).parquet(path)
    folders = matching_paths(spark, f"{path}/buckets=*")
    # At most MOST_BUCKETS numbers, however long the list is; an empty table has no folders.
    needed = [r[0] for f in folders for r in wanted.select(_bucket(int(f.rsplit("=", 1)[1]))).distinct().collect()]
    near = F.broadcast(wanted) if wanted.count() <= _BROADCAST_ROWS else wanted
    found = table.where(F.col("bucket").isin(needed)).join(near, "commit_id", "left_semi")
    row = F.struct("committer_date", "committer_email", "committer_name", "created_at")
    best = found.groupBy("commit_id").agg(F.min(row).alias("row"))
    return wanted.join(best, "commit_id", "left").select(
        "commit_id", F.col("row").isNotNull().alias("stored"), *[F.col(f"row.{c}").alias(c) for c in S.STORED_COLUMNS[1:]]
    )


def lookup_commits(spark: SparkSession, data_dir: str, ids: list[str] | None = None, table_path: str | None = None) -> DataFrame:
    """What the stored table knows of each listed commit id.

    ``ids`` defaults to those of the newest record batch: which of them are loaded
    already?  ``table_path`` names a lookup table; without one, the stored commits are
    first written as such below the checkpoint folder.
    """
    if ids is not None:
        wanted = spark.createDataFrame([(i,) for i in ids], "commit_id string")
    else:
        records = read_table(spark, data_dir, "commit_records")
        newest = records.agg(F.max("batch_id")).first()[0]
        wanted = records.where(F.col("batch_id") == newest)
    if table_path is None:
        table_path = scratch_path(spark, "commits-by-id")
        write_lookup_table(read_table(spark, data_dir, "commits"), table_path)
    return find_commits(wanted, table_path)
