"""Write-and-read-back check of the record loader on an empty table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens.config import scratch_path
from commitlens.functions.dates import newest_instant, parse_iso_instant
from commitlens.plans import ingest as G
from commitlens.plans import store as S
from commitlens.sources.tables import read_table


def default_record_clock(records: DataFrame):
    """Start of the UTC day after the newest valid date in the records."""
    newest = newest_instant(records.select(parse_iso_instant(F.col("committer_date")).alias("d")), "d")
    if newest is None:
        return G.as_utc("1970-01-01T00:00:00Z")
    return G.as_utc(newest).replace(hour=0, minute=0, second=0, microsecond=0) + timedelta(days=1)


def load_roundtrip(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    loaded_1=None,
    loaded_2=None,
) -> DataFrame:
    """Create an empty table, load the records twice, read the table back.

    The second load, with a later clock, must add nothing and leave every
    created_at as the first load wrote it.  ``store_path`` defaults to a fresh
    folder below the checkpoint folder.
    """
    records = read_table(spark, data_dir, "commit_records")
    path = store_path or scratch_path(spark, "roundtrip-store")
    loaded_1 = default_record_clock(records) if loaded_1 is None else loaded_1
    loaded_2 = G.as_utc(loaded_1) + timedelta(days=1) if loaded_2 is None else loaded_2
    S.create_commits_table(spark, path)
    G.load_records(spark, records, path, loaded_1)
    G.load_records(spark, records, path, loaded_2)
    return S.read_store(spark, path).select(*S.STORED_COLUMNS)
