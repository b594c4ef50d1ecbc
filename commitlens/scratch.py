"""Working tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from commitlens.config import scratch_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once and read it back, which cuts its lineage.

    A lost executor then costs only the tasks it was running, and the plan that
    made the rows runs once however often they are read.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
