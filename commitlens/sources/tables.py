"""Read the commit tables from a folder of Parquet files.

Each table is ``<folder>/<name>.parquet``.  Columns are selected by name
against a fixed schema, so downstream plans see stable types and the Parquet
scan reads only the columns a plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commitlens.schema import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Partition column of a month-partitioned stored table; kept when present so
# time filters can prune whole months.
MONTH_PARTITION = "commit_month"


def _conform(df: DataFrame, field: T.StructField):
    """The column with the library's type; nested columns are kept as read,
    since a struct cast matches fields by position, not by name."""
    actual = df.schema[field.name].dataType
    if actual == field.dataType or isinstance(actual, (T.StructType, T.ArrayType, T.MapType)):
        return F.col(field.name).alias(field.name)
    return F.col(field.name).cast(field.dataType).alias(field.name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One commit table, with the library's column order and types."""
    schema = TABLES[name]
    df = spark.read.parquet(table_path(data_dir, name))
    cols = [_conform(df, f) for f in schema.fields]
    if name == "commits" and MONTH_PARTITION in df.columns:
        cols.append(F.col(MONTH_PARTITION).cast("string").alias(MONTH_PARTITION))
    return df.select(cols)


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    """The stored commit table at ``path`` (a folder or a single Parquet file)."""
    df = spark.read.parquet(path)
    return df.select([_conform(df, f) for f in TABLES["commits"].fields])
