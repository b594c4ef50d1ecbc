"""Exact quantiles per group, without sorting a group in one place.

The range of values is cut into buckets, and counting them tells which bucket holds
the wanted rank.  Only that bucket's values are cut again, until a bucket is a single
value.  A window sees a group's buckets, never its rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commitlens.scratch import stored

#: Bits of a value that one round settles, so a group has at most this many buckets.
_BITS = 13
#: Values lie within +- 2**38, which holds the seconds between any two four-digit years.
_VALUE_BITS = 39


def _bucket(value: Column, shift: int) -> Column:
    return F.shiftright(value, shift)


def exact_quantiles(rows: DataFrame, key: str, value: str, shares: Mapping[str, tuple[int, int]]) -> DataFrame:
    """``key``, ``size`` and one column per share of each group's values.

    A share ``name: (a, b)`` gives the value at rank ceil(a n / b) of the group's n
    values in ascending order.  ``value`` is a bigint without nulls.
    """
    counts = stored(rows.groupBy(F.col(key).alias("key"), F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("n")), "value-counts")
    sizes = stored(counts.groupBy("key").agg(F.sum("n").alias("size")), "group-sizes")
    ranks = [F.struct(F.lit(name).alias("share"), F.expr(f"({a} * size + {b - 1}) div {b}").alias("left")) for name, (a, b) in shares.items()]
    open_ranks = sizes.select("key", F.explode(F.array(*ranks)).alias("rank")).select("key", "rank.*", F.lit(None).cast("bigint").alias("within"))
    before = Window.partitionBy("key", "share").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for shift in range(_VALUE_BITS - _BITS, -1, -_BITS):
        held = counts.join(open_ranks, "key").where(F.col("within").isNull() | (_bucket(F.col("value"), shift + _BITS) == F.col("within")))
        buckets = held.groupBy("key", "share", "left", _bucket(F.col("value"), shift).alias("bucket")).agg(F.sum("n").alias("n"))
        upto = buckets.withColumn("upto", F.sum("n").over(before))
        hit = upto.where((F.col("upto") >= F.col("left")) & (F.col("upto") - F.col("n") < F.col("left")))
        open_ranks = stored(
            hit.select("key", "share", (F.col("left") - F.col("upto") + F.col("n")).alias("left"), F.col("bucket").alias("within")), "ranks"
        )
    found = [F.max(F.when(F.col("share") == name, F.col("within"))).alias(name) for name in shares]
    return sizes.join(open_ranks.groupBy("key").agg(*found), "key").withColumnRenamed("key", key)
