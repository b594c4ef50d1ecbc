"""Shards of bounded size by extendible hashing.

Documents hash to 63 bits.  A shard is a prefix of those bits; one that holds
more than the limit splits on its next bit, and only that one, until every shard
fits.  Splitting needs only the bytes per prefix, found a dozen levels at a time
by grouped sums; texts are never moved.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlens.scratch import stored

MAX_BYTES = 64 << 20
_LEVELS = 12
_BITS = 63
#: Bits that tell rows with the same id apart; they matter only below 2**39 shards.
_ROW_BITS = 24


def _place(id_col: str) -> Column:
    low = (1 << _ROW_BITS) - 1
    own = F.xxhash64(id_col).bitwiseAND(F.lit(~low))
    row = F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(F.lit(low))
    return F.shiftrightunsigned(own.bitwiseOR(row), 1)


def directory(sized: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """depth, prefix, n_bytes and n_docs of each shard, for rows of place and n_bytes.

    Every possible hash belongs to exactly one shard, empty ones included.  A
    single document over the limit has a shard to itself.
    """
    spark = sized.sparkSession
    shards = spark.createDataFrame([], "depth int, prefix long, n_bytes long, n_docs long")
    depth, rest = 0, sized
    while True:
        deepest = min(depth + _LEVELS, _BITS)
        cells = rest.groupBy(F.shiftright("place", _BITS - deepest).alias("cell")).agg(
            F.sum("n_bytes").alias("n_bytes"), F.count(F.lit(1)).alias("n_docs")
        )
        nodes = stored(
            cells.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(deepest))))
            .groupBy("depth", F.expr(f"shiftright(cell, {deepest} - depth)").alias("prefix"))
            .agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n_docs").alias("n_docs")),
            "shard-nodes",
        )
        split = nodes.where((F.col("n_bytes") > max_bytes) & (F.col("n_docs") > 1) & (F.col("depth") < _BITS))
        split = split.select("depth", "prefix")
        made = split.where(F.col("depth") < deepest).select(
            (F.col("depth") + 1).alias("depth"), F.explode(F.expr("array(2 * prefix, 2 * prefix + 1)")).alias("prefix")
        )
        if depth == 0:
            made = made.unionByName(spark.range(1).select(F.lit(0).alias("depth"), F.col("id").alias("prefix")))
        none = F.lit(0).cast("long")
        shards = shards.unionByName(
            made.join(split, ["depth", "prefix"], "left_anti")
            .join(nodes, ["depth", "prefix"], "left")
            .select("depth", "prefix", F.coalesce("n_bytes", none).alias("n_bytes"), F.coalesce("n_docs", none).alias("n_docs"))
        )
        large = split.where(F.col("depth") == deepest).select(F.col("prefix").alias("cell"))
        if deepest == _BITS or large.isEmpty():
            return stored(shards, "shards")
        rest = rest.withColumn("cell", F.shiftright("place", _BITS - deepest)).join(large, "cell", "left_semi").drop("cell")
        depth = deepest


def shard(docs: DataFrame, max_bytes: int = MAX_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``shard`` (the hash prefix as bits; ``all`` for a single
    shard) and ``shard_bytes``, the UTF-8 bytes of text the shard holds.

    Null and empty texts count 0 bytes.  Repeated ids are placed row by row, so a
    key with very many rows still splits.  Columns of these two names are replaced.
    """
    docs = docs.drop("shard", "shard_bytes")
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    sized = stored(docs.select(_place(id_col).alias("place"), size.alias("n_bytes")), "shard-sizes")
    shards = directory(sized, max_bytes)
    # Look up by a prefix about as long as the directory is deep, then by range.
    bits = math.ceil(math.log2(shards.count() + 1))
    first = F.expr(f"if(depth < {bits}, shiftleft(prefix, {bits} - depth), shiftright(prefix, depth - {bits}))")
    last = F.expr(f"if(depth < {bits}, first + shiftleft(1L, {bits} - depth) - 1, first)")
    low = F.expr(f"shiftleft(prefix, {_BITS} - depth)")
    name = F.expr("if(depth = 0, 'all', lpad(bin(prefix), depth, '0'))")
    table = shards.withColumn("first", first).select(
        F.explode(F.sequence(F.col("first"), last)).alias("_cell"),
        low.alias("_low"),
        low.bitwiseOR(F.expr("shiftrightunsigned(-1L, depth + 1)")).alias("_high"),
        name.alias("shard"),
        F.col("n_bytes").alias("shard_bytes"),
    )
    placed = docs.withColumn("_place", _place(id_col)).withColumn("_cell", F.shiftright("_place", _BITS - bits))
    return placed.join(table, "_cell").where("_place between _low and _high").drop("_cell", "_place", "_low", "_high")


def write_shards(docs: DataFrame, path: str, max_bytes: int = MAX_BYTES) -> None:
    """Write ``docs`` as Parquet, one folder and one file per shard."""
    sharded = shard(docs, max_bytes)
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
