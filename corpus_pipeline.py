"""Prepare the ``documents`` of a data folder as training shards.

Each stage takes what its predecessor kept: toxic documents go, one document of each
near-duplicate group stays, documents that quote the benchmark go, sources are mixed
to their target weights, and the result is dealt into shards of bounded size.

Stages decide by row, not by ``doc_id``, since ids may repeat.  Equal rows count as
copies, null texts as empty ones, and a null source as a source of its own.  Further
columns, of any name, stay with their rows.  Empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens.llm import decontamination, jaccard_join, mixing, sharding, toxicity
from commitlens.scratch import stored
from commitlens.sources.tables import table_path

#: Lists of up to this many ids are small enough to send to every executor.
_BROADCAST_IDS = 1_000_000


def _keyed(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``row``, whatever its columns are called, with a
    ``row_key`` that only equal rows share."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return docs.select(F.struct("doc_id", F.xxhash64(*columns).alias("content")).alias("row_key"), F.struct(*columns).alias("row"))


def _listed(keys: DataFrame, label: str) -> DataFrame:
    keys = stored(keys, label)
    return F.broadcast(keys) if keys.count() <= _BROADCAST_IDS else keys


def _without(rows: DataFrame, keys: DataFrame, label: str) -> DataFrame:
    """``rows`` without those whose key is in ``keys``."""
    return rows.join(_listed(keys.distinct(), label), "row_key", "left_anti")


def _once(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` with one row of each key that ``keys`` holds several times."""
    repeated = _listed(keys.groupBy("row_key").count().where("count > 1").select("row_key"), "repeated-rows")
    single = rows.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"])
    return rows.join(repeated, "row_key", "left_anti").unionByName(single)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a toxicity score under 0.5; all of them if no labels tell what is toxic."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = toxicity.train(toxicity.labelled(docs, labels))
    rows = _keyed(docs)
    toxic = toxicity.score(rows.select("row_key", "row.text"), model, id_col="row_key").where("score >= 0.5").select(F.col("doc_id").alias("row_key"))
    return _without(rows, toxic, "toxic").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row, with the smallest id, of each group of similar ones; equal rows count as similar."""
    rows = _keyed(docs)
    groups = stored(
        jaccard_join.join_similar(rows.select("row_key", "row.text"), id_col="row_key").select(F.col("doc_id").alias("row_key"), "component_id"), "row-groups"
    )
    others = groups.where("row_key != component_id").select("row_key")
    return _once(_without(rows, others, "near-duplicates"), groups).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that quote no benchmark item."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    rows = _keyed(docs)
    leaks = decontamination.find_leaks(rows.select("row_key", "row.text"), benchmark, id_col="row_key").select(F.col("doc_id").alias("row_key"))
    return _without(rows, leaks, "leaks").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    rows = _keyed(docs)
    sources = rows.select(F.col("row_key").alias("doc_id"), "row.text", F.array("row.source").alias("sources"))
    mixed = stored(mixing.mix(sources).select(F.col("doc_id").alias("row_key"), "copies"), "row-copies")
    # Equal rows become one that is taken as often as all of them together.
    copies = _listed(mixed.groupBy("row_key").agg(F.sum("copies").alias("copies")).where("copies != 1"), "copies")
    times = F.explode(F.sequence(F.lit(1).cast("long"), F.coalesce("copies", F.lit(1))))
    taken = _once(rows, mixed).join(copies, "row_key", "left").where("copies is null or copies > 0")
    return taken.select("row", times.alias("time")).select("row.*")


def deal_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document with its shard."""
    return sharding.shard(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", deal_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``, storing each result."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
