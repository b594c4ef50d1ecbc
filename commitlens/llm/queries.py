"""The operators of this package applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens.config import scratch_path
from commitlens.llm import (
    collocations,
    decontamination,
    jaccard_join,
    mixing,
    neighbours,
    secret_scan,
    sharding,
    token_files,
    toxicity,
    url_filter,
    vector_dedup,
)
from commitlens.sources.tables import table_path


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words each document gives a mix of 1.5 times the corpus, weighted by source."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text", F.array("source").alias("sources"))
    mixed = mixing.mix(docs).withColumn("source", F.col("sources")[0])
    sizes = {r["source"]: r["size"] for r in mixed.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = mixing.weighted_targets(sizes)
    rows = [(s, sizes[s], float(targets[s])) for s in sizes]
    per_source = spark.createDataFrame(rows, "name string, source_size long, target double")
    return mixed.join(per_source, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, each shard within 64 MiB of text."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return sharding.shard(_read(spark, data_dir, "documents")).select("doc_id", "shard", size, "shard_bytes")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts, places, and a digest of the base ones."""

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"] != secret_scan.ENTROPY)
    return secret_scan.scan(_read(spark, data_dir, "documents")).select(
        "doc_id",
        *[count(kind) for kind, *_ in secret_scan.BASE],
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a shingle similarity of 0.8 or more."""
    return jaccard_join.join_similar(_read(spark, data_dir, "documents"))


#: (verdict, host, path) of the rules that page URLs are judged by.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL may be used, and the rule that says so."""
    return url_filter.filter_urls(_read(spark, data_dir, "pages"), URL_RULES)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled ones."""
    docs = _read(spark, data_dir, "documents")
    model = toxicity.train(toxicity.labelled(docs, _read(spark, data_dir, "labels")))
    return toxicity.score(docs, model).select(
        "doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that quote a benchmark item, and where."""
    return decontamination.find_leaks(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more."""
    return vector_dedup.link_vectors(_read(spark, data_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest others of every fiftieth embedding."""
    return neighbours.nearest(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most closely."""
    return collocations.collocations(_read(spark, data_dir, "documents"))


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document in compressed token files."""
    path = scratch_path(spark, "tokens")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
    token_files.write_tokens(_read(spark, data_dir, "documents"), path, vocabulary)
    return token_files.read_tokens(spark, path)
