"""Stages of the corpus pipeline on tables with repeated rows and ids."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = [f"w{i}" for i in range(400)]


def text(seed, n=60):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "a") for i, t in rows], "doc_id long, text string, source string")


def test_one_of_equal_rows_stays(spark):
    docs = frame(spark, [(1, text(1))] * 4 + [(2, text(1)), (3, text(3)), (3, text(4)), (4, None)])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r["doc_id"], r["text"] or "") for r in kept) == sorted([(1, text(1)), (3, text(3)), (3, text(4)), (4, "")])


def test_mix_takes_equal_rows_as_often_as_planned(spark):
    rows = [(i % 4, text(i % 4)) for i in range(20)] + [(9, text(i)) for i in range(10, 20)]
    docs = frame(spark, rows)
    planned = corpus_pipeline.mixing.mix(docs.selectExpr("doc_id", "text", "array(source) sources")).selectExpr("sum(copies)").first()[0]
    assert corpus_pipeline.mix_sources(spark, docs, "").count() == planned


@pytest.fixture(scope="module")
def folder(spark):
    """One benchmark item, and no labels."""
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(1, text(500))], "item_id long, text string").write.parquet(os.path.join(path, "benchmark.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(os.path.join(path, "labels.parquet"))
    return path


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_keep_clean_rows_and_their_columns(spark, folder, name, stage):
    added = {c: F.lit(c) for c in ("copies", "time", "row_key", "row", "size", "class", "score", "label", "count")}
    docs = frame(spark, [(i, text(i)) for i in range(20)]).withColumns(added)
    kept = stage(spark, docs, folder)
    assert set(docs.columns) <= set(kept.columns)
    assert all(r["copies"] == "copies" and r["time"] == "time" and r["row_key"] == "row_key" for r in kept.collect())
    if name != "source mix":
        assert {r["doc_id"] for r in kept.collect()} == set(range(20))
    assert stage(spark, docs.where("false"), folder).count() == 0
