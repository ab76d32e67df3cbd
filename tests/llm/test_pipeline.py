"""The corpus pipeline keeps the documents' own columns.  All texts are made up for the tests."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_own_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    own = {"score": F.lit("mine"), "accepted": F.lit(7), "lang_pred": F.col("doc_id"), "best": F.lit(None).cast("int"), "first": F.lit(1.5), "secrets": F.lit("x")}
    docs = docs.withColumns(own)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert kept.exceptAll(docs).count() == 0 < kept.count() <= docs.count()
        docs = kept
    assert docs.select("score", "accepted", "first").distinct().collect() == [("mine", 7, 1.5)]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_stages_on_odd_documents(spark, data_root):
    rows = [(None, None), (1, ""), (1, ""), (2, "12 34"), (None, "the cat and the dog")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"lang": F.lit("en"), "source": F.lit(None).cast("string")})
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, table, os.path.join(data_root, "sf0.001")).count() <= max(6, table.count())
