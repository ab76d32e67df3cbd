"""Prepare documents for training: drop poor and unidentified texts, keep one of each group of near copies, pack.

Each stage takes the session, the documents that are left and the folder of
input tables.  All but the last return documents with their own columns, values
unchanged.  Repeated ids are separate documents, and an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventide.llm.jaccard import one_of_each_group
from eventide.llm.language import identify_languages, train_on_languages
from eventide.llm.packing import pack_documents
from eventide.llm.pieces import tokenizer_file
from eventide.llm.quality import score_quality, train_on_labels
from eventide.llm.storage import saved


def _chosen(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """Documents for which ``condition`` holds on what ``judge`` adds, whatever their own columns are called."""
    names = [name if name in ("doc_id", "text") else f"own_{i}" for i, name in enumerate(docs.columns)]
    return judge(docs.toDF(*names)).where(condition).select(names).toDF(*docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier scores 0.5 or more.

    Null and empty texts are scored like any other.  Without labelled documents
    every score is 0.5, so all stay.
    """
    forest = train_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _chosen(docs, lambda rows: score_quality(rows, forest, keep_text=True), "score >= 0.5")


def identified_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised.  Texts that are null or have no letter go."""
    model = train_on_languages(docs)
    return _chosen(docs, lambda rows: identify_languages(rows, model, keep_text=True), "accepted")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with a similarity of 0.8 or more on five-word shingles."""
    return one_of_each_group(docs)


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2,048."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("quality classifier", good_documents),
    ("language identification", identified_documents),
    ("n-gram Jaccard join", distinct_documents),
    ("best-fit packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
