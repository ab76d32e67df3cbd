"""Lineage jobs over a log of submitted SQL statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import lineage as lineage_ops
from eventide.sources.tables import read_table


def table_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tables each logged statement reads and writes."""
    return lineage_ops.table_lineage(read_table(spark, data_dir, "query_log"))


def table_usage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table, how many statements read it and how many write it."""
    return lineage_ops.table_usage(table_lineage(spark, data_dir))


def table_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which other tables wrong data in each table would have reached, and when it first arrived there."""
    log = read_table(spark, data_dir, "query_log")
    return lineage_ops.first_arrivals(lineage_ops.table_lineage(log), log)


def query_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements that are submitted again and again, whatever their literals, comments, case and layout."""
    log = read_table(spark, data_dir, "query_log")
    found = log.select(lineage_ops.statement_pattern(F.col("sql")).alias("pattern"), "submitted_at").where("pattern <> ''")
    return found.groupBy("pattern").agg(
        F.count("*").alias("statements"), F.min("submitted_at").alias("first_at"), F.max("submitted_at").alias("last_at"))
