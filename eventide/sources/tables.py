"""Input tables of the jobs, read from a folder holding one parquet file each.

The declared schemas are part of the job definitions: readers bind columns by
name and type, and nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BEHAVIOR_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("ts_s", T.LongType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "behavior_log": BEHAVIOR_SCHEMA,
    "timed_lines": T.StructType([
        T.StructField("seq", T.LongType()), T.StructField("line", T.StringType())]),
    "ticks": T.StructType([
        T.StructField("seq", T.LongType()), T.StructField("name", T.StringType()),
        T.StructField("count", T.LongType()), T.StructField("ts_ms", T.LongType())]),
    "app_logs": T.StructType([
        T.StructField("log_id", T.LongType()), T.StructField("dt", T.StringType()),
        T.StructField("logged_at", T.TimestampType()), T.StructField("line", T.StringType())]),
    "control_feed": T.StructType([
        T.StructField("seq", T.LongType()), T.StructField("topic", T.StringType()),
        T.StructField("recv_ts", T.TimestampType()), T.StructField("line", T.StringType())]),
    "transactions": T.StructType([
        T.StructField("txn_id", T.LongType()), T.StructField("account_id", T.LongType()),
        T.StructField("amount", T.DoubleType()), T.StructField("ts_s", T.LongType())]),
    "device_log": T.StructType([
        T.StructField("seq", T.LongType()), T.StructField("entity_id", T.LongType()),
        T.StructField("op", T.StringType()), T.StructField("ts_ms", T.LongType())]),
    "query_log": T.StructType([
        T.StructField("query_id", T.LongType()), T.StructField("submitted_at", T.TimestampType()),
        T.StructField("sql", T.StringType())]),
    "students": T.StructType([
        T.StructField("student_id", T.LongType()), T.StructField("student_name", T.StringType())]),
    "subjects": T.StructType([
        T.StructField("subject_name", T.StringType()), T.StructField("credits", T.IntegerType())]),
    "examinations": T.StructType([
        T.StructField("student_id", T.LongType()), T.StructField("subject_name", T.StringType()),
        T.StructField("exam_year", T.StringType()), T.StructField("exam_date", T.DateType()),
        T.StructField("score", T.IntegerType())]),
    "kv_lines": T.StructType([T.StructField("line", T.StringType())]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir`` under its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
