"""Log jobs as file streams: flattening and app usage counts as log files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pyspark.sql import functions as F

from eventide.plans.logs import flatten_apps, flatten_items, usage_counts
from eventide.session import fresh_dir
from eventide.streaming.microbatch import Store, run_batches, run_to_folder, store_for, table_stream

USAGE_SCHEMA = T.StructType([T.StructField("app_name", T.StringType()),
                             T.StructField("mode", T.StringType()),
                             T.StructField("items", T.LongType()),
                             T.StructField("lines", T.LongType())])
APPS_SCHEMA = T.StructType([T.StructField("log_id", T.LongType()),
                            T.StructField("elem_pos", T.IntegerType()),
                            T.StructField("app", T.StringType())])


def log_apps_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                    glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Flatten app logs as files arrive; the rows written so far are returned.

    Flattening is row-local, so it runs as a plain append stream into Spark's
    file sink, whose commit log writes each input file's rows exactly once
    across restarts.  A bad line yields its null row and never stops the
    stream.  Pass the ``root`` of an earlier run to continue it.
    """
    root = root or fresh_dir(spark, "log_apps_stream")
    src = table_stream(spark, data_dir, "app_logs", glob, max_files)
    out = run_to_folder(flatten_apps(src), root)
    return spark.read.schema(APPS_SCHEMA).parquet(out)


def usage_step(df: DataFrame, batch_id: int, store: Store) -> None:
    """Add a batch's usage to the running totals; write the full table.

    A log line arrives whole in one row, so a batch's per-line counts are
    final and the totals only need adding.  The state is one row per
    (app, mode).
    """
    totals = store.read_state("usage", before=batch_id)
    now = usage_counts(flatten_items(df))
    if totals is not None:
        now = (now.unionByName(totals)
                  .groupBy("app_name", "mode")
                  .agg(F.sum("items").alias("items"), F.sum("lines").alias("lines")))
    store.write_state("usage", now, batch_id)


def app_usage_counts_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                            glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Items and distinct lines per (app, mode), kept up to date as log files arrive."""
    store = store_for(spark, "app_usage_counts_stream", root)
    run_batches(table_stream(spark, data_dir, "app_logs", glob, max_files), usage_step, store)
    totals = store.read_state("usage")
    return totals.select(*USAGE_SCHEMA.fieldNames()) if totals is not None else \
        spark.createDataFrame([], USAGE_SCHEMA)
