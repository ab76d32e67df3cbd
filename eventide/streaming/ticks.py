"""Tick jobs as streams: merged tumbling windows and pairwise count averages.

Ticks arrive in seq order.  The running maximum of ts_ms, the partial sums of
windows that are still open and each name's half-finished pair are state
tables carried from one micro-batch to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.ordering import Scan, summarize
from eventide.plans.ticks import (SIZE_MS, clamp_event_time, kept_ticks, merge_windows,
                                  pair_averages, pair_scans, tumbling_sums)
from eventide.streaming.microbatch import Store, run_batches, store_for, table_stream

MERGED_SCHEMA = T.StructType([T.StructField("window_start_ms", T.LongType()),
                              T.StructField("names", T.StringType()),
                              T.StructField("total", T.LongType()),
                              T.StructField("first_ts_ms", T.LongType())])
PAIR_SCHEMA = T.StructType([T.StructField("name", T.StringType()),
                            T.StructField("pair_no", T.LongType()),
                            T.StructField("last_seq", T.LongType()),
                            T.StructField("average", T.LongType())])


def _merge_partials(sums: DataFrame, open_sums: DataFrame | None) -> DataFrame:
    if open_sums is None:
        return sums
    both = sums.select("name", "window_start_ms", "total", "first_ts_ms", "first_seq") \
               .unionByName(open_sums)
    return both.groupBy("name", "window_start_ms").agg(
        F.sum("total").alias("total"),
        F.min_by("first_ts_ms", "first_seq").alias("first_ts_ms"),
        F.min("first_seq").alias("first_seq"))


def tick_merge_step(df: DataFrame, batch_id: int, store: Store, size_ms: int = SIZE_MS) -> None:
    """Add a batch to the open windows; emit the windows the running maximum has passed."""
    carry = store.read_state("max", before=batch_id)
    open_sums = store.read_state("open", before=batch_id)
    kept = kept_ticks(df)
    sums = _merge_partials(tumbling_sums(clamp_event_time(kept, size_ms, carry=carry)), open_sums)
    running = summarize(kept, "seq", [Scan("event_ms", "max", F.col("ts_ms"))], carry=carry)
    closed = F.coalesce(F.col("window_start_ms") + size_ms <= F.col("event_ms"), F.lit(False))
    judged = sums.join(F.broadcast(running), F.lit(True), "left")  # one row
    store.write_output("merged", merge_windows(judged.where(closed)), batch_id)
    store.write_state("open", judged.where(~closed).drop("event_ms"), batch_id)
    store.write_state("max", running, batch_id)


def tick_merge_flush(store: Store) -> None:
    """At end of input every open window is complete: emit them all."""
    open_sums = store.read_state("open")
    if open_sums is not None:
        store.write_flush("merged", merge_windows(open_sums))


def tick_merge_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                      glob: str | None = None, max_files: int | None = None, ended: bool = True) -> DataFrame:
    """Merged five-second tick windows, each emitted once when it closes.

    A window closes when the running maximum of ts_ms reaches its end; since
    later ticks are clamped to that maximum, no later tick can fall into it.
    Windows still open at the end of input are flushed.
    
    With ``ended=False`` more input will follow, and what is open waits for it.
    """
    store = store_for(spark, "tick_merge_stream", root)
    run_batches(table_stream(spark, data_dir, "ticks", glob, max_files), tick_merge_step, store)
    if ended:
        tick_merge_flush(store)
    return store.emitted("merged", MERGED_SCHEMA, flush=ended)


def pair_step(df: DataFrame, batch_id: int, store: Store) -> None:
    """Pairs completed in a batch, continuing each name's count and last value."""
    carry = store.read_state("pairs", before=batch_id)
    kept = kept_ticks(df)
    store.write_output("averages", pair_averages(kept, carry=carry), batch_id)
    store.write_state("pairs", summarize(kept, "seq", pair_scans(), keys=["name"], carry=carry),
                      batch_id)


def count_window_average_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                                glob: str | None = None,
                                max_files: int | None = None) -> DataFrame:
    """One row per completed pair of counts per tick name; half pairs are carried."""
    store = store_for(spark, "count_window_average_stream", root)
    run_batches(table_stream(spark, data_dir, "ticks", glob, max_files), pair_step, store)
    return store.emitted("averages", PAIR_SCHEMA)
