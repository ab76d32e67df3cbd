"""Control-feed jobs as streams: running and wall-clock word counts, live rules and factors.

Rules, factors and early values arrive interleaved with the data they act
on, possibly in the same micro-batch.  Each batch runs the batch operator in
seq order, starting from the state the earlier batches left: the rule table,
the latest factor and the values still waiting for one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.text import by_non_word, by_space
from eventide.operators import rules as rule_ops
from eventide.operators.ordering import summarize
from eventide.plans.feed import count_words, parsed_values, tokens_and_rules, values_and_factors
from eventide.streaming.microbatch import Store, run_batches, store_for, table_stream

WORD_COUNT_SCHEMA = T.StructType([T.StructField("word", T.StringType()),
                                  T.StructField("count", T.LongType())])
ARRIVAL_WORD_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()),
                                    T.StructField("word", T.StringType()),
                                    T.StructField("count", T.LongType())])
WINDOW_WORD_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()),
                                   T.StructField("window_end", T.TimestampType()),
                                   T.StructField("word", T.StringType()),
                                   T.StructField("count", T.LongType())])
REPLACED_SCHEMA = T.StructType([T.StructField("seq", T.LongType()),
                                T.StructField("pos", T.IntegerType()),
                                T.StructField("token", T.StringType()),
                                T.StructField("output", T.StringType())])
SUM_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()),
                          T.StructField("parity", T.LongType()),
                          T.StructField("total", T.LongType())])
SCALED_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in
                              ("value_seq", "value", "factor", "product", "release_seq")])


def _feed_stream(spark: SparkSession, data_dir: str, glob: str | None,
                 max_files: int | None) -> DataFrame:
    return table_stream(spark, data_dir, "control_feed", glob, max_files)


def _write_full(df: DataFrame, batch_id: int, store: Store) -> None:
    store.write_output("counts", df, batch_id)


def running_word_count(spark: SparkSession, data_dir: str, root: str | None = None,
                       glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Word counts since the stream began, the full table re-emitted on every trigger.

    The counts are Spark's own streaming aggregation state (complete mode),
    kept in the checkpoint; each trigger's full table is written under its
    batch id and the latest one is returned.
    """
    store = store_for(spark, "running_word_count", root)
    lines = _feed_stream(spark, data_dir, glob, max_files).where(F.col("topic") == "words")
    counts = count_words(lines)
    q = (counts.writeStream.outputMode("complete")
         .foreachBatch(lambda df, batch_id: _write_full(df, batch_id, store))
         .option("checkpointLocation", store.checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    out = store.outputs("counts", WORD_COUNT_SCHEMA)
    last = out.agg(F.max("batch").alias("_last"))
    return out.join(last, out["batch"] == last["_last"]).select("word", "count")


def _write_updates(df: DataFrame, batch_id: int, store: Store) -> None:
    store.write_output("counts", df, batch_id)


def processing_time_word_count_stream(spark: SparkSession, data_dir: str,
                                      root: str | None = None, glob: str | None = None,
                                      max_files: int | None = None,
                                      size: str = "3 seconds") -> DataFrame:
    """Word counts per window of the wall-clock time at which each line is read.

    Every micro-batch stamps its rows with the batch's processing time; a
    zero-delay watermark on that stamp lets Spark drop the state of windows
    that can no longer grow.  Updated counts are written per batch, and the
    latest count per (window, word) is returned.
    """
    store = store_for(spark, "processing_time_word_count_stream", root)
    lines = (_feed_stream(spark, data_dir, glob, max_files).where(F.col("topic") == "words")
             .withColumn("read_at", F.current_timestamp())
             .withWatermark("read_at", "0 seconds"))
    counts = (lines.select("read_at", F.explode(by_space(F.col("line"))).alias("word"))
                   .groupBy(F.window("read_at", size).alias("w"), "word")
                   .agg(F.count(F.lit(1)).alias("count"))
                   .select(F.col("w.start").alias("window_start"),
                           F.col("w.end").alias("window_end"), "word", "count"))
    q = (counts.writeStream.outputMode("update")
         .foreachBatch(lambda df, batch_id: _write_updates(df, batch_id, store))
         .option("checkpointLocation", store.checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return store.latest("counts", WINDOW_WORD_SCHEMA, ["window_start", "word"])


def rules_step(df: DataFrame, batch_id: int, store: Store) -> None:
    """Replace the batch's tokens with the rule table as it stood before each token."""
    carry = store.read_state("rules", before=batch_id)
    tokens, rules = tokens_and_rules(df)
    store.write_output("replaced", rule_ops.replace_by_rules(tokens, rules, carry=carry),
                       batch_id)
    rule_rows = rule_ops.keyed_rule_rows(tokens.limit(0), rules)
    table = summarize(rule_rows, "seq", [rule_ops.rule_scan()], keys=["_key"],
                      tiebreak=["pos"], carry=carry)
    store.write_state("rules", table, batch_id)


def replace_by_rules_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                            glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Token replacement with rules that arrive on the same stream as the tokens.

    The rule table (latest rule per token) is the carried state; within a
    batch a rule applies only to tokens with a larger seq.
    """
    store = store_for(spark, "replace_by_rules_stream", root)
    run_batches(_feed_stream(spark, data_dir, glob, max_files), rules_step, store)
    return store.emitted("replaced", REPLACED_SCHEMA)


def factor_step(df: DataFrame, batch_id: int, store: Store) -> None:
    """Scale the batch's values, starting from the stored factor and waiting values."""
    carry = store.read_state("factor", before=batch_id)
    waiting = store.read_state("waiting", before=batch_id)
    values, factors = values_and_factors(df)
    emitted, still = rule_ops.scale_step(values, factors, waiting=waiting, carry=carry)
    store.write_output("scaled", emitted, batch_id)
    store.write_state("waiting", still, batch_id)
    factor = summarize(rule_ops.factor_rows(values, factors), "seq", [rule_ops.factor_scan()],
                       carry=carry)
    store.write_state("factor", factor, batch_id)


def scale_by_factor_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                           glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Value scaling by the latest factor, with factor and early values kept as state."""
    store = store_for(spark, "scale_by_factor_stream", root)
    run_batches(_feed_stream(spark, data_dir, glob, max_files), factor_step, store)
    return store.emitted("scaled", SCALED_SCHEMA)


def arrival_window_sum_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                              glob: str | None = None, max_files: int | None = None,
                              size: str = "5 seconds", lateness: str | None = None) -> DataFrame:
    """Sums of odd and of even values per arrival window, as a continuous job.

    Windows are on the recorded arrival time.  Spark's windowed aggregation
    in update mode keeps the sums in its checkpointed state and writes the
    windows each trigger changed; the latest sum per (window, parity) is
    returned.  Arrival time is only nearly ascending, so by default no
    watermark drops anything (the state is a few rows per window); a
    ``lateness`` bound lets Spark forget windows older than that.
    """
    store = store_for(spark, "arrival_window_sum_stream", root)
    v = parsed_values(_feed_stream(spark, data_dir, glob, max_files)
                      .where(F.col("topic") == "values"))
    if lateness:
        v = v.withWatermark("recv_ts", lateness)
    sums = (v.groupBy(F.window("recv_ts", size).alias("w"), "parity")
             .agg(F.sum("value").alias("total"))
             .select(F.col("w.start").alias("window_start"), "parity", "total"))
    q = (sums.writeStream.outputMode("update")
         .foreachBatch(lambda df, batch_id: _write_updates(df, batch_id, store))
         .option("checkpointLocation", store.checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return store.latest("counts", SUM_SCHEMA, ["window_start", "parity"])


def windowed_word_count_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                               glob: str | None = None, max_files: int | None = None,
                               size: str = "3 seconds", lateness: str | None = None) -> DataFrame:
    """Non-word-separated tokens per arrival-time window, as a continuous job.

    The same windows as the processing-time count, but on the arrival time
    recorded with each line, so a replay gives the same windows.  Spark's
    update-mode aggregation keeps the counts; the latest count per (window,
    word) is returned.  ``lateness`` optionally bounds how long windows are
    kept open.
    """
    store = store_for(spark, "windowed_word_count_stream", root)
    lines = _feed_stream(spark, data_dir, glob, max_files).where(F.col("topic") == "words")
    if lateness:
        lines = lines.withWatermark("recv_ts", lateness)
    counts = (lines.select(F.window("recv_ts", size).alias("w"),
                           F.explode(by_non_word(F.col("line"))).alias("word"))
                   .groupBy("w", "word").agg(F.count(F.lit(1)).alias("count"))
                   .select(F.col("w.start").alias("window_start"), "word", "count"))
    q = (counts.writeStream.outputMode("update")
         .foreachBatch(lambda df, batch_id: _write_updates(df, batch_id, store))
         .option("checkpointLocation", store.checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return store.latest("counts", ARRIVAL_WORD_SCHEMA, ["window_start", "word"])
