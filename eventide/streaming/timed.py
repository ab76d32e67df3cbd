"""The late-data window job as a stream, with late re-firings and a side output.

Lines arrive in seq order.  Each row is judged against the watermark left by
the rows before it (the running maximum event time, carried across batches),
so lateness does not depend on where micro-batches are cut.  Carried state:

* ``max``: the running maximum event time (one row);
* ``open``: on-time content of windows that have not fired yet;
* ``fired``: content and firing count of windows that fired (or received a
  late row) and can still accept late rows; dropped once the watermark has
  passed their allowed lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators import lateness as late_ops
from eventide.operators.ordering import Scan, summarize
from eventide.plans.timed import DELAY_MS, LATENESS_MS, SIZE_MS, parse_timed_records
from eventide.streaming.microbatch import Store, run_batches, store_for, table_stream

FIRING_SCHEMA = T.StructType([T.StructField("idx", T.IntegerType()),
                              T.StructField("window_start_ms", T.LongType()),
                              T.StructField("firing_no", T.IntegerType()),
                              T.StructField("kind", T.StringType()),
                              T.StructField("trigger_seq", T.LongType()),
                              T.StructField("names", T.StringType()),
                              T.StructField("num", T.LongType()),
                              T.StructField("last_event_ms", T.LongType())])
SIDE_SCHEMA = T.StructType([T.StructField("seq", T.LongType()),
                            T.StructField("idx", T.IntegerType()),
                            T.StructField("name", T.StringType()),
                            T.StructField("event_ms", T.LongType()),
                            T.StructField("num", T.LongType())])
KEYS = ["idx", "window_start_ms"]
STATUS_COLUMNS = [(late_ops.ON_TIME, "on_time"), (late_ops.LATE, "late_accepted"),
                  (late_ops.TOO_LATE, "too_late")]
STATUS_SCHEMA = T.StructType([T.StructField("idx", T.IntegerType())]
                             + [T.StructField(n, T.LongType()) for _, n in STATUS_COLUMNS])
INVALID_SCHEMA = T.StructType([T.StructField("seq", T.LongType())])


def _names_in_order(seq: str = "seq", name: str = "name"):
    entry = F.struct(F.col(seq).alias("s"), F.col(name).alias("n"))
    return F.array_join(F.transform(F.sort_array(F.collect_list(entry)), lambda x: x["n"]), " ")


def _firing(df: DataFrame, firing_no, kind, trigger_seq, names, num, last) -> DataFrame:
    return df.select(F.col("idx").cast("int").alias("idx"), "window_start_ms",
                     firing_no.cast("int").alias("firing_no"), kind.alias("kind"),
                     trigger_seq.cast("bigint").alias("trigger_seq"), names.alias("names"),
                     num.cast("bigint").alias("num"), last.cast("bigint").alias("last_event_ms"))


def late_window_step(df: DataFrame, batch_id: int, store: Store, size_ms: int = SIZE_MS,
                     delay_ms: int = DELAY_MS, lateness_ms: int = LATENESS_MS) -> None:
    carry = store.read_state("max", before=batch_id)
    open_w = store.read_state("open", before=batch_id)
    fired = store.read_state("fired", before=batch_id)
    parsed = parse_timed_records(df.select("seq", "line"))
    store.write_output("invalid", parsed.where(~F.col("valid")).select("seq"), batch_id)
    valid = parsed.where(F.col("valid"))
    traced = late_ops.watermark_trace(
        valid, delay_ms,
        carry=None if carry is None else carry.select(F.col("event_ms").alias("_prev_max")))
    # Classified rows feed every output of the batch; keep them for its duration.
    rows = late_ops.classify(traced, size_ms, lateness_ms).persist()
    store.write_output("side", rows.where(F.col("status") == late_ops.TOO_LATE)
                                   .select("seq", "idx", "name", "event_ms", "num"), batch_id)
    store.write_output("status", rows.groupBy("idx").agg(
        *[F.count(F.when(F.col("status") == st, 1)).alias(name) for st, name in STATUS_COLUMNS]),
        batch_id)

    # On-time content, appended to what earlier batches left open.
    on = (rows.where(F.col("status") == late_ops.ON_TIME).groupBy(*KEYS)
              .agg(_names_in_order().alias("names"), F.count(F.lit(1)).alias("num"),
                   F.max_by("event_ms", "seq").alias("last_event_ms")))
    if open_w is not None:
        on = (on.join(open_w.withColumnRenamed("names", "_n0").withColumnRenamed("num", "_c0")
                            .withColumnRenamed("last_event_ms", "_l0"), KEYS, "full")
                .select(*KEYS, F.concat_ws(" ", "_n0", "names").alias("names"),
                        (F.coalesce("_c0", F.lit(0)) + F.coalesce("num", F.lit(0))).alias("num"),
                        F.coalesce("last_event_ms", "_l0").alias("last_event_ms")))

    # A window fires at the first row that lifts the watermark past its end.
    triggers = late_ops.first_crossing(valid, on, size_ms - 1 + delay_ms, size_ms)
    on = on.join(triggers, ["window_start_ms"], "left")
    now_fired = on.where(F.col("trigger_seq").isNotNull())
    store.write_output("firings", _firing(now_fired, F.lit(1), F.lit("regular"),
                                          F.col("trigger_seq"), F.col("names"), F.col("num"),
                                          F.col("last_event_ms")), batch_id)
    store.write_state("open", on.where(F.col("trigger_seq").isNull()).drop("trigger_seq"),
                      batch_id)

    # Late rows re-fire their window with everything accepted so far.
    prior = now_fired.select(*KEYS, "names", "num", F.lit(1).cast("bigint").alias("fired"))
    if fired is not None:
        prior = prior.unionByName(fired)
    w = Window.partitionBy(*KEYS).orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    late = (rows.where(F.col("status") == late_ops.LATE)
                .select(*KEYS, "seq", "event_ms",
                        F.array_join(F.collect_list("name").over(w), " ").alias("_late_names"),
                        F.count(F.lit(1)).over(w).alias("_late_num")))
    late = late.join(prior, KEYS, "left")
    refired = _firing(late, F.coalesce("fired", F.lit(0)) + F.col("_late_num"), F.lit("late"),
                      F.col("seq"), F.concat_ws(" ", "names", "_late_names"),
                      F.coalesce("num", F.lit(0)) + F.col("_late_num"), F.col("event_ms"))
    store.write_output("late_firings", refired, batch_id)

    running = summarize(valid, "seq", [Scan("event_ms", "max", F.col("event_ms"))], carry=carry)
    last_late = (refired.groupBy(*KEYS)
                 .agg(F.max_by(F.struct("names", "num", F.col("firing_no").cast("bigint")
                                        .alias("fired")), "firing_no").alias("_s"))
                 .select(*KEYS, "_s.names", "_s.num", "_s.fired"))
    kept = prior.join(last_late.select(*KEYS), KEYS, "left_anti").unionByName(last_late)
    # A window accepts late rows while the watermark is below its end plus lateness.
    alive = F.coalesce(F.col("event_ms") - delay_ms < F.col("window_start_ms") + (size_ms - 1)
                       + lateness_ms, F.lit(True))
    kept = kept.join(F.broadcast(running), F.lit(True), "left").where(alive).drop("event_ms")
    store.write_state("fired", kept, batch_id)
    store.write_state("max", running, batch_id)
    rows.unpersist()


def late_window_flush(store: Store) -> None:
    """Windows whose watermark never passed their end fire once, finally, at end of input."""
    open_w = store.read_state("open")
    if open_w is not None:
        store.write_flush("firings", _firing(open_w, F.lit(1), F.lit("final"),
                                             F.lit(None), F.col("names"), F.col("num"),
                                             F.col("last_event_ms")))


def run_late_window(spark: SparkSession, data_dir: str, root: str | None = None,
                    glob: str | None = None, max_files: int | None = None, ended: bool = True) -> Store:
    """Run the late-data window job over all available lines; return its store.

    With ``ended=False`` more input will follow, and what is open waits for it.
    """
    store = store_for(spark, "late_window_stream", root)
    run_batches(table_stream(spark, data_dir, "timed_lines", glob, max_files),
                late_window_step, store)
    if ended:
        late_window_flush(store)
    return store


def firings_of(store: Store) -> DataFrame:
    return (store.emitted("firings", FIRING_SCHEMA, flush=True)
                 .unionByName(store.emitted("late_firings", FIRING_SCHEMA)))


def side_output_of(store: Store) -> DataFrame:
    """The too-late rows, written to their own sink."""
    return store.emitted("side", SIDE_SCHEMA)


def late_window_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                       glob: str | None = None, max_files: int | None = None, ended: bool = True) -> DataFrame:
    """Every firing of the late-data window job run as a stream.

    With ``ended=False`` more input will follow, and what is open waits for it.
    """
    return firings_of(run_late_window(spark, data_dir, root, glob, max_files, ended))


def lateness_summary_of(store: Store) -> DataFrame:
    """Per index, on-time, late-accepted and too-late counts, plus one row of parse failures."""
    per_idx = (store.emitted("status", STATUS_SCHEMA).groupBy("idx")
                    .agg(*[F.sum(n).alias(n) for _, n in STATUS_COLUMNS])
                    .withColumn("invalid", F.lit(0).cast("bigint")))
    bad = store.emitted("invalid", INVALID_SCHEMA).agg(
        F.lit(None).cast("int").alias("idx"),
        *[F.lit(0).cast("bigint").alias(n) for _, n in STATUS_COLUMNS],
        F.count(F.lit(1)).alias("invalid"))
    return per_idx.unionByName(bad)


def lateness_summary_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                            glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Lateness counts per index kept by the late-data stream as it classifies rows."""
    return lateness_summary_of(run_late_window(spark, data_dir, root, glob, max_files))
