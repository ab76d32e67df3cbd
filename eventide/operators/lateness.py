"""Bounded-delay watermarks, lateness classes and window firings over arrival order.

The watermark after a row is the largest event time of all rows so far (over
every key) minus ``delay``.  A row is judged with the watermark left by the
rows before it.  For a row in the tumbling window [start, start + size), with
``last = start + size - 1``:

* on_time        no earlier row, or watermark <  last
* late_accepted  last <= watermark < last + lateness
* too_late       watermark >= last + lateness (sent to a side output)

A window fires once when the watermark first reaches ``last`` (if it holds
on-time rows), again after each accepted late row, and at end of input if it
never fired.  The running maximum is an ordered scan, so no step needs the
whole input in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.ordering import DEFAULT_ROWS_PER_BUCKET, Scan, ordered_scan

ON_TIME, LATE, TOO_LATE = "on_time", "late_accepted", "too_late"


def watermark_trace(rows: DataFrame, delay_ms: int = 3000, seq: str = "seq",
                    event: str = "event_ms",
                    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                    carry: DataFrame | None = None) -> DataFrame:
    """Add max_event_ms, watermark_ms (after the row) and prev_watermark_ms (before it).

    ``carry`` (one row, column _prev_max) is the largest event time of earlier input.
    """
    s = ordered_scan(rows, seq, [Scan("_prev_max", "max", F.col(event))],
                     rows_per_bucket=rows_per_bucket, carry=carry)
    mx = F.greatest(F.col("_prev_max"), F.col(event))
    return (s.withColumn("max_event_ms", mx)
             .withColumn("watermark_ms", F.col("max_event_ms") - delay_ms)
             .withColumn("prev_watermark_ms", F.col("_prev_max") - delay_ms)
             .drop("_prev_max"))


def classify(traced: DataFrame, size_ms: int = 5000, lateness_ms: int = 2000,
             event: str = "event_ms") -> DataFrame:
    """Add window_start_ms and status from prev_watermark_ms."""
    start = F.floor(F.col(event) / size_ms).cast("bigint") * size_ms
    last = F.col("window_start_ms") + (size_ms - 1)
    wm = F.col("prev_watermark_ms")
    status = (F.when(wm.isNull() | (wm < last), ON_TIME)
               .when(wm < last + lateness_ms, LATE).otherwise(TOO_LATE))
    return traced.withColumn("window_start_ms", start).withColumn("status", status)


def first_crossing(rows: DataFrame, starts: DataFrame, threshold_offset: int,
                   size_ms: int = 5000, seq: str = "seq", event: str = "event_ms",
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """For each window start, the first seq whose running max reaches start + offset.

    The running maximum reaches a value X exactly at the first row with event
    time >= X, so the answer is the smallest seq among rows with event time >=
    start + offset.  Rows are reduced to one minimum seq per size-aligned cell
    of ``event - offset``; a suffix minimum over cells (a reversed ordered
    scan) then answers every window start at once.
    """
    cell = F.floor((F.col(event) - threshold_offset) / size_ms).cast("bigint") * size_ms
    cells = (rows.groupBy(cell.alias("_key")).agg(F.min(seq).alias("_min_seq"))
                 .withColumn("_is_start", F.lit(False)))
    asked = (starts.select(F.col("window_start_ms").alias("_key")).distinct()
                   .withColumn("_min_seq", F.lit(None).cast("bigint"))
                   .withColumn("_is_start", F.lit(True)))
    both = cells.unionByName(asked).withColumn("_neg_key", -F.col("_key"))
    scanned = ordered_scan(both, "_neg_key",
                           [Scan("trigger_seq", "min", F.col("_min_seq"), inclusive=True)],
                           tiebreak=["_is_start"], rows_per_bucket=rows_per_bucket)
    return (scanned.where(F.col("_is_start"))
                   .select(F.col("_key").alias("window_start_ms"), "trigger_seq"))


def window_firings(classified: DataFrame, keys: list[str], size_ms: int = 5000,
                   delay_ms: int = 3000, name: str = "name", event: str = "event_ms",
                   seq: str = "seq",
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Every result the late-data window job emits, per key and window.

    Output: keys..., window_start_ms, firing_no, kind, trigger_seq, names,
    num, last_event_ms.  The on-time part of a window is aggregated once; each
    late firing adds the late rows up to itself.
    """
    gkeys = keys + ["window_start_ms"]
    entry = F.struct(F.col(seq).alias("s"), F.col(name).alias("n"))
    on_time = (classified.where(F.col("status") == ON_TIME).groupBy(*gkeys)
               .agg(F.array_join(F.transform(F.sort_array(F.collect_list(entry)),
                                             lambda x: x["n"]), " ").alias("_on_names"),
                    F.count(F.lit(1)).alias("_on_num"),
                    F.max_by(F.col(event), F.col(seq)).alias("_on_last")))
    triggers = first_crossing(classified, on_time, size_ms - 1 + delay_ms, size_ms, seq, event,
                              rows_per_bucket)
    regular = (on_time.join(triggers, ["window_start_ms"], "left")
               .select(*gkeys, F.lit(1).alias("firing_no"),
                       F.when(F.col("trigger_seq").isNull(), "final").otherwise("regular")
                        .alias("kind"),
                       "trigger_seq", F.col("_on_names").alias("names"),
                       F.col("_on_num").alias("num"), F.col("_on_last").alias("last_event_ms")))

    w = Window.partitionBy(*gkeys).orderBy(seq).rowsBetween(Window.unboundedPreceding, 0)
    late = (classified.where(F.col("status") == LATE)
            .select(*gkeys, seq, event,
                    F.array_join(F.collect_list(F.col(name)).over(w), " ").alias("_late_names"),
                    F.count(F.lit(1)).over(w).alias("_late_num")))
    late = late.join(on_time, gkeys, "left")
    late_out = late.select(
        *gkeys,
        (F.col("_late_num") + F.when(F.col("_on_num").isNotNull(), 1).otherwise(0))
        .cast("int").alias("firing_no"),
        F.lit("late").alias("kind"), F.col(seq).alias("trigger_seq"),
        F.concat_ws(" ", F.col("_on_names"), F.col("_late_names")).alias("names"),
        (F.coalesce(F.col("_on_num"), F.lit(0)) + F.col("_late_num")).alias("num"),
        F.col(event).alias("last_event_ms"))
    return regular.unionByName(late_out)
