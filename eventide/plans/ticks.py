"""Jobs over a named tick source: (seq, name, count, ts_ms).

The tick job clamps each tick's event time to the running maximum timestamp,
so an out-of-order tick moves into the current five-second window, sums
counts per name and window, then merges all names of a window into one record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ordering import DEFAULT_ROWS_PER_BUCKET, Scan, ordered_scan
from eventide.sources.tables import read_table

SIZE_MS = 5000


def ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ticks")


def kept_ticks(df: DataFrame) -> DataFrame:
    return df.where(F.col("name").isNotNull() & F.col("count").isNotNull())


def clamp_event_time(df: DataFrame, size_ms: int = SIZE_MS,
                     rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                     carry: DataFrame | None = None) -> DataFrame:
    """Add event_ms (running max of ts_ms in seq order), moved and window_start_ms.

    ``carry`` (one row, column event_ms) is the maximum of earlier input.
    """
    s = ordered_scan(df, "seq", [Scan("event_ms", "max", F.col("ts_ms"), inclusive=True)],
                     rows_per_bucket=rows_per_bucket, carry=carry)
    return (s.withColumn("moved", F.col("event_ms") > F.col("ts_ms"))
             .withColumn("window_start_ms",
                         F.floor(F.col("event_ms") / size_ms).cast("bigint") * size_ms))


def tumbling_sums(clamped: DataFrame) -> DataFrame:
    """Per (name, window): summed count, first tick's own timestamp and seq."""
    return clamped.groupBy("name", "window_start_ms").agg(
        F.sum("count").alias("total"),
        F.min_by("ts_ms", "seq").alias("first_ts_ms"),
        F.min("seq").alias("first_seq"))


def merge_windows(sums: DataFrame) -> DataFrame:
    """One record per window: names joined by '_' in order of first arrival."""
    entry = F.struct(F.col("first_seq").alias("s"), F.col("name").alias("n"))
    return sums.groupBy("window_start_ms").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(entry)), lambda x: x["n"]), "_")
         .alias("names"),
        F.sum("total").alias("total"),
        F.min_by("first_ts_ms", "first_seq").alias("first_ts_ms"))


def pair_scans(value: str = "count") -> list[Scan]:
    """Position within the key and the previous value, as running scans."""
    return [Scan("_before", "count", F.lit(1)), Scan("_prev", "last", F.col(value))]


def pair_averages(df: DataFrame, key: str = "name", value: str = "count",
                  rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                  carry: DataFrame | None = None) -> DataFrame:
    """Per key, the truncated mean of each consecutive pair of values in seq order.

    The position within the key and the previous value come from a keyed
    ordered scan, so a hot key is split by arrival range.
    """
    s = ordered_scan(df, "seq", pair_scans(value), keys=[key], rows_per_bucket=rows_per_bucket,
                     carry=carry)
    done = s.where(F.col("_before") % 2 == 1)
    return done.select(
        key, ((F.col("_before") + 1) / 2).cast("bigint").alias("pair_no"),
        F.col("seq").alias("last_seq"),
        F.expr(f"(_prev + `{value}`) div 2").alias("average"))


# --- jobs -----------------------------------------------------------------

def tick_clamped_time(spark: SparkSession, data_dir: str,
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Each kept tick with its clamped event time and window."""
    c = clamp_event_time(kept_ticks(ticks(spark, data_dir)), rows_per_bucket=rows_per_bucket)
    return c.select("seq", "name", "count", "ts_ms", "event_ms", "moved", "window_start_ms")


def tick_tumbling_sum(spark: SparkSession, data_dir: str,
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Summed count per name and clamped five-second window."""
    c = clamp_event_time(kept_ticks(ticks(spark, data_dir)), rows_per_bucket=rows_per_bucket)
    return tumbling_sums(c).select("name", "window_start_ms", "total", "first_ts_ms", "first_seq")


def tick_window_merge(spark: SparkSession, data_dir: str,
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The tick job end to end: clamp, sum per name and window, merge names per window."""
    c = clamp_event_time(kept_ticks(ticks(spark, data_dir)), rows_per_bucket=rows_per_bucket)
    return merge_windows(tumbling_sums(c))


def ascending_watermark_trace(spark: SparkSession, data_dir: str,
                              rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per tick: the watermark before it under ascending time, and whether it was out of order."""
    s = ordered_scan(ticks(spark, data_dir), "seq", [Scan("prev_max_ms", "max", F.col("ts_ms"))],
                     rows_per_bucket=rows_per_bucket)
    return s.select("seq", "ts_ms", "prev_max_ms",
                    (F.col("prev_max_ms") - 1).alias("watermark_ms"),
                    F.coalesce(F.col("ts_ms") < F.col("prev_max_ms"), F.lit(False))
                     .alias("out_of_order"))


def count_window_average(spark: SparkSession, data_dir: str,
                         rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per tick name, the integer mean of each consecutive pair of counts."""
    return pair_averages(kept_ticks(ticks(spark, data_dir)), rows_per_bucket=rows_per_bucket)


# --- reference SQL (DuckDB, tables registered as views) --------------------

_CLAMPED = """
SELECT seq, name, count, ts_ms, event_ms, event_ms > ts_ms AS moved,
       CAST(floor(event_ms / 5000) AS BIGINT) * 5000 AS window_start_ms
FROM (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                AS event_ms
      FROM ticks WHERE name IS NOT NULL AND count IS NOT NULL)
"""

TICK_CLAMPED_TIME_SQL = _CLAMPED

TICK_TUMBLING_SUM_SQL = """
SELECT name, window_start_ms, CAST(sum(count) AS BIGINT) AS total,
       arg_min(ts_ms, seq) AS first_ts_ms, min(seq) AS first_seq
FROM (""" + _CLAMPED + ") GROUP BY name, window_start_ms"

TICK_WINDOW_MERGE_SQL = """
SELECT window_start_ms, string_agg(name, '_' ORDER BY first_seq) AS names,
       CAST(sum(total) AS BIGINT) AS total, arg_min(first_ts_ms, first_seq) AS first_ts_ms
FROM (""" + TICK_TUMBLING_SUM_SQL + ") GROUP BY window_start_ms"

ASCENDING_WATERMARK_TRACE_SQL = """
SELECT seq, ts_ms, prev_max_ms, prev_max_ms - 1 AS watermark_ms,
       coalesce(ts_ms < prev_max_ms, false) AS out_of_order
FROM (SELECT seq, ts_ms, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                                          AND 1 PRECEDING) AS prev_max_ms FROM ticks)
"""

COUNT_WINDOW_AVERAGE_SQL = """
SELECT name, CAST((rn + 1) / 2 AS BIGINT) AS pair_no, seq AS last_seq,
       CAST(trunc((prev + count) / 2) AS BIGINT) AS average
FROM (SELECT name, seq, count,
             row_number() OVER (PARTITION BY name ORDER BY seq) - 1 AS rn,
             lag(count) OVER (PARTITION BY name ORDER BY seq) AS prev
      FROM ticks WHERE name IS NOT NULL AND count IS NOT NULL)
WHERE rn % 2 = 1
"""
