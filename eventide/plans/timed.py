"""Late-data window jobs over socket text lines 'index,name,yyyy-MM-dd HH:mm:ss'.

Event time is the third field read as UTC; windows are five seconds, the
watermark trails the largest event time by three seconds and a window accepts
late rows for two more seconds.  ``seq`` is the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.numbers import parse_int32
from eventide.functions.times import parse_utc_seconds_text
from eventide.operators import lateness as late_ops
from eventide.operators.ordering import DEFAULT_ROWS_PER_BUCKET
from eventide.sources.tables import read_table

SIZE_MS = 5000
DELAY_MS = 3000
LATENESS_MS = 2000


def parse_timed_records(lines: DataFrame) -> DataFrame:
    """(seq, line) to (seq, idx, name, event_ms, num, valid); bad lines are flagged.

    Fields are split on ',' after dropping trailing empty fields; fields after
    the third are ignored.  A line is valid with an integer index and a strict
    'yyyy-MM-dd HH:mm:ss' time; the name is kept exactly as written.
    """
    fields = F.split(F.regexp_replace(F.col("line"), ",+\\z", ""), ",", -1)
    idx = parse_int32(F.get(fields, 0))
    event_ms = parse_utc_seconds_text(F.get(fields, 2))
    valid = (F.size(fields) >= 3) & idx.isNotNull() & event_ms.isNotNull()
    valid = F.coalesce(valid, F.lit(False))
    return lines.select(
        "seq",
        F.when(valid, idx).alias("idx"),
        F.when(valid, F.get(fields, 1)).alias("name"),
        F.when(valid, event_ms).alias("event_ms"),
        F.when(valid, F.lit(1).cast("bigint")).alias("num"),
        valid.alias("valid"))


def timed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_timed_records(read_table(spark, data_dir, "timed_lines"))


def classified_records(spark: SparkSession, data_dir: str,
                       rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    valid = timed_records(spark, data_dir).where(F.col("valid"))
    traced = late_ops.watermark_trace(valid, DELAY_MS, rows_per_bucket=rows_per_bucket)
    return late_ops.classify(traced, SIZE_MS, LATENESS_MS)


# --- jobs -----------------------------------------------------------------

def timed_record_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed timed records, with lines that fail to parse flagged invalid."""
    return timed_records(spark, data_dir)


def watermark_trace(spark: SparkSession, data_dir: str,
                    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per valid record: running max event time and the watermark after and before it."""
    valid = timed_records(spark, data_dir).where(F.col("valid"))
    return late_ops.watermark_trace(valid, DELAY_MS, rows_per_bucket=rows_per_bucket).select(
        "seq", "event_ms", "max_event_ms", "watermark_ms", "prev_watermark_ms")


def lateness_status(spark: SparkSession, data_dir: str,
                    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Each valid record classified on time, late but accepted, or too late."""
    c = classified_records(spark, data_dir, rows_per_bucket)
    return c.select("seq", "idx", "window_start_ms",
                    F.col("prev_watermark_ms").alias("watermark_ms"), "status")


def lateness_summary(spark: SparkSession, data_dir: str,
                     rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per index: on-time, late-accepted and too-late counts; one extra row of parse failures."""
    c = classified_records(spark, data_dir, rows_per_bucket)
    per_idx = c.groupBy("idx").agg(
        F.count(F.when(F.col("status") == late_ops.ON_TIME, 1)).alias("on_time"),
        F.count(F.when(F.col("status") == late_ops.LATE, 1)).alias("late_accepted"),
        F.count(F.when(F.col("status") == late_ops.TOO_LATE, 1)).alias("too_late"),
        F.lit(0).cast("bigint").alias("invalid"))
    bad = timed_records(spark, data_dir).agg(
        F.lit(None).cast("int").alias("idx"), F.lit(0).cast("bigint").alias("on_time"),
        F.lit(0).cast("bigint").alias("late_accepted"), F.lit(0).cast("bigint").alias("too_late"),
        F.count(F.when(~F.col("valid"), 1)).alias("invalid"))
    return per_idx.unionByName(bad)


def late_side_output(spark: SparkSession, data_dir: str,
                     rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Records that arrive after their window's allowed lateness, unchanged."""
    c = classified_records(spark, data_dir, rows_per_bucket)
    return (c.where(F.col("status") == late_ops.TOO_LATE)
             .select("seq", "idx", "name", "event_ms", "num"))


def late_window_firings(spark: SparkSession, data_dir: str,
                        rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Every firing of the late-data job: regular, one per accepted late row, and final."""
    c = classified_records(spark, data_dir, rows_per_bucket)
    f = late_ops.window_firings(c, ["idx"], SIZE_MS, DELAY_MS, rows_per_bucket=rows_per_bucket)
    return f.select("idx", "window_start_ms", "firing_no", "kind", "trigger_seq", "names",
                    "num", "last_event_ms")


def tumbling_reduce(spark: SparkSession, data_dir: str,
                    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Final content of each index's window: names in arrival order, count, last arrival's time."""
    c = classified_records(spark, data_dir, rows_per_bucket)
    acc = c.where(F.col("status").isin(late_ops.ON_TIME, late_ops.LATE))
    entry = F.struct(F.col("seq").alias("s"), F.col("name").alias("n"))
    return acc.groupBy("idx", "window_start_ms").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(entry)), lambda x: x["n"]), " ")
         .alias("names"),
        F.count(F.lit(1)).alias("num"),
        F.max_by("event_ms", "seq").alias("last_event_ms"))


# --- reference SQL (DuckDB, tables registered as views) --------------------

_PARSED = """
SELECT seq,
  CASE WHEN ok THEN CAST(f[1] AS INTEGER) END AS idx,
  CASE WHEN ok THEN f[2] END AS name,
  CASE WHEN ok THEN epoch_ms(strptime(f[3], '%Y-%m-%d %H:%M:%S')) END AS event_ms,
  CASE WHEN ok THEN CAST(1 AS BIGINT) END AS num,
  ok AS valid
FROM (
  SELECT seq, f,
    coalesce(len(f) >= 3 AND regexp_full_match(f[1], '-?[0-9]+')
      AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
      AND regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(f[3], '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) AS ok
  FROM (SELECT seq, CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                         ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
        FROM timed_lines))
"""

TIMED_RECORD_PARSE_SQL = _PARSED

WATERMARK_TRACE_SQL = """
SELECT seq, event_ms, max_event_ms, max_event_ms - 3000 AS watermark_ms,
       lag(max_event_ms) OVER (ORDER BY seq) - 3000 AS prev_watermark_ms
FROM (SELECT seq, event_ms, max(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                                                 AND CURRENT ROW) AS max_event_ms
      FROM (""" + _PARSED + """) WHERE valid)
"""

_STATUS = """
SELECT seq, idx, name, event_ms, num, ws AS window_start_ms, wm AS watermark_ms,
  CASE WHEN wm IS NULL OR wm < ws + 4999 THEN 'on_time'
       WHEN wm < ws + 4999 + 2000 THEN 'late_accepted' ELSE 'too_late' END AS status
FROM (SELECT *, CAST(floor(event_ms / 5000) AS BIGINT) * 5000 AS ws,
             max(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - 3000 AS wm
      FROM (""" + _PARSED + """) WHERE valid)
"""

LATENESS_STATUS_SQL = "SELECT seq, idx, window_start_ms, watermark_ms, status FROM (" + _STATUS + ")"

LATENESS_SUMMARY_SQL = """
SELECT idx, count(*) FILTER (WHERE status = 'on_time') AS on_time,
       count(*) FILTER (WHERE status = 'late_accepted') AS late_accepted,
       count(*) FILTER (WHERE status = 'too_late') AS too_late, CAST(0 AS BIGINT) AS invalid
FROM (""" + _STATUS + """) GROUP BY idx
UNION ALL
SELECT NULL, 0, 0, 0, count(*) FILTER (WHERE NOT valid) FROM (""" + _PARSED + ")"

LATE_SIDE_OUTPUT_SQL = ("SELECT seq, idx, name, event_ms, num FROM (" + _STATUS
                        + ") WHERE status = 'too_late'")

TUMBLING_REDUCE_SQL = """
SELECT idx, window_start_ms, string_agg(name, ' ' ORDER BY seq) AS names, count(*) AS num,
       arg_max(event_ms, seq) AS last_event_ms
FROM (""" + _STATUS + """) WHERE status IN ('on_time', 'late_accepted')
GROUP BY idx, window_start_ms
"""

LATE_WINDOW_FIRINGS_SQL = """
WITH v AS (""" + _PARSED + """ ),
s AS (""" + _STATUS + """),
acc AS (SELECT * FROM s WHERE status IN ('on_time', 'late_accepted')),
g AS (SELECT idx, window_start_ms, max(seq) AS bound,
             (SELECT min(v.seq) FROM v WHERE v.valid AND v.event_ms >= window_start_ms + 7999) AS t
      FROM acc WHERE status = 'on_time' GROUP BY idx, window_start_ms),
fir AS (
  SELECT idx, window_start_ms, CASE WHEN t IS NULL THEN 'final' ELSE 'regular' END AS kind,
         t AS trigger_seq, bound FROM g
  UNION ALL
  SELECT idx, window_start_ms, 'late', seq, seq FROM acc WHERE status = 'late_accepted')
SELECT f.idx, f.window_start_ms,
       CAST(row_number() OVER (PARTITION BY f.idx, f.window_start_ms
                               ORDER BY f.trigger_seq NULLS LAST) AS INTEGER) AS firing_no,
       f.kind, f.trigger_seq, string_agg(a.name, ' ' ORDER BY a.seq) AS names,
       count(*) AS num, arg_max(a.event_ms, a.seq) AS last_event_ms
FROM fir f JOIN acc a ON a.idx = f.idx AND a.window_start_ms = f.window_start_ms
                      AND a.seq <= f.bound
GROUP BY f.idx, f.window_start_ms, f.kind, f.trigger_seq
"""
