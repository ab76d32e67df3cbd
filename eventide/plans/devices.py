"""Device lifecycle jobs over (seq, entity_id, op, ts_ms) events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.ordering import DEFAULT_ROWS_PER_BUCKET, Scan, ordered_scan
from eventide.operators.sequences import heartbeat_segments, registered_spans, state_fold
from eventide.sources.tables import read_table

TIMEOUT_MS = 5000
HOUR_MS = 3_600_000

# Lifecycle transitions (state, event, next state) in declaration order; for a
# repeated (state, event) the first declared one wins.
LIFECYCLE = [
    ("NEW", "register", "LIVE"),
    ("LIVE", "ping", "LIVE"),
    ("LIVE", "unregister", "GONE"),
    ("GONE", "register", "LIVE"),
    ("LIVE", "register", "LIVE"),
    ("LIVE", "unregister", "NEW"),
]
INITIAL_STATE = "NEW"


def device_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "device_log")


def heartbeat_expiry(spark: SparkSession, data_dir: str,
                     rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Each time an entity went silent for more than the timeout and expired."""
    seg = heartbeat_segments(device_log(spark, data_dir), TIMEOUT_MS,
                             rows_per_bucket=rows_per_bucket)
    return (seg.where(F.col("outcome") == "expired")
               .select("entity_id", "registered_seq", "last_seen_ms",
                       (F.col("last_seen_ms") + TIMEOUT_MS).alias("expired_at_ms")))


def live_entities(spark: SparkSession, data_dir: str,
                  rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Entities still registered and not expired at the end of the log."""
    seg = heartbeat_segments(device_log(spark, data_dir), TIMEOUT_MS,
                             rows_per_bucket=rows_per_bucket)
    return seg.where(F.col("outcome") == "live").select("entity_id", "registered_seq",
                                                       "last_seen_ms")


def live_hours(spans: DataFrame) -> DataFrame:
    """Per UTC hour, the most entities live at one moment and their live time added up.

    ``spans(entity_id, registered_seq, started_ms, ended_ms)`` of one entity may
    overlap.  Each is cut to what the entity's earlier ones don't cover, and
    then at full hours.  Arrivals and departures are summed per millisecond, so
    an hour has a bounded number of rows to put in order, however many entities
    there are.
    """
    covered = ordered_scan(
        spans.where("ended_ms > started_ms"), "started_ms", [Scan("covered_ms", "max", "ended_ms")], keys=["entity_id"],
        tiebreak=["registered_seq"], bucket=F.floor(F.col("started_ms") / HOUR_MS))
    apart = covered.select(F.greatest("started_ms", "covered_ms").alias("a"), F.col("ended_ms").alias("b")).where("a < b")
    hours = F.sequence(F.floor(F.col("a") / HOUR_MS), F.floor((F.col("b") - 1) / HOUR_MS))
    start = F.col("hour_no") * HOUR_MS
    parts = apart.select("a", "b", F.explode(hours).alias("hour_no")).select(
        "hour_no", (F.greatest("a", start) - start).alias("a"), (F.least("b", start + HOUR_MS) - start).alias("b"))
    change = F.explode(F.array(F.struct(F.col("a").alias("at"), F.lit(1).alias("n")), F.struct(F.col("b").alias("at"), F.lit(-1).alias("n"))))
    changes = parts.select("hour_no", change.alias("c")).groupBy("hour_no", F.col("c.at").alias("at")).agg(F.sum("c.n").alias("n"))
    live = F.sum("n").over(Window.partitionBy("hour_no").orderBy("at"))
    return changes.withColumn("live", live).groupBy("hour_no").agg(
        F.max("live").alias("peak"), F.sum(-F.col("n") * F.col("at")).alias("live_ms")).select(
        F.timestamp_millis(start).alias("hour"), "peak", "live_ms")


def live_entities_by_hour(spark: SparkSession, data_dir: str,
                          rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """How many entities were live at the same time, hour by hour, and for how long in total."""
    return live_hours(registered_spans(device_log(spark, data_dir), TIMEOUT_MS, rows_per_bucket=rows_per_bucket))


def state_machine_replay(spark: SparkSession, data_dir: str,
                         rows_per_bucket: int = 200_000) -> DataFrame:
    """Final lifecycle state per entity with accepted and rejected event counts."""
    return state_fold(device_log(spark, data_dir), LIFECYCLE, INITIAL_STATE,
                      rows_per_bucket=rows_per_bucket)


# --- reference SQL (DuckDB, tables registered as views): row-at-a-time models

_HEARTBEAT_MODEL = """
WITH RECURSIVE
e AS (SELECT entity_id, seq, op, ts_ms,
             row_number() OVER (PARTITION BY entity_id ORDER BY seq) AS rn
      FROM device_log WHERE op IN ('register', 'ping', 'unregister')),
r AS (
  SELECT entity_id, CAST(0 AS BIGINT) AS rn, false AS live, CAST(NULL AS BIGINT) AS last_seen,
         CAST(NULL AS BIGINT) AS reg_seq, CAST(NULL AS BIGINT) AS exp_last,
         CAST(NULL AS BIGINT) AS exp_reg
  FROM (SELECT DISTINCT entity_id FROM e)
  UNION ALL
  SELECT r.entity_id, e.rn,
    CASE WHEN e.op = 'register' THEN true WHEN e.op = 'unregister' THEN false
         ELSE r.live AND NOT (e.ts_ms - r.last_seen > 5000) END,
    CASE WHEN e.op = 'register' THEN e.ts_ms
         WHEN e.op = 'ping' AND r.live AND NOT (e.ts_ms - r.last_seen > 5000) THEN e.ts_ms
         ELSE r.last_seen END,
    CASE WHEN e.op = 'register' THEN e.seq ELSE r.reg_seq END,
    CASE WHEN r.live AND e.ts_ms - r.last_seen > 5000 THEN r.last_seen END,
    CASE WHEN r.live AND e.ts_ms - r.last_seen > 5000 THEN r.reg_seq END
  FROM r JOIN e ON e.entity_id = r.entity_id AND e.rn = r.rn + 1),
fin AS (SELECT * FROM r QUALIFY rn = max(rn) OVER (PARTITION BY entity_id)),
latest AS (SELECT max(ts_ms) AS a FROM device_log)
"""

HEARTBEAT_EXPIRY_SQL = _HEARTBEAT_MODEL + """
SELECT entity_id, exp_reg AS registered_seq, exp_last AS last_seen_ms,
       exp_last + 5000 AS expired_at_ms FROM r WHERE exp_last IS NOT NULL
UNION ALL
SELECT entity_id, reg_seq, last_seen, last_seen + 5000 FROM fin, latest
WHERE live AND a - last_seen > 5000
"""

LIVE_ENTITIES_SQL = _HEARTBEAT_MODEL + """
SELECT entity_id, reg_seq AS registered_seq, last_seen AS last_seen_ms FROM fin, latest
WHERE live AND a - last_seen <= 5000
"""

LIVE_ENTITIES_BY_HOUR_SQL = _HEARTBEAT_MODEL + """,
s AS (SELECT r.*, e.op, e.ts_ms, lag(r.live) OVER w AS was_live, lag(r.reg_seq) OVER w AS was_reg
      FROM r JOIN e ON e.entity_id = r.entity_id AND e.rn = r.rn
      WINDOW w AS (PARTITION BY r.entity_id ORDER BY r.rn)),
ends AS (
  SELECT entity_id, exp_reg AS seq, exp_last + 5000 AS b FROM s WHERE exp_last IS NOT NULL
  UNION ALL
  SELECT entity_id, was_reg, ts_ms FROM s WHERE was_live AND exp_last IS NULL AND op <> 'ping'
  UNION ALL
  SELECT entity_id, reg_seq, least(a, last_seen + 5000) FROM fin, latest WHERE live),
spans AS (SELECT ends.entity_id, e.ts_ms AS a, b FROM ends JOIN e USING (entity_id, seq) WHERE b > e.ts_ms),
marks AS (
  SELECT a AS t FROM spans UNION SELECT b FROM spans UNION
  SELECT unnest(generate_series(min(a) // 3600000, max(b) // 3600000 + 1)) * 3600000 FROM spans),
parts AS (SELECT t, lead(t) OVER (ORDER BY t) AS u FROM marks),
level AS (SELECT t, u, count(DISTINCT entity_id) AS n FROM parts JOIN spans ON a <= t AND b >= u GROUP BY t, u)
SELECT to_timestamp(t // 3600000 * 3600) AS hour, max(n) AS peak, CAST(sum(n * (u - t)) AS BIGINT) AS live_ms
FROM level GROUP BY 1
"""

STATE_MACHINE_REPLAY_SQL = """
WITH RECURSIVE
t AS (SELECT * FROM (VALUES (1, 'NEW', 'register', 'LIVE'), (2, 'LIVE', 'ping', 'LIVE'),
                            (3, 'LIVE', 'unregister', 'GONE'), (4, 'GONE', 'register', 'LIVE'),
                            (5, 'LIVE', 'register', 'LIVE'), (6, 'LIVE', 'unregister', 'NEW'))
               v(k, state, ev, nxt)
      QUALIFY k = min(k) OVER (PARTITION BY state, ev)),
e AS (SELECT entity_id, seq, op, row_number() OVER (PARTITION BY entity_id ORDER BY seq) AS rn
      FROM device_log),
r AS (
  SELECT entity_id, CAST(0 AS BIGINT) AS rn, 'NEW' AS state, CAST(0 AS BIGINT) AS acc,
         CAST(0 AS BIGINT) AS rej
  FROM (SELECT DISTINCT entity_id FROM e)
  UNION ALL
  SELECT r.entity_id, e.rn, coalesce(t.nxt, r.state),
         r.acc + CASE WHEN t.nxt IS NOT NULL THEN 1 ELSE 0 END,
         r.rej + CASE WHEN t.nxt IS NULL THEN 1 ELSE 0 END
  FROM r JOIN e ON e.entity_id = r.entity_id AND e.rn = r.rn + 1
  LEFT JOIN t ON t.state = r.state AND t.ev = e.op)
SELECT r.entity_id, r.state AS final_state, r.acc AS accepted, r.rej AS rejected,
       m.last_seq
FROM r JOIN (SELECT entity_id, max(seq) AS last_seq, count(*) AS n FROM device_log
             GROUP BY entity_id) m ON m.entity_id = r.entity_id AND r.rn = m.n
"""
