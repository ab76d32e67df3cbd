"""Application log jobs: cut the JSON payload out of raw lines and flatten it.

A raw line is a prefix (time, level, node, request id) followed by a JSON
array of objects such as {"source": {"app": ..., "mode": ...}, ...}.  The
payload is the text from the first '[{' to the end of the line; it is used
only when it is exactly one JSON array whose elements are all objects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from eventide.functions.payload import (all_objects, element_sources, json_array_elements,
                                        payload_suffix)
from eventide.session import fresh_dir
from eventide.sources.tables import read_table
from eventide.sources.warehouse import create_table, fresh_database, overwrite_partitions

DAY = "2026-03-05"


def app_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_logs")


def with_payload(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add payload, status ('no_payload', 'invalid', 'ok'), element texts and sources."""
    payload = payload_suffix(F.col(line))
    out = lines.withColumn("payload", payload)
    elems = json_array_elements(F.col("payload"))
    out = out.withColumn("_elems", F.when(all_objects(F.col("payload")), elems))
    status = (F.when(F.col("payload").isNull(), "no_payload")
               .when(F.col("_elems").isNull(), "invalid").otherwise("ok"))
    return (out.withColumn("status", status)
               .withColumn("_sources", F.when(F.col("status") == "ok",
                                              element_sources(F.col("payload"), F.col("_elems")))))


def flatten_apps(lines: DataFrame) -> DataFrame:
    """One row per payload element with its source app; bad lines give one null row."""
    p = with_payload(lines)
    return p.select("log_id", F.posexplode_outer("_sources").alias("elem_pos", "_src")).select(
        "log_id", F.col("elem_pos").cast("int").alias("elem_pos"),
        F.col("_src.app").alias("app"))


def flatten_items(lines: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """(app_name, mode) per element whose source is an object; others are dropped."""
    # Filtering on the source alone keeps Spark from parsing again for a status filter.
    p = with_payload(lines)
    return (p.select("log_id", *extra, F.posexplode_outer("_sources").alias("elem_pos", "_src"))
             .where(F.col("_src").isNotNull())
             .select("log_id", F.col("elem_pos").cast("int").alias("elem_pos"),
                     F.col("_src.app").alias("app_name"), F.col("_src.mode").alias("mode"),
                     *extra))


# --- jobs -----------------------------------------------------------------

def log_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source app of every payload element, keeping bad lines as one null row."""
    return flatten_apps(app_logs(spark, data_dir))


def log_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """(app name, mode) items of well-formed payloads."""
    return flatten_items(app_logs(spark, data_dir))


def log_payload_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: payload suffix, whether it parses, and its element count."""
    p = with_payload(app_logs(spark, data_dir))
    return p.select("log_id", "payload", "status",
                    F.when(F.col("status") == "ok", F.size("_elems")).cast("int")
                     .alias("elements"))


def app_usage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items and distinct lines per (app name, mode).

    Counted per (app, mode, line) first, so a hot app is partially aggregated
    before any shuffle and the distinct count needs no global set.
    """
    return usage_counts(log_items(spark, data_dir))


def usage_counts(items: DataFrame, *keys: str) -> DataFrame:
    """Items and distinct log lines per (app_name, mode), and per ``keys`` if given, of flattened items."""
    per_line = items.groupBy(*keys, "app_name", "mode", "log_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_line.groupBy(*keys, "app_name", "mode").agg(
        F.sum("_n").cast("bigint").alias("items"), F.count(F.lit(1)).alias("lines"))


def log_day_filter(spark: SparkSession, data_dir: str, day: str = DAY) -> DataFrame:
    """All rows received on ``day``; the predicate reaches the scan."""
    return app_logs(spark, data_dir).where(F.col("dt") == day)


def read_day_partition(spark: SparkSession, path: str, day: str) -> DataFrame:
    """One day of a log folder partitioned by dt; only that partition is listed and read."""
    days = spark.read.parquet(path)
    schema = StructType([StructField(f.name, StringType() if f.name == "dt" else f.dataType) for f in days.schema])
    return spark.read.schema(schema).parquet(path).where(F.col("dt") == day)


def log_epoch_millis(spark: SparkSession, data_dir: str, day: str = DAY) -> DataFrame:
    """Log ids of one day with their logging time in epoch milliseconds."""
    return log_day_filter(spark, data_dir, day).select(
        "log_id", F.unix_millis("logged_at").alias("logged_ms"))


def log_text_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines as text files and read them back one row per line."""
    path = fresh_dir(spark, "log-text")
    app_logs(spark, data_dir).select("line").write.mode("errorifexists") \
        .option("lineSep", "\n").text(path)
    return spark.read.option("lineSep", "\n").text(path)


def _fresh_table(spark: SparkSession, prefix: str, columns: str, partitioned_by: str) -> str:
    table = f"{fresh_database(spark, prefix)}.{prefix}"
    create_table(spark, table, columns, partitioned_by)
    return table


def load_raw_logs(lines: DataFrame, table: str) -> None:
    """Replace the table's partitions for the days present in ``lines``."""
    overwrite_partitions(lines.select(F.col("line").alias("log"), "dt"), table)


def load_log_items(lines: DataFrame, table: str) -> None:
    """Flatten lines into items and replace the partitions of the days loaded."""
    items = flatten_items(lines, extra=("dt",))
    overwrite_partitions(items.select("log_id", "elem_pos", "app_name", "mode", "dt"), table)


def ods_log_partitioned_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines into a dt-partitioned table, replacing only the days loaded."""
    table = _fresh_table(spark, "ods_log", "log STRING, dt STRING", "dt")
    load_raw_logs(app_logs(spark, data_dir), table)
    return spark.table(table).select("log", "dt")


def ods_log_items_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened (app, mode) items into a dt-partitioned table, replacing only the days loaded."""
    table = _fresh_table(spark, "ods_log_items",
                         "log_id BIGINT, elem_pos INT, app_name STRING, mode STRING, dt STRING",
                         "dt")
    load_log_items(app_logs(spark, data_dir), table)
    return spark.table(table).select("log_id", "elem_pos", "app_name", "mode", "dt")


# --- a log warehouse, and days that arrive again --------------------------------

class LogWarehouse:
    """A raw table and an item table, both partitioned by day.  Items are always built from stored raw lines."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark, self.raw, self.items = spark, f"{database}.raw_lines", f"{database}.items"
        create_table(spark, self.raw, "log_id BIGINT, log STRING, dt STRING", "dt")
        create_table(spark, self.items, "log_id BIGINT, elem_pos INT, app_name STRING, mode STRING, dt STRING", "dt")

    def load(self, lines: DataFrame) -> None:
        """Replace the days present in ``lines(log_id, line, dt)`` in both tables; other days stay as they are."""
        days = [r.dt for r in lines.select("dt").distinct().collect()]
        overwrite_partitions(lines.select("log_id", F.col("line").alias("log"), "dt"), self.raw, days)
        stored = self.spark.table(self.raw).where(F.col("dt").isin(days)).withColumnRenamed("log", "line")
        items = flatten_items(stored, extra=("dt",)).select("log_id", "elem_pos", "app_name", "mode", "dt")
        overwrite_partitions(items, self.items, days)


def without_repeats(lines: DataFrame) -> DataFrame:
    """Of the lines with the same day and text, the one with the smallest ``log_id``."""
    return lines.groupBy("dt", "line").agg(F.min("log_id").alias("log_id"))


def log_warehouse_reload(spark: SparkSession, data_dir: str, days: tuple[str, ...] = ("2026-03-07", "2026-03-08")) -> DataFrame:
    """Items per day, app and mode after the whole log was loaded and ``days`` came again without repeated lines."""
    lines = app_logs(spark, data_dir).select("log_id", "line", "dt")
    warehouse = LogWarehouse(spark, fresh_database(spark, "log_warehouse"))
    warehouse.load(lines)
    warehouse.load(without_repeats(lines.where(F.col("dt").isin(*days))))
    return usage_counts(spark.table(warehouse.items), "dt").select("dt", "app_name", "mode", "items", "lines")


# --- reference SQL (DuckDB, tables registered as views) --------------------

_PAYLOAD = """
  SELECT log_id, dt, line, payload,
    CASE WHEN payload IS NULL THEN 'no_payload'
         WHEN json_valid(payload) AND json_type(payload) = 'ARRAY'
              AND coalesce(list_bool_and(list_transform(CAST(json_extract(payload, '$[*]') AS JSON[]),
                                                       lambda x: json_type(x) = 'OBJECT')), true)
           THEN 'ok' ELSE 'invalid' END AS status
  FROM (SELECT log_id, dt, line,
               CASE WHEN strpos(line, '[{') > 0 THEN substr(line, strpos(line, '[{')) END AS payload
        FROM app_logs)
"""

_ELEMENTS = """
  SELECT log_id, dt, CAST(g.i - 1 AS INTEGER) AS elem_pos,
         json_extract(payload, '$[' || (g.i - 1) || ']') AS e
  FROM (""" + _PAYLOAD + """) p, generate_series(1, CAST(json_array_length(payload) AS BIGINT)) g(i)
  WHERE status = 'ok'
"""

LOG_PAYLOAD_EXTRACT_SQL = """
SELECT log_id, payload, status,
       CASE WHEN status = 'ok' THEN CAST(json_array_length(payload) AS INTEGER) END AS elements
FROM (""" + _PAYLOAD + ")"

LOG_APPS_SQL = """
SELECT log_id, elem_pos, json_extract_string(e, '$.source.app') AS app FROM (""" + _ELEMENTS + """)
UNION ALL
SELECT log_id, NULL, NULL FROM (""" + _PAYLOAD + """) WHERE status <> 'ok'
"""

LOG_ITEMS_SQL = """
SELECT log_id, elem_pos, json_extract_string(e, '$.source.app') AS app_name,
       json_extract_string(e, '$.source.mode') AS mode
FROM (""" + _ELEMENTS + """) WHERE json_type(e, '$.source') = 'OBJECT'
"""

APP_USAGE_COUNTS_SQL = """
SELECT app_name, mode, count(*) AS items, count(DISTINCT log_id) AS lines
FROM (""" + LOG_ITEMS_SQL + """) GROUP BY app_name, mode
"""

ODS_LOG_ITEMS_LOAD_SQL = """
SELECT log_id, elem_pos, json_extract_string(e, '$.source.app') AS app_name,
       json_extract_string(e, '$.source.mode') AS mode, dt
FROM (""" + _ELEMENTS + """) WHERE json_type(e, '$.source') = 'OBJECT'
"""

LOG_DAY_FILTER_SQL = "SELECT log_id, dt, logged_at, line FROM app_logs WHERE dt = '2026-03-05'"
LOG_EPOCH_MILLIS_SQL = ("SELECT log_id, epoch_us(logged_at) // 1000 AS logged_ms FROM app_logs "
                        "WHERE dt = '2026-03-05'")
LOG_TEXT_ROUNDTRIP_SQL = "SELECT line AS value FROM app_logs"
ODS_LOG_PARTITIONED_LOAD_SQL = "SELECT line AS log, dt FROM app_logs"

LOG_WAREHOUSE_RELOAD_SQL = """
WITH i AS (""" + ODS_LOG_ITEMS_LOAD_SQL + """),
kept AS (SELECT min(log_id) AS log_id FROM app_logs WHERE dt IN ('2026-03-07', '2026-03-08') GROUP BY dt, line)
SELECT dt, app_name, mode, count(*) AS items, count(DISTINCT log_id) AS lines FROM i
WHERE dt NOT IN ('2026-03-07', '2026-03-08') OR log_id IN (SELECT log_id FROM kept)
GROUP BY dt, app_name, mode
"""
