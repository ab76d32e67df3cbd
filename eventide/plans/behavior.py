"""Hot-items jobs over user behaviour events (user, item, category, behaviour, time).

A view is a row whose behaviour is exactly 'pv'.  Windows are one hour long,
start every five minutes, are aligned to the epoch and half-open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.windows import ranked_report, sliding_counts, top_n_per_group
from eventide.session import fresh_dir
from eventide.sources.tables import BEHAVIOR_SCHEMA, read_table

VIEW = "pv"
SIZE = "60 minutes"
SLIDE = "5 minutes"
TOP_N = 3


def behavior_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "behavior_log")


def filter_behavior(df: DataFrame, value: str = VIEW) -> DataFrame:
    """Rows whose behaviour equals ``value`` exactly (case and spaces matter)."""
    return df.where(F.col("behavior") == F.lit(value))


def views(df: DataFrame) -> DataFrame:
    """Views with a known item and time, as the windowed jobs count them."""
    return filter_behavior(df).where(F.col("item_id").isNotNull() & F.col("ts_s").isNotNull())


def item_window_counts(df: DataFrame) -> DataFrame:
    """View count per item and sliding window."""
    v = views(df).select("item_id", F.timestamp_seconds("ts_s").alias("ts"))
    return sliding_counts(v, ["item_id"], "ts", SIZE, SLIDE, "view_count")


def rank_items(counts: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` most-viewed items of each window (ties broken by item id)."""
    ranked = top_n_per_group(counts, ["window_end"], "view_count", ["item_id"], n, "item_rank")
    return ranked.select("window_end", "item_rank", "item_id", "view_count")


def hot_items_of(df: DataFrame, n: int = TOP_N) -> DataFrame:
    return rank_items(item_window_counts(df), n)


# --- jobs -----------------------------------------------------------------

def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every five minutes, the three most-viewed items of the past hour."""
    return hot_items_of(behavior_log(spark, data_dir))


def hot_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One printable block per window with its ranked items."""
    return ranked_report(hot_items(spark, data_dir))


def sliding_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """View count per item for every one-hour window sliding by five minutes."""
    return item_window_counts(behavior_log(spark, data_dir))


def view_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-view records only, all columns unchanged."""
    return filter_behavior(behavior_log(spark, data_dir))


def hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every five minutes, the three categories with the most views in the past hour."""
    df = filter_behavior(behavior_log(spark, data_dir))
    v = (df.where(F.col("category_id").isNotNull() & F.col("ts_s").isNotNull())
           .select("category_id", F.timestamp_seconds("ts_s").alias("ts")))
    counts = sliding_counts(v, ["category_id"], "ts", SIZE, SLIDE, "view_count")
    ranked = top_n_per_group(counts, ["window_end"], "view_count", ["category_id"], TOP_N,
                             "category_rank")
    return ranked.select("window_end", "category_rank", "category_id", "view_count")


def top_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over the whole history, the three most-viewed items of each category."""
    df = filter_behavior(behavior_log(spark, data_dir))
    counts = (df.where(F.col("item_id").isNotNull() & F.col("category_id").isNotNull())
                .groupBy("category_id", "item_id").agg(F.count(F.lit(1)).alias("view_count")))
    ranked = top_n_per_group(counts, ["category_id"], "view_count", ["item_id"], TOP_N, "item_rank")
    return ranked.select("category_id", "item_rank", "item_id", "view_count")


def sliding_behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per exact behaviour value and sliding window."""
    df = behavior_log(spark, data_dir)
    v = (df.where(F.col("behavior").isNotNull() & F.col("ts_s").isNotNull())
           .select("behavior", F.timestamp_seconds("ts_s").alias("ts")))
    counts = sliding_counts(v, ["behavior"], "ts", SIZE, SLIDE, "events")
    return counts.select("window_end", "behavior", "events")


def write_behavior_csv(df: DataFrame, path: str) -> None:
    """Headerless CSV in the field order of the declared schema.

    Leading and trailing spaces are kept, a null is written as an empty field
    and an empty string as a quoted empty field, so both survive a reload.
    """
    (df.select([f.name for f in BEHAVIOR_SCHEMA.fields]).write.mode("errorifexists")
       .option("header", "false")
       .option("ignoreLeadingWhiteSpace", "false")
       .option("ignoreTrailingWhiteSpace", "false")
       .csv(path))


# An empty unquoted field reads as null by itself; the null marker is moved off
# the empty string so that a quoted empty field reads back as ''.
_READ_NULL_MARKER = "\u0000"


def read_behavior_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless behaviour CSV under the declared schema; bad rows fail the job."""
    return (spark.read.schema(BEHAVIOR_SCHEMA)
            .option("header", "false")
            .option("mode", "FAILFAST")
            .option("nullValue", _READ_NULL_MARKER)
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("enforceSchema", "true")
            .csv(path))


def behavior_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write behaviour records as headerless CSV and load them back by position."""
    path = fresh_dir(spark, "behavior-csv")
    write_behavior_csv(behavior_log(spark, data_dir), path)
    return read_behavior_csv(spark, path)


# --- reference SQL (DuckDB, tables registered as views) --------------------

HOT_ITEMS_SQL = """
WITH v AS (
  SELECT item_id, ts_s FROM behavior_log
  WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts_s IS NOT NULL),
c AS (
  SELECT (CAST(floor(ts_s / 300.0) AS BIGINT) + i) * 300 AS end_s, item_id,
         count(*) AS view_count
  FROM v, range(1, 13) r(i) GROUP BY 1, 2)
SELECT to_timestamp(end_s) AS window_end,
       CAST(row_number() OVER (PARTITION BY end_s ORDER BY view_count DESC, item_id) AS INTEGER)
         AS item_rank,
       item_id, view_count
FROM c QUALIFY item_rank <= 3
"""

SLIDING_ITEM_COUNTS_SQL = """
WITH v AS (
  SELECT item_id, ts_s FROM behavior_log
  WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts_s IS NOT NULL)
SELECT to_timestamp(end_s - 3600) AS window_start, to_timestamp(end_s) AS window_end,
       item_id, count(*) AS view_count
FROM (SELECT (CAST(floor(ts_s / 300.0) AS BIGINT) + i) * 300 AS end_s, item_id
      FROM v, range(1, 13) r(i))
GROUP BY end_s, item_id
"""

VIEW_FILTER_SQL = "SELECT * FROM behavior_log WHERE behavior = 'pv'"

HOT_CATEGORIES_SQL = """
WITH v AS (
  SELECT category_id, ts_s FROM behavior_log
  WHERE behavior = 'pv' AND category_id IS NOT NULL AND ts_s IS NOT NULL),
c AS (
  SELECT (CAST(floor(ts_s / 300.0) AS BIGINT) + i) * 300 AS end_s, category_id,
         count(*) AS view_count
  FROM v, range(1, 13) r(i) GROUP BY 1, 2)
SELECT to_timestamp(end_s) AS window_end,
       CAST(row_number() OVER (PARTITION BY end_s ORDER BY view_count DESC, category_id)
            AS INTEGER) AS category_rank,
       category_id, view_count
FROM c QUALIFY category_rank <= 3
"""

TOP_ITEMS_PER_CATEGORY_SQL = """
WITH c AS (
  SELECT category_id, item_id, count(*) AS view_count FROM behavior_log
  WHERE behavior = 'pv' AND item_id IS NOT NULL AND category_id IS NOT NULL
  GROUP BY 1, 2)
SELECT category_id,
       CAST(row_number() OVER (PARTITION BY category_id ORDER BY view_count DESC, item_id)
            AS INTEGER) AS item_rank,
       item_id, view_count
FROM c QUALIFY item_rank <= 3
"""

SLIDING_BEHAVIOR_COUNTS_SQL = """
SELECT to_timestamp(end_s) AS window_end, behavior, count(*) AS events
FROM (SELECT (CAST(floor(ts_s / 300.0) AS BIGINT) + i) * 300 AS end_s, behavior
      FROM behavior_log, range(1, 13) r(i)
      WHERE behavior IS NOT NULL AND ts_s IS NOT NULL)
GROUP BY end_s, behavior
"""

BEHAVIOR_CSV_LOAD_SQL = "SELECT user_id, item_id, category_id, behavior, ts_s FROM behavior_log"

HOT_ITEMS_REPORT_SQL = """
WITH h AS (""" + HOT_ITEMS_SQL + """)
SELECT window_end,
       'window end: ' || strftime(make_timestamp(epoch_us(window_end) - 1000),
                                  '%Y-%m-%d %H:%M:%S.%g') || chr(10) ||
       string_agg('No' || (item_rank - 1) || ': item=' || item_id || ' views=' || view_count,
                  chr(10) ORDER BY item_rank) AS report,
       CAST(count(*) AS INTEGER) AS items
FROM h GROUP BY window_end
"""
