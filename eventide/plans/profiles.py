"""User profiles that are kept up to date as batches of behaviour records arrive."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from eventide.plans.behavior import behavior_log
from eventide.plans.visitors import COLUMNS, RECORD_DDL, SAVES, as_date, day_of, usable_records
from eventide.session import setting, written
from eventide.sources.warehouse import append_by_position, bucket_count, create_table, fresh_database, overwrite_partitions

ACTIVITY_DDL = ("user_id BIGINT, category_id INT, first_s BIGINT, last_s BIGINT, views BIGINT, saves BIGINT, "
                "purchases BIGINT, dt STRING")
PROFILE = ["user_id", "first_s", "last_s", "active_days", "views", "saves", "purchases", "top_category_id"]
PROFILE_DDL = ("user_id BIGINT, first_s BIGINT, last_s BIGINT, active_days BIGINT, views BIGINT, saves BIGINT, "
               "purchases BIGINT, top_category_id INT, part INT")
# Parts of the profile table; a batch rewrites those that hold its users.
PROFILE_PARTS = 64
# Records in a bucket of users, which one task loads and sums up.
RECORDS_PER_BUCKET = 500_000


@dataclass(frozen=True)
class ProfileTables:
    """Tables of one profile store: the batch being loaded, records by day, each user's activity by day and category, and profiles.

    All but the profiles are stored in the same buckets of users.  Records are
    shuffled once, when their batch arrives; later steps find them in place.
    """

    batch: str
    records: str
    activity: str
    profiles: str

    @classmethod
    def in_database(cls, database: str) -> ProfileTables:
        return cls(f"{database}.batch", f"{database}.records", f"{database}.activity", f"{database}.profiles")

    def create(self, spark: SparkSession, records: int = 0) -> None:
        """Create the tables that don't exist, with buckets for about as many ``records`` as the store will hold."""
        buckets = max(spark.sparkContext.defaultParallelism, math.ceil(records / RECORDS_PER_BUCKET))
        create_table(spark, self.batch, RECORD_DDL, None, "user_id", buckets)
        create_table(spark, self.records, RECORD_DDL, "dt", "user_id", buckets)
        create_table(spark, self.activity, ACTIVITY_DDL, "dt", "user_id", buckets)
        create_table(spark, self.profiles, PROFILE_DDL, "part")


def daily_activity(records: DataFrame) -> DataFrame:
    """What each user did per day and category."""
    return records.groupBy("user_id", "category_id", "dt").agg(
        F.min("ts_s").alias("first_s"), F.max("ts_s").alias("last_s"), F.count_if(F.col("behavior") == "pv").alias("views"),
        F.count_if(F.col("behavior").isin(*SAVES)).alias("saves"), F.count_if(F.col("behavior") == "buy").alias("purchases")).select(
        "user_id", "category_id", "first_s", "last_s", "views", "saves", "purchases", "dt")


def profiles_of(activity: DataFrame) -> DataFrame:
    """One profile per user; of several favourite categories the smallest id counts."""
    counts = ("views", "saves", "purchases")
    # A day counts with the first of its categories, so that one pass over the activity is enough.
    first = F.row_number().over(Window.partitionBy("user_id", "dt").orderBy("category_id")) == 1
    by_category = activity.withColumn("first", first).groupBy("user_id", "category_id").agg(
        F.min("first_s").alias("first_s"), F.max("last_s").alias("last_s"), F.count_if("first").alias("active_days"), *[F.sum(x).alias(x) for x in counts])
    size = F.col("views") + F.col("saves") + F.col("purchases")
    return by_category.groupBy("user_id").agg(
        F.min("first_s").alias("first_s"), F.max("last_s").alias("last_s"), *[F.sum(x).alias(x) for x in ("active_days", *counts)],
        F.max_by("category_id", F.struct(size, -F.col("category_id").cast("long"))).alias("top_category_id")).select(PROFILE)


def load_profiles(batch: DataFrame, tables: ProfileTables) -> None:
    """Add a batch of behaviour records to the store and bring the profiles of its users up to date.

    Records that the store holds already are not added again, so batches may
    overlap, repeat or come in any order.  Each step takes its input from the
    tables that the step before it wrote.  A load that broke off is mended by
    loading the batch again.  Only the batch's days are read from the records,
    and only its users' activity is summed up anew.
    """
    spark = batch.sparkSession
    records = usable_records(batch).select(*COLUMNS, as_date(day_of("ts_s")).cast("string").alias("dt"))
    part = F.pmod(F.xxhash64("user_id"), F.lit(PROFILE_PARTS)).cast("int").alias("part")
    # The batch's days and its parts of the profile table are noted while it is written.
    present = Observation()
    records.repartition(bucket_count(spark, tables.batch), "user_id").distinct().observe(
        present, F.collect_set("dt").alias("days"), F.collect_set(part).alias("parts")).write.insertInto(tables.batch, overwrite=True)
    new = spark.table(tables.batch)
    if new.isEmpty():
        return
    days, touched = present.get["days"], present.get["parts"]
    # Equal records lie in the same bucket, so buckets are merged in place.  By default
    # Spark shuffles both sides of a join by more columns than the bucket's.
    stored = spark.table(tables.records).where(F.col("dt").isin(days)).hint("merge")
    with setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"):
        append_by_position(new.join(stored, [*COLUMNS, "dt"], "left_anti"), tables.records)
    overwrite_partitions(daily_activity(spark.table(tables.records).where(F.col("dt").isin(days))), tables.activity, dealt=True)

    users = new.select("user_id").distinct()
    fresh = profiles_of(spark.table(tables.activity).join(users, "user_id", "left_semi")).select(*PROFILE, part)
    others = spark.table(tables.profiles).where(F.col("part").isin(touched)).join(users, "user_id", "left_anti")
    # The parts that are replaced are also read, so the new ones are stored first.
    overwrite_partitions(written(fresh.unionByName(others), "profiles"), tables.profiles)


def user_profiles(spark: SparkSession, data_dir: str, batches: int = 2) -> DataFrame:
    """Load the behaviour log in batches of equal time spans and read the profiles back."""
    tables = ProfileTables.in_database(fresh_database(spark, "profiles"))
    log = behavior_log(spark, data_dir)
    first, last, records = log.agg(F.min("ts_s"), F.max("ts_s"), F.count(F.lit(1))).first()
    tables.create(spark, records)
    if first is not None:
        number = F.floor((F.col("ts_s") - first) * batches / (last - first + 1))
        for i in range(batches):
            load_profiles(log.where(number == i), tables)
    return spark.table(tables.profiles).select(PROFILE)


# --- reference SQL (DuckDB, tables registered as views) --------------------

USER_PROFILES_SQL = """
WITH r AS (
  SELECT DISTINCT * FROM behavior_log
  WHERE behavior IN ('pv', 'buy', 'cart', 'fav') AND user_id IS NOT NULL AND item_id IS NOT NULL
    AND category_id IS NOT NULL AND ts_s IS NOT NULL),
top AS (
  SELECT user_id, category_id FROM r GROUP BY user_id, category_id
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category_id) = 1)
SELECT user_id, min(ts_s) AS first_s, max(ts_s) AS last_s, count(DISTINCT ts_s // 86400) AS active_days,
       count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior IN ('cart', 'fav')) AS saves,
       count(*) FILTER (behavior = 'buy') AS purchases, any_value(top.category_id) AS top_category_id
FROM r JOIN top USING (user_id) GROUP BY user_id
"""
