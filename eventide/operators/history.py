"""What had happened on the same account before each transaction, as known when it arrived.

History has two conditions: a smaller arrival number and a time that isn't
later.  Rows that arrive in order of time meet both at once, so for them one
running sum over time is enough.  Only rows that come late need more.  They are
numbered by arrival, and those that came before a transaction are taken from
blocks of 1, 2, 4, ... rows: one for each binary digit of their number.  Blocks
are summed over time like the rows in order.

Accounts are dealt among tasks whole.  Only those with very many transactions
are spread over tasks.  Their sums run over one row per second and account, so
such an account has no more rows than the log has seconds.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.ordering import DEFAULT_ROWS_PER_BUCKET, Scan, null_safe_join, ordered_scan
from eventide.operators.skew import busy_keys
from eventide.session import written

DAY_S = 86_400
MINUTE_S = 60
IN_ORDER = "array(struct(-1 AS level, 0L AS block))"


def _blocks(number: str, digits: str, digit: int) -> Column:
    """Level and block for each of the lowest ``digits`` binary digits of ``number`` that equal ``digit``."""
    return F.expr(f"transform(filter(sequence(0, {digits} - 1), l -> (shiftright({number}, l) & 1) = {digit}), "
                  f"l -> struct(l AS level, shiftright({number}, l + 1) AS block))")


def earlier_activity(txns: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Features of the history of each of ``txns(txn_id, account_id, amount, ts_s)``.

    The history of a transaction is every one of the same account with a
    smaller ``txn_id`` and a time that isn't later.  Returns ``txn_id``,
    ``account_id``, number and total of its transactions in the last minute and
    day, ``usual_amount`` (mean of all) and ``since_last_s``.  Amounts that are
    null or not finite count as transactions only.  ``txn_id`` is unique.

    A task takes about a tenth of ``rows_per_bucket`` transactions, as they are
    held several times.  Accounts with a hundredth are spread over tasks.
    """
    finite = F.when(F.abs("amount") < float("inf"), F.col("amount"))
    rows = txns.select("txn_id", "account_id", "ts_s", finite.alias("amount"))
    count, is_busy = busy_keys(rows, "account_id", rows_per_bucket // 100)
    parts = max(1, math.ceil(10 * count / rows_per_bucket))
    if is_busy is None:
        return _activity(rows, parts)
    return _activity(rows.where(~is_busy), parts).unionByName(_activity_across_tasks(rows.where(is_busy), rows_per_bucket))


def _numbered(rows: DataFrame, **scan) -> DataFrame:
    """Add whether a transaction comes late, and how many late ones of its account came before it."""
    seen = ordered_scan(rows, "txn_id", [Scan("latest_s", "max", "ts_s")], keys=["account_id"], **scan)
    late = F.coalesce(F.col("ts_s") < F.col("latest_s"), F.lit(False))
    return ordered_scan(seen.withColumn("late", late), "txn_id", [Scan("late_before", "count", F.when(F.col("late"), 1))], keys=["account_id"], **scan)


def _activity(rows: DataFrame, parts: int) -> DataFrame:
    """Features for accounts that fit in a task: one shuffle by account serves every step."""
    account = Window.partitionBy("account_id")
    numbered = _numbered(rows.repartition(parts, "account_id"), max_buckets=1).select(
        "*", F.row_number().over(account.orderBy("txn_id")).alias("number"), F.length(F.bin(F.count_if("late").over(account))).alias("digits"))
    asked = F.concat(F.expr(IN_ORDER), _blocks("late_before", "length(bin(late_before))", 1))
    entered = F.when(F.col("late"), _blocks("late_before", "digits", 0)).otherwise(F.expr(IN_ORDER))
    runs = numbered.select("txn_id", "account_id", "ts_s", "number", "amount", asked.alias("asked"), entered.alias("entered")).withColumn(
        "run", F.explode(F.array_union("asked", "entered")))
    enters = F.array_contains("entered", F.col("run"))
    key = ["txn_id", "account_id", "ts_s", "number"]
    line = runs.select(*key, "run", F.array_contains("asked", F.col("run")).alias("asks"),
                       F.when(enters, 1).alias("n"), F.when(enters, F.col("amount")).alias("amount"))

    start, before = Window.unboundedPreceding, -1
    same = Window.partitionBy("account_id", "run", "ts_s").orderBy("txn_id", F.desc_nulls_last("n")).rowsBetween(start, before)
    ever = Window.partitionBy("account_id", "run").orderBy("ts_s")
    minute, day, all_before = (ever.rangeBetween(x, before) for x in (1 - MINUTE_S, 1 - DAY_S, start))
    line = line.select("*", F.count("n").over(same).alias("same_n"), F.count("amount").over(same).alias("same_paid"),
                       F.coalesce(F.sum("amount").over(same), F.lit(0.0)).alias("same_amount"))
    # For an unknown time, a range holds all rows without one.
    timed = F.col("ts_s").isNotNull()
    last_s = F.when(timed, F.max(F.when(F.col("n") > 0, F.col("ts_s"))).over(all_before))

    def total(column: Column, same: str) -> Column:
        return F.coalesce(column, F.lit(0)) + F.col(same)

    found = line.select(
        *key, "asks", total(F.count("n").over(minute), "same_n").alias("minute_n"), total(F.sum("amount").over(minute), "same_amount").alias("minute_amount"),
        total(F.when(timed, F.count("n").over(day)), "same_n").alias("day_n"), total(F.when(timed, F.sum("amount").over(day)), "same_amount").alias("day_amount"),
        total(F.when(timed, F.count("amount").over(all_before)), "same_paid").alias("paid"),
        total(F.when(timed, F.sum("amount").over(all_before)), "same_amount").alias("amount"),
        F.when(F.col("same_n") > 0, F.lit(0)).otherwise(F.col("ts_s") - last_s).alias("since_last_s")).where("asks")
    return found.groupBy(key).agg(
        F.sum("minute_n").alias("minute_count"), F.sum("minute_amount").alias("minute_amount"), F.sum("day_n").alias("day_count"),
        F.sum("day_amount").alias("day_amount"), F.when(F.sum("paid") > 0, F.sum("amount") / F.sum("paid")).alias("usual_amount"),
        F.min("since_last_s").cast("long").alias("since_last_s")).drop("ts_s", "number")


def _activity_across_tasks(rows: DataFrame, rows_per_bucket: int) -> DataFrame:
    """Features for accounts with very many transactions."""
    rows = written(_numbered(rows, rows_per_bucket=rows_per_bucket), "arrivals")
    late_rows = rows.where("late")
    totals = late_rows.groupBy("account_id").agg(F.length(F.bin(F.count("*"))).alias("digits"))
    sources = rows.where("not late").withColumn("runs", F.expr(IN_ORDER)).unionByName(
        null_safe_join(late_rows, totals, ["account_id"]).withColumn("runs", _blocks("late_before", "digits", 0)).drop("digits"))
    # What came in the same second is found directly.
    same = Window.partitionBy("account_id", "ts_s").orderBy("txn_id").rowsBetween(Window.unboundedPreceding, -1)
    wanted = rows.select(
        "txn_id", "account_id", "ts_s", F.count("txn_id").over(same).alias("same_n"), F.count("amount").over(same).alias("same_paid"),
        F.coalesce(F.sum("amount").over(same), F.lit(0.0)).alias("same_amount"),
        F.concat(F.expr(IN_ORDER), _blocks("late_before", "length(bin(late_before))", 1)).alias("runs"))
    wanted = wanted.withColumn("run", F.explode("runs")).drop("runs")
    sums = _sums_before(sources.select("account_id", F.explode("runs").alias("run"), "ts_s", "amount"),
                        wanted.select("account_id", "run", "ts_s").distinct())

    found = null_safe_join(wanted, sums, ["account_id", "run", "ts_s"])
    every = found.groupBy("txn_id", "account_id", "ts_s", "same_n", "same_paid", "same_amount").agg(
        *[F.coalesce(F.sum(x), F.lit(0)).alias(x) for x in ("minute_n", "minute_amount", "day_n", "day_amount", "paid", "amount")],
        F.max("last_s").alias("last_s"))
    paid = F.col("paid") + F.col("same_paid")
    return every.select(
        "txn_id", "account_id",
        (F.col("minute_n") + F.col("same_n")).alias("minute_count"), (F.col("minute_amount") + F.col("same_amount")).alias("minute_amount"),
        (F.col("day_n") + F.col("same_n")).alias("day_count"), (F.col("day_amount") + F.col("same_amount")).alias("day_amount"),
        F.when(paid > 0, (F.col("amount") + F.col("same_amount")) / paid).alias("usual_amount"),
        F.when(F.col("same_n") > 0, F.lit(0)).otherwise(F.col("ts_s") - F.col("last_s")).cast("long").alias("since_last_s"))


def _sums_before(sources: DataFrame, moments: DataFrame) -> DataFrame:
    """For each moment of a run, sums over the run's sources in earlier seconds.

    A day back from a moment lies in two calendar days: the start of its own,
    and the end of the one before.  Sources are also entered one day later, so
    both parts are running sums within one day, and nothing is subtracted.
    """
    run = ["account_id", "run"]
    seconds = sources.groupBy(*run, "ts_s").agg(F.count("*").alias("n"), F.count("amount").alias("paid"), F.sum("amount").alias("amount"))
    echoes = seconds.select(*run, (F.col("ts_s") + DAY_S).alias("ts_s"), F.col("n").alias("echo_n"), F.col("amount").alias("echo_amount"))
    line = seconds.unionByName(echoes, allowMissingColumns=True).unionByName(moments, allowMissingColumns=True).groupBy(*run, "ts_s").agg(
        *[F.sum(x).alias(x) for x in ("n", "paid", "amount", "echo_n", "echo_amount")])
    start, before = Window.unboundedPreceding, -1
    ever = Window.partitionBy(*run).orderBy("ts_s")
    day = Window.partitionBy(*run, F.floor(F.col("ts_s") / DAY_S))
    today, yesterday = day.orderBy("ts_s").rowsBetween(start, before), day.orderBy(F.desc("ts_s")).rowsBetween(start, before)

    def total(column: str, window) -> Column:
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    minute, all_before = ever.rangeBetween(1 - MINUTE_S, before), ever.rowsBetween(start, before)
    return line.select(
        *run, "ts_s", total("n", minute).alias("minute_n"), total("amount", minute).alias("minute_amount"),
        (total("n", today) + total("echo_n", yesterday)).alias("day_n"),
        (total("amount", today) + total("echo_amount", yesterday)).alias("day_amount"),
        total("paid", all_before).alias("paid"), total("amount", all_before).alias("amount"),
        F.max(F.when(F.col("n") > 0, F.col("ts_s"))).over(all_before).alias("last_s"))
