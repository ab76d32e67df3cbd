"""Fraud jobs over card transactions (txn_id in arrival order, account, amount, time)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ordering import DEFAULT_ROWS_PER_BUCKET
from eventide.operators import sequences
from eventide.operators.history import earlier_activity
from eventide.session import fresh_dir
from eventide.sources.tables import read_table

SMALL = 1.0
LARGE = 500.0
WITHIN_S = 60


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transactions")


def alerts(txns: DataFrame) -> DataFrame:
    """One alert per transaction carrying its account id, whatever the amount."""
    return txns.select("txn_id", F.col("account_id").alias("alert_id"))


def write_alerts(df: DataFrame, path: str) -> None:
    """Alert sink: a parquet folder."""
    df.write.mode("errorifexists").parquet(path)


def transaction_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts written to a sink folder and read back."""
    path = fresh_dir(spark, "alerts")
    write_alerts(alerts(transactions(spark, data_dir)), path)
    return spark.read.parquet(path)


def small_then_large(spark: SparkSession, data_dir: str,
                     rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """A large amount directly after a very small one on the same account within a minute."""
    return sequences.small_then_large(transactions(spark, data_dir), SMALL, LARGE, WITHIN_S,
                                      rows_per_bucket=rows_per_bucket)


def fraud_features(spark: SparkSession, data_dir: str,
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """What each transaction's account had done in the minute and the day before, as known on arrival."""
    return earlier_activity(transactions(spark, data_dir), rows_per_bucket)


TRANSACTION_ALERTS_SQL = "SELECT txn_id, account_id AS alert_id FROM transactions"

SMALL_THEN_LARGE_SQL = """
SELECT txn_id, account_id, p_id AS small_txn_id, amount
FROM (SELECT txn_id, account_id, amount, ts_s,
             lag(txn_id) OVER w AS p_id, lag(amount) OVER w AS p_amount, lag(ts_s) OVER w AS p_ts
      FROM transactions WINDOW w AS (PARTITION BY account_id ORDER BY txn_id))
WHERE p_amount < 1.0 AND amount > 500.0 AND ts_s - p_ts >= 0 AND ts_s - p_ts < 60
"""

FRAUD_FEATURES_SQL = """
WITH h AS (SELECT txn_id, account_id, ts_s, CASE WHEN isfinite(amount) THEN amount END AS amount FROM transactions)
SELECT t.txn_id, t.account_id,
       count(h.txn_id) FILTER (t.ts_s - h.ts_s < 60) AS minute_count,
       coalesce(sum(h.amount) FILTER (t.ts_s - h.ts_s < 60), 0) AS minute_amount,
       count(h.txn_id) FILTER (t.ts_s - h.ts_s < 86400) AS day_count,
       coalesce(sum(h.amount) FILTER (t.ts_s - h.ts_s < 86400), 0) AS day_amount,
       avg(h.amount) AS usual_amount, t.ts_s - max(h.ts_s) AS since_last_s
FROM transactions t LEFT JOIN h ON h.account_id = t.account_id AND h.txn_id < t.txn_id AND h.ts_s <= t.ts_s
GROUP BY t.txn_id, t.account_id, t.ts_s
"""
