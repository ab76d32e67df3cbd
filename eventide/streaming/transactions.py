"""Transaction jobs as streams: per-transaction alerts and small-then-large alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventide.operators.ordering import summarize
from eventide.operators.sequences import previous_txn_scan, small_then_large
from eventide.plans.transactions import LARGE, SMALL, WITHIN_S, alerts
from eventide.session import fresh_dir
from eventide.streaming.microbatch import (Store, run_batches, run_to_folder, store_for,
                                           table_stream)

ALERT_SCHEMA = T.StructType([T.StructField("txn_id", T.LongType()),
                             T.StructField("alert_id", T.LongType())])
SMALL_LARGE_SCHEMA = T.StructType([T.StructField("txn_id", T.LongType()),
                                   T.StructField("account_id", T.LongType()),
                                   T.StructField("small_txn_id", T.LongType()),
                                   T.StructField("amount", T.DoubleType())])


def transaction_alerts_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                              glob: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    """One alert per transaction, written to a parquet sink as transactions arrive."""
    root = root or fresh_dir(spark, "transaction_alerts_stream")
    src = table_stream(spark, data_dir, "transactions", glob, max_files)
    out = run_to_folder(alerts(src), root)
    return spark.read.schema(ALERT_SCHEMA).parquet(out)


def small_then_large_step(df: DataFrame, batch_id: int, store: Store) -> None:
    """Alerts of one micro-batch, continuing from each account's last transaction."""
    carry = store.read_state("last_txn", before=batch_id)
    txns = df.select("txn_id", "account_id", "amount", "ts_s")
    store.write_output("alerts", small_then_large(txns, SMALL, LARGE, WITHIN_S, carry=carry),
                       batch_id)
    last = summarize(txns, "txn_id", [previous_txn_scan()], keys=["account_id"], carry=carry)
    store.write_state("last_txn", last, batch_id)


def small_then_large_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                            glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Small-then-large alerts over transactions arriving in txn_id order.

    Each account's last transaction is a state table carried from batch to
    batch, so a pair split across micro-batches is still found, and a
    replayed batch rewrites only its own alerts.
    """
    store = store_for(spark, "small_then_large_stream", root)
    run_batches(table_stream(spark, data_dir, "transactions", glob, max_files),
                small_then_large_step, store)
    return store.emitted("alerts", SMALL_LARGE_SCHEMA)
