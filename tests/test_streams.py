"""Stream jobs end with exactly the rows of their batch forms.

Each input table is cut into contiguous chunk files (in table order, so seq
and lateness stay as the table has them) that are streamed one file per
micro-batch.  The restart cases stream the first half, stop, add the rest and
continue from the same checkpoint and state, which must neither lose nor
repeat rows.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventide.plans import  feed, ticks, timed, transactions
from eventide.streaming import feed as feed_stream
from eventide.streaming import timed as timed_stream
from eventide.streaming import transactions as transactions_stream
from tests.compare import assert_same, spark_rows

_MTIME = 1_700_000_000


# The order in which each table arrives on its stream.
ARRIVAL = {"behavior_log": "ts_s", "app_logs": "log_id", "transactions": "txn_id",
           "control_feed": "seq", "timed_lines": "seq", "ticks": "seq", "device_log": "seq"}


def write_chunks(src_dir: str, table: str, n: int, folder: str, first: int = 0,
                 count: int | None = None, arrival_order: bool = False) -> None:
    """Write chunks first..first+count of ``table`` cut into ``n`` contiguous pieces.

    With ``arrival_order`` the table is first sorted by its arrival column;
    otherwise it is cut in stored order.
    """
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    if arrival_order:
        t = t.sort_by(ARRIVAL[table])
    step = max(1, -(-t.num_rows // n))
    for i in range(first, first + (n - first if count is None else count)):
        path = os.path.join(folder, f"{table}-{i:04d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        os.utime(path, (_MTIME + i, _MTIME + i))


def _shared(spark, name):
    return os.path.join(spark.sparkContext.getCheckpointDir() or tempfile.gettempdir(),
                        name + "-" + os.urandom(6).hex())


def test_stream_of_single_table_file(spark, sf0001):
    got = transactions_stream.small_then_large_stream(spark, sf0001)
    assert_same(spark_rows(got), spark_rows(transactions.small_then_large(spark, sf0001)))


def test_late_side_output_stream(spark, sf001):
    folder = tempfile.mkdtemp(prefix="stream-in-", dir="/tmp")
    write_chunks(sf001, "timed_lines", 5, folder)
    store = timed_stream.run_late_window(spark, folder, glob="timed_lines-*.parquet",
                                         max_files=1)
    assert_same(spark_rows(timed_stream.side_output_of(store)),
                spark_rows(timed.late_side_output(spark, sf001)))


def test_processing_time_word_count_counts_every_token_once(spark, sf001):
    folder = tempfile.mkdtemp(prefix="stream-in-", dir="/tmp")
    write_chunks(sf001, "control_feed", 3, folder)
    got = feed_stream.processing_time_word_count_stream(
        spark, folder, glob="control_feed-*.parquet", max_files=1)
    assert set(got.columns) == {"window_start", "window_end", "word", "count"}
    total = got.agg(F.sum("count")).first()[0]
    want = feed.word_count(spark, sf001).agg(F.sum("count")).first()[0]
    assert total == want
    spans = got.select((F.col("window_end").cast("long") - F.col("window_start").cast("long"))
                       .alias("d")).distinct().collect()
    assert [r.d for r in spans] == [3]


def test_a_run_keeps_only_its_two_newest_state_versions(spark, sf001):
    folder = tempfile.mkdtemp(prefix="stream-in-", dir="/tmp")
    root = _shared(spark, "pruned")
    write_chunks(sf001, "control_feed", 5, folder)
    got = feed_stream.replace_by_rules_stream(spark, folder, root=root,
                                              glob="control_feed-*.parquet", max_files=1)
    assert_same(spark_rows(got), spark_rows(feed.replace_by_rules(spark, sf001)))
    state = os.path.join(root.replace("file:", ""), "state", "rules")
    assert sorted(os.listdir(state)) == ["v=3", "v=4"]
