"""Partial loads, folder streams, stops between inputs, and odd texts."""

from __future__ import annotations

import time
import uuid

import pytest
from pyspark.sql import functions as F

from eventide.functions import text
from eventide.operators.lineage import table_lineage
from eventide.plans import feed, logs, ticks
from eventide.session import fresh_dir
from eventide.sources.warehouse import create_database, create_table
from eventide.streaming import devices as devices_stream
from eventide.streaming import feed as feed_stream
from eventide.streaming import ticks as ticks_stream
from eventide.streaming import transactions as transactions_stream


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("load, columns", [
    (logs.load_raw_logs, "log STRING, dt STRING"),
    (logs.load_log_items, "log_id BIGINT, elem_pos INT, app_name STRING, mode STRING, dt STRING")])
def test_loading_one_day_keeps_the_others(spark, sf0001, load, columns):
    db = f"days_{uuid.uuid4().hex[:8]}"
    create_database(spark, db, fresh_dir(spark, db))
    create_table(spark, f"{db}.t", columns, "dt")
    lines = logs.app_logs(spark, sf0001)
    load(lines, f"{db}.t")
    before = rows(spark.table(f"{db}.t"))
    load(lines.where(F.col("dt") == logs.DAY), f"{db}.t")
    assert rows(spark.table(f"{db}.t")) == before
    load(lines.where(F.col("dt") == logs.DAY).limit(0), f"{db}.t")
    assert rows(spark.table(f"{db}.t")) == before


def test_one_day_of_a_partitioned_folder_keeps_its_text(spark, sf0001):
    path = fresh_dir(spark, "days")
    logs.app_logs(spark, sf0001).write.partitionBy("dt").parquet(path)
    day = logs.read_day_partition(spark, path, logs.DAY)
    assert dict(day.dtypes)["dt"] == "string"
    assert day.count() == logs.log_day_filter(spark, sf0001).count() > 0


def test_streams_read_tables_stored_as_folders(spark, sf0001):
    path = fresh_dir(spark, "folders")
    for table in ("transactions", "control_feed"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").coalesce(1).write.parquet(f"{path}/{table}.parquet")
    assert transactions_stream.transaction_alerts_stream(spark, path).count() == \
        transactions_stream.transaction_alerts_stream(spark, sf0001).count() > 0
    assert rows(feed_stream.running_word_count(spark, path)) == rows(feed.word_count(spark, sf0001))


@pytest.mark.parametrize("table, stream, batch, order", [
    ("ticks", ticks_stream.tick_merge_stream, ticks.tick_window_merge, "seq"),
    ])
def test_rows_emitted_before_a_stop_are_final(spark, sf0001, table, stream, batch, order):
    data, root = fresh_dir(spark, "halves"), fresh_dir(spark, "run")
    whole = spark.read.parquet(f"{sf0001}/{table}.parquet")
    middle = whole.approxQuantile(order, [0.5], 0)[0]
    folder = f"{data}/{table}.parquet"
    whole.where(F.col(order) <= middle).coalesce(1).write.parquet(folder)
    first = rows(stream(spark, data, root=root, ended=False))
    time.sleep(1.1)
    whole.where((F.col(order) > middle) | F.col(order).isNull()).coalesce(1).write.mode("append").parquet(folder)
    last = rows(stream(spark, data, root=root))
    assert last == rows(batch(spark, sf0001))
    assert all(last.count(x) == first.count(x) for x in first)


def test_payloads_with_texts_and_written_numbers(spark):
    # Made-up log lines.
    lines = ['x [{"source":{"app":"a","mode":"m"}},"{x"]', 'x [{"source":{"app":1.50,"mode":1e5}}]',
             'x [{"source":{"app":"v 2.0, -1","mode":true}, "n": [1, 2.50]}]']
    df = spark.createDataFrame(list(enumerate(lines)), "log_id long, line string")
    assert [r.status for r in logs.with_payload(df).orderBy("log_id").collect()] == ["invalid", "ok", "ok"]
    assert rows(logs.flatten_items(df)) == [(1, 0, "1.50", "1e5"), (2, 0, "v 2.0, -1", "true")]


def test_lineage_of_lists_and_long_literals(spark):
    # Made-up statements.
    cases = {
        "select * from a join b on a.x = b.x, c": "unsupported",
        "select * from (select x from a) s, b": "unsupported",
        "select trim(both lower(x) from y) from a": "unsupported",
        "with c(x) as (select k, v from a), d as (select x from c) select x, count(*) from d group by x, y": "a",
        f"select '{'o''' * 50_000}' from a where x in (1, 2)": "a",
    }
    df = spark.createDataFrame(list(enumerate(cases)), "query_id long, sql string")
    got = {r.query_id: r.table_name or r.direction for r in table_lineage(df).collect()}
    assert got == dict(enumerate(cases.values()))


def test_device_events_later_than_the_grace_are_reported(spark):
    folder, root = fresh_dir(spark, "devices"), fresh_dir(spark, "run")
    late_by = devices_stream.IDLE_GRACE_MS
    for events in [[(1, 1, "register", 5_000_000)],
                   [(2, 1, "ping", 5_000_000 - late_by), (3, 2, "register", 4_999_999 - late_by), (4, 1, "ping", None)]]:
        (spark.createDataFrame(events, "seq long, entity_id long, op string, ts_ms long")
         .write.mode("append").parquet(f"{folder}/device_log.parquet"))
        devices_stream.heartbeat_expiry_stream(spark, folder, root=root, ended=False)
    assert [r.seq for r in devices_stream.late_device_events(spark, root).collect()] == [3]


def test_long_runs_of_separators_are_split_fast(spark):
    df = spark.createDataFrame([("é" * 20_000 + "a",), ("a" + "é" * 20_000,), (" a  b  ",)], "line string")
    began = time.time()
    got = df.select(text.by_non_word(F.col("line")).alias("w"), text.by_space(F.col("line")).alias("s")).collect()
    assert time.time() - began < 5
    assert [r.w for r in got] == [["", "a"], ["a"], ["", "a", "b"]]
    assert got[2].s == ["", "a", "", "b"]
