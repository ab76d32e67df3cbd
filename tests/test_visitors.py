"""Loads of behaviour records, sessions of busy users, reach, recommendations and the spread of wrong data.

All records and statements here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest

from eventide.operators.lineage import first_arrivals
from eventide.plans import logs, warehouse
from eventide.sources.tables import BEHAVIOR_SCHEMA, read_table
from eventide.sources.warehouse import append_by_name, create_table, fresh_database

DAY = 86_400


def rows_of(spark, table):
    return Counter(map(tuple, spark.table(table).collect()))


def test_first_arrivals_equal_a_replay(spark):
    random.seed(3)
    start = dt.datetime(2026, 3, 2)
    log = [(random.randrange(10 ** 6), start + dt.timedelta(seconds=random.randrange(40))) for _ in range(70)]
    tables = [f"t{i}" for i in range(9)]
    ends = {q: (random.sample(tables, random.randint(0, 2)), random.sample(tables, random.randint(0, 2))) for q, _ in log}
    lineage = [(q, way, t) for q, pair in ends.items() for way, side in zip(("input", "output"), pair) for t in side] + [(5, "unsupported", None)]
    expected = set()
    for source in {t for q, way, t in lineage if way == "input"}:
        affected = {source}
        for q, at in sorted(log, key=lambda x: (x[1], x[0])):
            if affected & set(ends[q][0]):
                expected |= {(source, t, q, at) for t in set(ends[q][1]) - affected}
                affected |= set(ends[q][1])
    got = first_arrivals(spark.createDataFrame(lineage, "query_id long, direction string, table_name string"),
                         spark.createDataFrame(log, "query_id long, submitted_at timestamp"))
    assert {(r.source_table, r.target_table, r.query_id, r.submitted_at) for r in got.collect()} == expected and len(expected) > 20


def test_a_reloaded_day_without_items_is_emptied(spark):
    line = 'x [{"source":{"app":"a","mode":"m"}}]'
    store = logs.LogWarehouse(spark, fresh_database(spark, "test"))
    store.load(spark.createDataFrame([(1, line, "2026-03-07"), (2, line, "2026-03-08")], "log_id long, line string, dt string"))
    again = spark.createDataFrame([(1, "nothing", "2026-03-07")], "log_id long, line string, dt string")
    for _ in range(2):
        store.load(again)
        assert [r.log_id for r in spark.table(store.items).collect()] == [2] and spark.table(store.raw).count() == 2


def test_missing_students_are_appended_once(spark):
    table = f"{fresh_database(spark, 'test')}.students"
    create_table(spark, table, warehouse.STUDENT_COLUMNS)
    append_by_name(spark.createDataFrame([(1, None), (2, " Ä")], "student_id long, student_name string"), table)
    for _ in range(2):
        warehouse.append_missing_students(spark.createDataFrame([(1,), (3,), (3,), (None,)], "student_id long"), table)
        assert rows_of(spark, table) == Counter([(1, None), (2, " Ä"), (3, None)])
