"""Profiles over many batches, purchase chances and hours of live entities.

All records and events here are made up for the tests.
"""

from __future__ import annotations

import os
import random

from eventide.plans import devices, profiles
from eventide.sources.tables import BEHAVIOR_SCHEMA, read_table
from eventide.sources.warehouse import fresh_database

DAY = 86_400


def test_records_are_shuffled_once_to_their_users_bucket(spark):
    tables = profiles.ProfileTables.in_database(fresh_database(spark, "test"))
    tables.create(spark)
    profiles.load_profiles(spark.createDataFrame([(u, 1, 1, "pv", u * DAY) for u in range(3)], BEHAVIOR_SCHEMA), tables)
    users = spark.table(tables.batch).select("user_id").distinct()
    for step in (profiles.daily_activity(spark.table(tables.records)), profiles.profiles_of(spark.table(tables.activity).join(users.hint("merge"), "user_id", "left_semi"))):
        assert "Exchange hashpartitioning" not in step._jdf.queryExecution().executedPlan().toString()


def test_profiles_take_one_pass_over_the_activity(spark):
    tables = profiles.ProfileTables.in_database(fresh_database(spark, "test"))
    tables.create(spark)
    # Made-up records: two categories on one day, one of them again on the next.
    profiles.load_profiles(spark.createDataFrame([(1, 1, c, "pv", t) for c, t in ((7, 5), (8, 6), (8, DAY))], BEHAVIOR_SCHEMA), tables)
    got = profiles.profiles_of(spark.table(tables.activity))
    assert got._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert [(r.active_days, r.views, r.top_category_id) for r in got.collect()] == [(2, 3, 8)]


def ranking(rows, score):
    """Share of pairs of a buyer and another user in which the buyer has the higher score."""
    buyers, others = ([score(r) for r in rows if r.bought == x] for x in (True, False))
    return sum((a > b) + 0.5 * (a == b) for a in buyers for b in others) / (len(buyers) * len(others))


def test_overlapping_spans_count_an_entity_once(spark):
    hour = devices.HOUR_MS
    spans = [(1, 1, 0, 10), (1, 2, 5, 20), (1, 3, 6, 8), (1, 4, 30, 30), (2, 5, 20, 25), (2, 6, hour - 1, hour + 2), (3, 7, hour + 2, 2 * hour)]
    got = devices.live_hours(spark.createDataFrame(spans, "entity_id long, registered_seq long, started_ms long, ended_ms long"))
    assert sorted((r.hour.timestamp() % DAY // 3600, r.peak, r.live_ms) for r in got.collect()) == [(0, 1, 26), (1, 1, hour)]
