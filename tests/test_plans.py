"""Physical-plan properties: pushed-down filters, pruned columns, no Python in batch jobs."""

from __future__ import annotations

import importlib

import pytest

from eventide.plans import behavior, logs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_view_filter_pushed_to_scan(spark, sf001):
    plan = _plan(behavior.view_filter(spark, sf001))
    assert "PushedFilters: [IsNotNull(behavior), EqualTo(behavior,pv)]" in plan


def test_hot_items_prunes_columns(spark, sf001):
    plan = _plan(behavior.hot_items(spark, sf001))
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts_s:bigint>" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_day_filter_pushed(spark, sf001):
    plan = _plan(logs.log_day_filter(spark, sf001))
    assert "EqualTo(dt,2026-03-05)" in plan


BATCH = ["behavior.hot_items", "behavior.hot_categories", "logs.log_apps", "logs.log_items",
         "feed.word_count", "feed.replace_by_rules", "timed.late_window_firings",
         "ticks.count_window_average", "devices.heartbeat_expiry",
         "devices.state_machine_replay", "transactions.small_then_large",
         "lineage.table_lineage"]


@pytest.mark.parametrize("job", BATCH)
def test_no_python_udf_in_batch_jobs(spark, sf001, job):
    mod, name = job.split(".")
    df = getattr(importlib.import_module(f"eventide.plans.{mod}"), name)(spark, sf001)
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "FlatMapGroupsInPandas" not in plan and "MapInPandas" not in plan
