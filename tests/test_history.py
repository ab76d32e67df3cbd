"""Transaction history against a direct computation, with many late arrivals.

All transactions here are made up for the test.
"""

from __future__ import annotations

import math
import random

import pytest

from eventide.operators.history import earlier_activity


def direct(rows):
    for txn, account, _, ts in rows:
        history = [r for r in rows if r[1] == account and r[0] < txn and r[3] <= ts]

        def amounts(within=math.inf):
            return [r[2] for r in history if ts - r[3] < within and r[2] is not None and math.isfinite(r[2])]

        paid = amounts()
        yield txn, (account, sum(ts - r[3] < 60 for r in history), sum(amounts(60)), sum(ts - r[3] < 86_400 for r in history),
                    sum(amounts(86_400)), sum(paid) / len(paid) if paid else None, ts - max(r[3] for r in history) if history else None)


@pytest.mark.parametrize("spread", [40, 200_000])
@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 10_000, 60])
def test_history_of_late_transactions(spark, spread, rows_per_bucket):
    random.seed(spread)
    # Times are in no order at all, some before 1970; one account has most of the rows, another one no number.
    rows = [(i, random.choice([1, 1, 1, 2, None]), random.choice([None, math.nan, math.inf, -5.0, 1.5, 20.25]), random.randrange(spread) - spread // 4)
            for i in random.sample(range(1000), 250)]
    got = earlier_activity(spark.createDataFrame(rows, "txn_id long, account_id long, amount double, ts_s long"), rows_per_bucket)
    assert {r[0]: pytest.approx(tuple(r)[1:]) for r in got.collect()} == dict(direct(rows))
    assert earlier_activity(got.sparkSession.createDataFrame([], "txn_id long, account_id long, amount double, ts_s long")).count() == 0


def test_accounts_that_fit_in_a_task_are_shuffled_once(spark):
    got = earlier_activity(spark.createDataFrame([(i, i // 2, 1.0, i) for i in range(50)], "txn_id long, account_id long, amount double, ts_s long"), 200)
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert sorted((r.txn_id, r.day_count) for r in got.collect()) == [(i, i % 2) for i in range(50)]
