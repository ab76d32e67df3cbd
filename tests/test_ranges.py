"""Jobs that follow arrival order give the same rows however finely that order is cut into ranges."""

from __future__ import annotations

import inspect

import pytest

from eventide.plans import devices, feed, ticks, timed, transactions
from tests.compare import assert_same, spark_rows

JOBS = {name: job for module in (devices, feed, ticks, timed, transactions)
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and {"data_dir", "rows_per_bucket"} <= inspect.signature(job).parameters.keys()}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_many_ranges_equal_one(spark, sf001, name):
    job = JOBS[name]
    assert_same(spark_rows(job(spark, sf001, rows_per_bucket=500)), spark_rows(job(spark, sf001)))
