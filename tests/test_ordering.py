"""The two-level ordered scan equals a row-at-a-time model on random input."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from eventide.operators.ordering import Scan, ordered_scan


def _model(rows):
    """Per key, aggregates over earlier rows in (seq, pos) order."""
    out = {}
    state = {}
    for seq, pos, key, v in sorted(rows, key=lambda r: (r[0], r[1])):
        st = state.setdefault(key, {"max": None, "min": None, "sum": 0, "count": 0, "last": None})
        out[(seq, pos)] = dict(st)
        if v is not None:
            st["max"] = v if st["max"] is None else max(st["max"], v)
            st["min"] = v if st["min"] is None else min(st["min"], v)
            st["sum"] += v
            st["count"] += 1
            st["last"] = v
    return out


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 37, 5])
@pytest.mark.parametrize("keyed", [False, True])
def test_scan_matches_model(spark, rows_per_bucket, keyed):
    rnd = random.Random(7 + rows_per_bucket)
    seqs = rnd.sample(range(10**12), 400)
    rows = []
    for s in seqs:
        for pos in range(rnd.choice([1, 1, 2])):
            key = rnd.choice([None, 1, 2, 3, 3, 3, 3]) if keyed else None
            v = rnd.choice([None, rnd.randint(-50, 50)])
            rows.append((s, pos, key, v))
    df = spark.createDataFrame(rows, "seq long, pos int, k int, v long").repartition(7)
    scans = [Scan(k, k, F.col("v")) for k in ("max", "min", "sum", "count", "last")]
    out = ordered_scan(df, "seq", scans, keys=["k"] if keyed else [], tiebreak=["pos"],
                       rows_per_bucket=rows_per_bucket)
    model = _model([(s, p, k if keyed else None, v) for s, p, k, v in rows])
    got = {(r.seq, r.pos): {k: r[k] for k in ("max", "min", "sum", "count", "last")}
           for r in out.collect()}
    assert got == model


def test_inclusive_scan(spark):
    df = spark.createDataFrame([(3, 5), (1, 2), (2, 9), (4, 1)], "seq long, v long")
    out = ordered_scan(df, "seq", [Scan("m", "max", F.col("v"), inclusive=True)],
                       rows_per_bucket=1)
    assert [r.m for r in out.orderBy("seq").collect()] == [2, 9, 9, 9]
