"""Prefix scans over an arrival order, without funnelling rows into one task.

Many jobs depend on arrival order: a running maximum of event time, the
latest rule or factor seen so far, the previous transaction of an account.
A window ordered by ``seq`` with no partition puts every row into a single
task, and a window partitioned by a hot key puts a third of the data into one
task.  ``ordered_scan`` avoids both with a two-level scan:

1. Rows are cut into contiguous ranges of the order column ("buckets") whose
   bounds are approximate quantiles, so every bucket holds about the same
   number of rows whatever the spacing of the order values.
2. Each (key, bucket) is summarised by one aggregate row (partial aggregation
   before the shuffle).
3. A window over the small summary table, per key and ordered by bucket, gives
   each (key, bucket) the aggregate of everything before it (its carry-in).
4. The carry-in is joined back and combined with a window partitioned by
   (key, bucket), so no task sees more than one bucket of one key.

The aggregates are the associative ones the jobs need: ``max``, ``min``,
``sum``, ``count`` and ``last`` (latest non-null value in order, possibly a
struct carrying several fields together).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BUCKET = 1_000_000
DEFAULT_MAX_BUCKETS = 100_000

BUCKET = "_scan_bucket"


@dataclass(frozen=True)
class Scan:
    """One running aggregate.

    name       output column
    kind       'max', 'min', 'sum', 'count' or 'last'
    value      column (or SQL expression string) aggregated
    inclusive  include the current row (True) or only earlier rows (False)
    """

    name: str
    kind: str
    value: Column | str
    inclusive: bool = False


def _col(c: Column | str) -> Column:
    return F.expr(c) if isinstance(c, str) else c


def bucket_splits(df: DataFrame, order: str, rows_per_bucket: int,
                  max_buckets: int = DEFAULT_MAX_BUCKETS) -> list[float] | None:
    """Quantile bounds that cut ``df`` into buckets of about ``rows_per_bucket``.

    Returns None when one bucket suffices.  The number of bounds is capped by
    ``max_buckets``, so anything built from them has a fixed size bound.
    """
    if max_buckets <= 1:
        return None
    n = df.count()
    k = min(max_buckets, math.ceil(n / max(1, rows_per_bucket)))
    if k <= 1:
        return None
    probs = [i / k for i in range(1, k)]
    qs = df.approxQuantile(order, probs, 1.0 / (4 * k))
    inner = sorted({float(q) for q in qs if q is not None})
    if not inner:
        return None
    return [float("-inf")] + inner + [float("inf")]


def with_buckets(df: DataFrame, order: str, splits: list[float] | None) -> DataFrame:
    """Add the bucket number of each row; buckets grow with ``order``."""
    if splits is None:
        return df.withColumn(BUCKET, F.lit(0))
    from pyspark.ml.feature import Bucketizer

    tmp = "_scan_order_d"
    b = Bucketizer(splits=splits, inputCol=tmp, outputCol=BUCKET + "_d",
                   handleInvalid="keep")
    out = b.transform(df.withColumn(tmp, F.col(order).cast("double")))
    return (out.withColumn(BUCKET, F.col(BUCKET + "_d").cast("int"))
               .drop(tmp, BUCKET + "_d"))


def null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str],
                   how: str = "left", broadcast_right: bool = False) -> DataFrame:
    """Join on ``cols`` treating null as a value; keeps one copy of the keys.

    ``broadcast_right`` is for right sides with a known size bound only.
    """
    renamed = right.select(*[F.col(c).alias(f"_rk_{i}") for i, c in enumerate(cols)],
                           *[c for c in right.columns if c not in cols])
    if broadcast_right:
        renamed = F.broadcast(renamed)
    cond = None
    for i, c in enumerate(cols):
        e = F.col(c).eqNullSafe(F.col(f"_rk_{i}"))
        cond = e if cond is None else (cond & e)
    out = left.join(renamed, on=cond, how=how)
    return out.drop(*[f"_rk_{i}" for i in range(len(cols))])


def ordered_scan(df: DataFrame, order: str, scans: Sequence[Scan],
                 keys: Sequence[str] = (), tiebreak: Sequence[str] = (),
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                 max_buckets: int = DEFAULT_MAX_BUCKETS,
                 carry: DataFrame | None = None, bucket: Column | None = None) -> DataFrame:
    """Add one column per ``Scan``: the aggregate over earlier rows of the same key.

    Rows are ordered by ``order`` then ``tiebreak``; ``order`` must be numeric.
    Keys compare null-safely (a null key is a group of its own).  ``sum`` and
    ``count`` of nothing are 0; ``max``, ``min`` and ``last`` of nothing are null.

    ``carry`` continues a scan over input that came before ``df`` (such as
    earlier micro-batches): one row per key with a column per scan name
    holding the aggregate of all that earlier input.

    ``bucket`` is a range number that grows with ``order``, such as the hour of
    a time.  It spares the passes that count the rows and find their quantiles.
    """
    if carry is not None:
        return _with_carry(ordered_scan(df, order, scans, keys, tiebreak, rows_per_bucket,
                                        max_buckets, bucket=bucket), scans, list(keys), carry)
    keys = list(keys)
    splits = bucket_splits(df, order, rows_per_bucket, max_buckets) if bucket is None else []
    rows = with_buckets(df, order, splits) if bucket is None else df.withColumn(BUCKET, bucket)
    vcols = {s.name: f"_scan_v_{i}" for i, s in enumerate(scans)}
    rows = rows.select("*", *[_col(s.value).alias(vcols[s.name]) for s in scans])

    part = keys + [BUCKET]
    ordering = [F.col(order)] + [F.col(c) for c in tiebreak]
    w_excl = Window.partitionBy(*part).orderBy(*ordering).rowsBetween(Window.unboundedPreceding, -1)
    w_incl = Window.partitionBy(*part).orderBy(*ordering).rowsBetween(Window.unboundedPreceding, 0)

    def local(s: Scan) -> Column:
        v = F.col(vcols[s.name])
        w = w_incl if s.inclusive else w_excl
        if s.kind == "max":
            return F.max(v).over(w)
        if s.kind == "min":
            return F.min(v).over(w)
        if s.kind == "sum":
            return F.sum(v).over(w)
        if s.kind == "count":
            return F.count(v).over(w)
        if s.kind == "last":
            return F.last(v, ignorenulls=True).over(w)
        raise ValueError(f"unknown scan kind {s.kind!r}")

    if splits is None:
        out = rows
        for s in scans:
            lv = local(s)
            if s.kind in ("sum", "count"):
                lv = F.coalesce(lv, F.lit(0))
            out = out.withColumn(s.name, lv)
        return out.drop(BUCKET, *vcols.values())

    # Level 2: one summary row per (key, bucket), partially aggregated.
    order_key = F.struct(*ordering)
    summary_aggs = []
    for s in scans:
        v = F.col(vcols[s.name])
        if s.kind == "max":
            a = F.max(v)
        elif s.kind == "min":
            a = F.min(v)
        elif s.kind == "sum":
            a = F.sum(v)
        elif s.kind == "count":
            a = F.count(v)
        else:
            a = F.max_by(v, F.when(v.isNotNull(), order_key))
        summary_aggs.append(a.alias(vcols[s.name]))
    summary = rows.groupBy(*part).agg(*summary_aggs)

    # Level 3: carry-in of each (key, bucket) from the buckets before it.
    wb = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    for s in scans:
        v = F.col(vcols[s.name])
        if s.kind == "max":
            c = F.max(v).over(wb)
        elif s.kind == "min":
            c = F.min(v).over(wb)
        elif s.kind in ("sum", "count"):
            c = F.sum(v).over(wb)
        else:
            c = F.last(v, ignorenulls=True).over(wb)
        carry_cols.append(c.alias("_carry_" + vcols[s.name]))
    carry = summary.select(*part, *carry_cols)
    # Without keys the carry table has one row per bucket, bounded by
    # max_buckets, so broadcasting it is safe; keyed carries are left to the
    # planner and adaptive execution.
    joined = null_safe_join(rows, carry, part, how="left", broadcast_right=not keys)

    out = joined
    for s in scans:
        lv = local(s)
        cv = F.col("_carry_" + vcols[s.name])
        if s.kind == "max":
            e = F.greatest(cv, lv)
        elif s.kind == "min":
            e = F.least(cv, lv)
        elif s.kind in ("sum", "count"):
            e = F.coalesce(cv, F.lit(0)) + F.coalesce(lv, F.lit(0))
        else:
            e = F.coalesce(lv, cv)
        out = out.withColumn(s.name, e)
    drop = [BUCKET, *vcols.values(), *["_carry_" + v for v in vcols.values()]]
    return out.drop(*drop)


def combine(kind: str, before: Column, after: Column) -> Column:
    """Aggregate of earlier input ``before`` followed by later input ``after``."""
    if kind == "max":
        return F.greatest(before, after)
    if kind == "min":
        return F.least(before, after)
    if kind in ("sum", "count"):
        return F.coalesce(before, F.lit(0)) + F.coalesce(after, F.lit(0))
    return F.coalesce(after, before)


def _with_carry(scanned: DataFrame, scans: Sequence[Scan], keys: list[str],
                carry: DataFrame) -> DataFrame:
    c = carry.select(*keys, *[F.col(s.name).alias("_in_" + s.name) for s in scans])
    if keys:
        joined = null_safe_join(scanned, c, keys, how="left")
    else:
        # A scan without keys carries at most one row (none before any input).
        joined = scanned.join(F.broadcast(c.limit(1)), F.lit(True), "left")
    out = joined
    for s in scans:
        out = out.withColumn(s.name, combine(s.kind, F.col("_in_" + s.name), F.col(s.name)))
    return out.drop(*["_in_" + s.name for s in scans])


def summarize(df: DataFrame, order: str, scans: Sequence[Scan], keys: Sequence[str] = (),
              tiebreak: Sequence[str] = (), carry: DataFrame | None = None) -> DataFrame:
    """Per key, each scan's aggregate over all of ``df`` (after ``carry``, if given).

    This is the carry for whatever input comes after ``df``.
    """
    keys = list(keys)
    order_key = F.struct(F.col(order), *[F.col(c) for c in tiebreak])
    aggs = []
    for s in scans:
        v = _col(s.value)
        if s.kind == "max":
            a = F.max(v)
        elif s.kind == "min":
            a = F.min(v)
        elif s.kind == "sum":
            a = F.sum(v)
        elif s.kind == "count":
            a = F.count(v)
        else:
            a = F.max_by(v, F.when(v.isNotNull(), order_key))
        aggs.append(a.alias(s.name))
    now = df.groupBy(*keys).agg(*aggs)
    if carry is None:
        return now
    ins = [F.col(s.name).alias("_in_" + s.name) for s in scans]
    if keys:
        c = carry.select(*[F.col(k).alias(f"_ck_{i}") for i, k in enumerate(keys)], *ins)
        cond = None
        for i, k in enumerate(keys):
            e = F.col(k).eqNullSafe(F.col(f"_ck_{i}"))
            cond = e if cond is None else cond & e
        both = now.withColumn("_left", F.lit(True)).join(c, cond, "full")
        both = both.select(
            *[F.when(F.col("_left").isNotNull(), F.col(k)).otherwise(F.col(f"_ck_{i}")).alias(k)
              for i, k in enumerate(keys)],
            *[s.name for s in scans], *["_in_" + s.name for s in scans])
    else:
        # Global aggregates: one row now, at most one carried.
        both = now.join(F.broadcast(carry.select(*ins).limit(1)), F.lit(True), "left")
    out = both
    for s in scans:
        out = out.withColumn(s.name, combine(s.kind, F.col("_in_" + s.name), F.col(s.name)))
    return out.select(*keys, *[s.name for s in scans])
