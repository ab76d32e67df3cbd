"""Keys with so many rows that one task can't take all of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most keys that are ever reported, so that the list stays small at any data size.
MOST_KEYS = 1_000


def busy_keys(df: DataFrame, key: str, rows: int) -> tuple[int, Column | None]:
    """Number of rows of ``df``, and the condition that ``key`` is among the busiest with more than ``rows`` rows.

    The condition is None where no key has as many.  Counts by key are close
    estimates: use them to deal work among tasks, never for results.  One pass
    finds them, and each task hands on a summary of a fixed largest size.
    """
    busiest = F.expr(f"approx_top_k({key}, {MOST_KEYS}, {10 * MOST_KEYS})")
    count, found = df.agg(F.count(F.lit(1)), busiest).first()
    keys = [x["item"] for x in found if x["count"] > rows]
    known = F.col(key).isin([x for x in keys if x is not None])
    return count, F.coalesce(known, F.lit(None in keys)) if keys else None
