"""Join helpers: size-checked broadcasts and membership differences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is ever broadcast to every task.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    Larger inputs are returned unchanged, so the planner shuffles instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def membership_diff(old: DataFrame, new: DataFrame, col: str,
                    lost: str = "lost", added: str = "added") -> DataFrame:
    """Entries of ``old`` whose value never occurs in ``new``, and the reverse.

    Membership is tested null-safely; unmatched duplicates all survive, which
    neither ``exceptAll`` nor ``subtract`` gives.  Each side is reduced to its
    distinct values before the anti join, on the join key, so the aggregation
    and the join share one shuffle.
    """
    o = old.select(F.col(col).alias(col))
    n = new.select(F.col(col).alias(col))
    o_keys = o.distinct().select(F.col(col).alias("_k"))
    n_keys = n.distinct().select(F.col(col).alias("_k"))
    gone = o.join(n_keys, o[col].eqNullSafe(n_keys["_k"]), "left_anti")
    came = n.join(o_keys, n[col].eqNullSafe(o_keys["_k"]), "left_anti")
    return (gone.select(F.lit(lost).alias("change"), col)
                .unionByName(came.select(F.lit(added).alias("change"), col)))


def array_only_in(first: str, second: str):
    """Elements of array ``first`` absent from array ``second``; order and duplicates kept."""
    return F.filter(F.col(first), lambda x: ~F.exists(F.col(second), lambda y: y.eqNullSafe(x)))
