"""Per-key sequence operators: heartbeat expiry, state-machine replay, pair alerts.

Each works on (key, seq) ordered events and is built from keyed ordered scans
and aggregations, so a key holding a large share of the rows is still split
by arrival range across tasks.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordering import (DEFAULT_ROWS_PER_BUCKET, Scan, bucket_splits,
                                         ordered_scan, with_buckets, BUCKET)

REGISTER, PING, UNREGISTER = "register", "ping", "unregister"


def heartbeat_segments(events: DataFrame, timeout_ms: int, key: str = "entity_id",
                       op: str = "op", ts: str = "ts_ms", seq: str = "seq",
                       rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                       settle: bool = True) -> DataFrame:
    """One row per registration segment with its outcome.

    A register starts a segment (live, last_seen = its time).  A ping while
    live refreshes last_seen; an unregister ends the segment silently; a gap
    of more than ``timeout_ms`` before the next relevant event (or before
    ``as_of``, the largest time in ``events``) expires it, after which later
    pings do nothing.  Output: key, registered_seq, outcome ('expired',
    'ended', 'replaced', 'live'), last_seen_ms.

    With ``settle=False`` the last segment of a key, whose next event is not
    known yet, is reported as 'open' instead of being judged against as_of.
    """
    return registered_spans(events, timeout_ms, key, op, ts, seq, rows_per_bucket, settle).select(
        key, "registered_seq", "outcome", "last_seen_ms")


def registered_spans(events: DataFrame, timeout_ms: int, key: str = "entity_id",
                     op: str = "op", ts: str = "ts_ms", seq: str = "seq",
                     rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                     settle: bool = True) -> DataFrame:
    """The segments of :func:`heartbeat_segments` with the times ``started_ms`` and ``ended_ms``.

    A segment ends when it expires, at the unregister or next register that
    ends it, or at ``as_of``.  Times can run backwards, so it may end before it starts.
    """
    as_of = events.agg(F.max(ts).alias("_as_of"))
    rel = events.where(F.col(op).isin(REGISTER, PING, UNREGISTER)).select(key, seq, op, ts)
    fwd = ordered_scan(
        rel, seq,
        [Scan("_seg", "sum", F.when(F.col(op) == REGISTER, 1).otherwise(0), inclusive=True),
         Scan("_prev", "last", F.struct(F.col(ts).alias("ts"), F.col(op).alias("op")))],
        keys=[key], rows_per_bucket=rows_per_bucket)
    both = ordered_scan(
        fwd.withColumn("_neg_seq", -F.col(seq)), "_neg_seq",
        [Scan("_next", "last", F.struct(F.col(ts).alias("ts")))],
        keys=[key], rows_per_bucket=rows_per_bucket).where(F.col("_seg") > 0)

    gap = F.col(ts) - F.col("_prev.ts")
    is_reg = F.col(op) == REGISTER
    stop = ~is_reg & ((gap > timeout_ms) | (F.col(op) == UNREGISTER))
    stop_info = F.when(stop, F.struct(
        F.col(seq).alias("seq"),
        F.when(gap > timeout_ms, "expired").otherwise("ended").alias("kind"),
        F.col("_prev.ts").alias("last_seen"), F.col(ts).alias("ts")))
    per_seg = both.groupBy(key, "_seg").agg(
        F.min(seq).alias("registered_seq"),
        F.min_by(ts, seq).alias("started_ms"),
        F.min_by(stop_info, F.when(stop, F.col(seq))).alias("_stop"),
        F.max_by(F.struct(F.col(ts).alias("ts"), F.col("_next.ts").alias("next_ts")),
                 F.col(seq)).alias("_last"))
    per_seg = per_seg.crossJoin(F.broadcast(as_of))  # one row
    end_gap = F.coalesce(F.col("_last.next_ts"), F.col("_as_of")) - F.col("_last.ts")
    outcome = F.when(F.col("_stop").isNotNull(), F.col("_stop.kind"))
    if not settle:
        outcome = outcome.when(F.col("_last.next_ts").isNull(), "open")
    outcome = (outcome.when(end_gap > timeout_ms, "expired")
                .when(F.col("_last.next_ts").isNotNull(), "replaced")
                .otherwise("live"))
    last_seen = F.when(F.col("_stop").isNotNull(), F.col("_stop.last_seen")) \
                 .otherwise(F.col("_last.ts"))
    spans = per_seg.withColumns({"outcome": outcome, "last_seen_ms": last_seen})
    ended = (F.when(F.col("outcome") == "expired", F.col("last_seen_ms") + timeout_ms)
              .when(F.col("outcome") == "ended", F.col("_stop.ts"))
              .when(F.col("outcome") == "replaced", F.col("_last.next_ts"))
              .otherwise(F.col("_as_of")))
    return spans.select(key, "registered_seq", "outcome", "last_seen_ms", "started_ms", ended.alias("ended_ms"))


def _transition_map(transitions: Sequence[tuple[str, str, str]], initial: str):
    table: dict[tuple[str, str], str] = {}
    for s, e, n in transitions:
        table.setdefault((s, e), n)
    states = sorted({initial} | {s for s, _, _ in transitions} | {n for _, _, n in transitions})
    tmap = F.create_map(*[x for (s, e), n in table.items()
                          for x in (F.lit(s + _SEP + e), F.lit(n))])
    return tmap, states


_SEP = "\u0000"


def state_functions(events: DataFrame, transitions: Sequence[tuple[str, str, str]],
                    initial: str, key: str = "entity_id", event: str = "op", seq: str = "seq",
                    rows_per_bucket: int = 200_000) -> DataFrame:
    """Per key, the effect of its events as a function of the state before them.

    Output: key, _fn (one struct per possible start state: start, state after
    the events, accepted and rejected counts), last_seq.  Events are cut into
    (key, arrival-range) chunks; each chunk is folded from every start state at
    once and the chunk functions are composed in order, so no array ever holds
    more than one chunk.
    """
    tmap, states = _transition_map(transitions, initial)
    splits = bucket_splits(events, seq, rows_per_bucket)
    rows = with_buckets(events.select(key, seq, event), seq, splits)
    chunks = rows.groupBy(key, BUCKET).agg(
        F.sort_array(F.collect_list(F.struct(F.col(seq).alias("s"), F.col(event).alias("e"))))
         .alias("_ev"),
        F.max(seq).alias("_last_seq"))
    identity = F.array(*[F.struct(F.lit(s).alias("start"), F.lit(s).alias("state"),
                                  F.lit(0).cast("bigint").alias("acc"),
                                  F.lit(0).cast("bigint").alias("rej")) for s in states])

    def step(acc, ev):
        def one(a):
            nxt = F.try_element_at(tmap, F.concat(a["state"], F.lit(_SEP), ev["e"]))
            return F.struct(a["start"].alias("start"),
                            F.coalesce(nxt, a["state"]).alias("state"),
                            (a["acc"] + F.when(nxt.isNotNull(), 1).otherwise(0)).alias("acc"),
                            (a["rej"] + F.when(nxt.isNull(), 1).otherwise(0)).alias("rej"))
        return F.transform(acc, one)

    funcs = chunks.select(key, BUCKET, "_last_seq",
                          F.aggregate("_ev", identity, step).alias("_fn"))
    per_key = funcs.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(F.col(BUCKET).alias("b"), F.col("_fn").alias("fn"))))
         .alias("_fns"),
        F.max("_last_seq").alias("last_seq"))

    def compose(cur, f):
        def one(c):
            hit = F.get(F.filter(f["fn"], lambda x: x["start"] == c["state"]), 0)
            return F.struct(c["start"].alias("start"), hit["state"].alias("state"),
                            (c["acc"] + hit["acc"]).alias("acc"),
                            (c["rej"] + hit["rej"]).alias("rej"))
        return F.transform(cur, one)

    return per_key.select(key, F.aggregate("_fns", identity, compose).alias("_fn"), "last_seq")


def apply_state_functions(fns: DataFrame, start_state: DataFrame | None, initial: str,
                          key: str = "entity_id") -> DataFrame:
    """Apply per-key functions to each key's stored state (or ``initial`` if none).

    start_state: key, final_state, accepted, rejected, last_seq.  Output has
    the same columns, for the keys in ``fns``.
    """
    if start_state is None:
        cur = fns.select(key, "_fn", "last_seq", F.lit(initial).alias("_s"),
                         F.lit(0).cast("bigint").alias("_a"), F.lit(0).cast("bigint").alias("_r"))
    else:
        st = start_state.select(key, F.col("final_state").alias("_s"),
                                F.col("accepted").alias("_a"), F.col("rejected").alias("_r"))
        cur = fns.join(st, key, "left").select(
            key, "_fn", "last_seq", F.coalesce("_s", F.lit(initial)).alias("_s"),
            F.coalesce("_a", F.lit(0)).cast("bigint").alias("_a"),
            F.coalesce("_r", F.lit(0)).cast("bigint").alias("_r"))
    hit = F.get(F.filter("_fn", lambda x: x["start"] == F.col("_s")), 0)
    return cur.select(key, hit["state"].alias("final_state"),
                      (F.col("_a") + hit["acc"]).alias("accepted"),
                      (F.col("_r") + hit["rej"]).alias("rejected"), "last_seq")


def state_fold(events: DataFrame, transitions: Sequence[tuple[str, str, str]], initial: str,
               key: str = "entity_id", event: str = "op", seq: str = "seq",
               rows_per_bucket: int = 200_000) -> DataFrame:
    """Replay each key's events through a (state, event) -> state table.

    The first declared transition wins for a repeated (state, event).  An
    event without a transition from the current state (null included) is
    rejected and leaves the state unchanged.  Output: key, final_state,
    accepted, rejected, last_seq.
    """
    fns = state_functions(events, transitions, initial, key, event, seq, rows_per_bucket)
    return apply_state_functions(fns, None, initial, key)


def previous_txn_scan(seq: str = "txn_id", amount: str = "amount", ts: str = "ts_s") -> Scan:
    """The key's previous transaction (id, amount, time) in arrival order."""
    return Scan("_p", "last", F.struct(F.col(seq).alias("id"), F.col(amount).alias("amount"),
                                       F.col(ts).alias("ts")))


def small_then_large(txns: DataFrame, small: float = 1.0, large: float = 500.0,
                     within_s: int = 60, key: str = "account_id", seq: str = "txn_id",
                     amount: str = "amount", ts: str = "ts_s",
                     rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                     carry: DataFrame | None = None) -> DataFrame:
    """Alert when an amount above ``large`` directly follows one below ``small``
    on the same key, 0 to ``within_s`` seconds (exclusive) later.

    ``carry`` (key, _p) holds each key's last earlier transaction, for input
    that continues an earlier one.
    """
    s = ordered_scan(txns, seq, [previous_txn_scan(seq, amount, ts)], keys=[key],
                     rows_per_bucket=rows_per_bucket, carry=carry)
    d = F.col(ts) - F.col("_p.ts")
    hit = ((F.col("_p.amount") < small) & (F.col(amount) > large) & (d >= 0) & (d < within_s))
    return s.where(hit).select(seq, key, F.col("_p.id").alias("small_txn_id"), amount)
