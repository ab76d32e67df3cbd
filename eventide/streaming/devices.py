"""Device lifecycle jobs as streams: heartbeat expiry and state-machine replay.

Events arrive in seq order.  Each entity's open registration segment and its
lifecycle state are state tables carried from one micro-batch to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.sequences import (REGISTER, apply_state_functions, heartbeat_segments,
                                          state_functions)
from eventide.plans.devices import INITIAL_STATE, LIFECYCLE, TIMEOUT_MS
from eventide.streaming.microbatch import Store, run_batches, store_for, table_stream

# Events of one entity arrive at most this far behind the largest time read
# so far; an entity silent for longer than timeout plus this grace can no
# longer be saved by a late event, so it is expired without waiting for one.
IDLE_GRACE_MS = 600_000

EXPIRY_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in
                              ("entity_id", "registered_seq", "last_seen_ms", "expired_at_ms")])
LIVE_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in
                            ("entity_id", "registered_seq", "last_seen_ms")])
LATE_SCHEMA = T.StructType([T.StructField("entity_id", T.LongType()), T.StructField("seq", T.LongType()),
                            T.StructField("op", T.StringType()), T.StructField("ts_ms", T.LongType())])
STATE_SCHEMA = T.StructType([T.StructField("entity_id", T.LongType()),
                             T.StructField("final_state", T.StringType()),
                             T.StructField("accepted", T.LongType()),
                             T.StructField("rejected", T.LongType()),
                             T.StructField("last_seq", T.LongType())])


def _expiries(seg: DataFrame, timeout_ms: int) -> DataFrame:
    return seg.select("entity_id", "registered_seq", "last_seen_ms",
                      (F.col("last_seen_ms") + timeout_ms).alias("expired_at_ms"))


def heartbeat_step(df: DataFrame, batch_id: int, store: Store, timeout_ms: int = TIMEOUT_MS,
                   grace_ms: int = IDLE_GRACE_MS) -> None:
    """Continue the live segments with the batch's events; emit the expiries that are certain.

    A live segment of an entity with events in the batch re-enters it as a
    register at its registered_seq with time last_seen, which is exactly the
    state the segment stands in.  Live segments of the other entities only
    face the idle check, without passing through the segment scan.  Events
    later than the grace, whose entity may have been expired before they came,
    are also written to the output ``late``.
    """
    live = store.read_state("live", before=batch_id)
    seen = store.read_state("as_of", before=batch_id)
    events = df.select(*LATE_SCHEMA.fieldNames())
    if seen is not None:
        late = events.join(F.broadcast(seen), F.col("as_of") - F.col("ts_ms") > grace_ms)  # one row
        store.write_output("late", late.select(*LATE_SCHEMA.fieldNames()), batch_id)
    untouched = None
    if live is not None:
        touched = events.select(F.col("entity_id").alias("_id")).distinct()
        on = live["entity_id"].eqNullSafe(touched["_id"])
        untouched = live.join(touched, on, "left_anti")
        events = events.unionByName(live.join(touched, on, "left_semi").select(
            "entity_id", F.col("registered_seq").alias("seq"), F.lit(REGISTER).alias("op"),
            F.col("last_seen_ms").alias("ts_ms")))
    seg = heartbeat_segments(events, timeout_ms, settle=False)
    open_now = seg.where(F.col("outcome") == "open").select(*LIVE_SCHEMA.fieldNames())
    if untouched is not None:
        open_now = open_now.unionByName(untouched.select(*LIVE_SCHEMA.fieldNames()))
    as_of = df.agg(F.max("ts_ms").alias("as_of"))
    if seen is not None:
        as_of = as_of.unionByName(seen).agg(F.max("as_of").alias("as_of"))
    still = open_now.join(F.broadcast(as_of), F.lit(True))  # one row
    idle = F.coalesce(F.col("as_of") - F.col("last_seen_ms") > timeout_ms + grace_ms,
                      F.lit(False))
    fired = _expiries(seg.where(F.col("outcome") == "expired"), timeout_ms).unionByName(
        _expiries(still.where(idle), timeout_ms))
    store.write_output("expired", fired, batch_id)
    store.write_state("live", still.where(~idle).select("entity_id", "registered_seq",
                                                        "last_seen_ms"), batch_id)
    store.write_state("as_of", as_of, batch_id)


def heartbeat_flush(store: Store, timeout_ms: int = TIMEOUT_MS) -> None:
    """Settle the segments still live at the end against the largest time read.

    Expired ones are emitted as expiries; the rest are the live entities.
    """
    live = store.read_state("live")
    seen = store.read_state("as_of")
    if live is not None and seen is not None:
        judged = live.join(F.broadcast(seen), F.lit(True))
        due = F.col("as_of") - F.col("last_seen_ms") > timeout_ms
        store.write_flush("expired", _expiries(judged.where(due), timeout_ms))
        store.write_flush("live", judged.where(~due).select(*LIVE_SCHEMA.fieldNames()))


def heartbeat_expiry_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                            glob: str | None = None, max_files: int | None = None, ended: bool = True) -> DataFrame:
    """Expiries of silent entities over the device log read as a stream.

    An expiry is emitted as soon as it is certain: when the entity's next
    event arrives too late, or when the entity has been silent for longer
    than the timeout plus the lateness grace.  At end of input the remaining
    live segments are settled against the largest time read; with
    ``ended=False`` more input will follow, and they wait for it.
    """
    store = store_for(spark, "heartbeat_expiry_stream", root)
    run_batches(table_stream(spark, data_dir, "device_log", glob, max_files),
                heartbeat_step, store)
    if ended:
        heartbeat_flush(store)
    return store.emitted("expired", EXPIRY_SCHEMA, flush=ended)


def late_device_events(spark: SparkSession, root: str) -> DataFrame:
    """Events of the heartbeat run at ``root`` that came later than the grace.

    An expiry emitted before such an event came may be wrong.
    """
    return store_for(spark, "heartbeat_expiry_stream", root).outputs("late", LATE_SCHEMA).drop("batch")


def live_entities_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                         glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Entities still registered and not expired after the device log read so far.

    The same run as the heartbeat stream: its live segments, settled at end
    of input against the largest time read.
    """
    store = store_for(spark, "live_entities_stream", root)
    run_batches(table_stream(spark, data_dir, "device_log", glob, max_files),
                heartbeat_step, store)
    heartbeat_flush(store)
    return store.flushed("live", LIVE_SCHEMA)


def state_step(df: DataFrame, batch_id: int, store: Store) -> None:
    """Apply a batch's events to the stored states; write the entities it touched."""
    start = store.read_state("states", before=batch_id)
    fns = state_functions(df, LIFECYCLE, INITIAL_STATE)
    updated = apply_state_functions(fns, start, INITIAL_STATE)
    store.write_output("states", updated, batch_id)
    if start is not None:
        updated = start.join(updated.select("entity_id"), "entity_id", "left_anti") \
                       .unionByName(updated)
    store.write_state("states", updated, batch_id)


def state_machine_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                         glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Lifecycle state per entity, updated per micro-batch; the latest row per entity."""
    store = store_for(spark, "state_machine_stream", root)
    run_batches(table_stream(spark, data_dir, "device_log", glob, max_files), state_step, store)
    return store.latest("states", STATE_SCHEMA, ["entity_id"])
