"""Structured Streaming forms of the jobs.

Three shapes, picked per job:

* Row-local jobs (log flattening, per-transaction alerts) are plain
  ``readStream`` -> transformations -> ``writeStream`` into Spark's
  exactly-once file sink.
* Aggregations that do not depend on arrival order (running and arrival-time
  word counts and sums, sliding item counts, hot items) use Spark's own
  streaming aggregation state, with a watermark where windows can close.
* Jobs that depend on arrival order (rules, factors, clamped tick windows,
  pair averages, heartbeats, state machines, late-data firings) run the batch
  operators once per micro-batch inside ``foreachBatch``.  The state they
  carry is a table versioned by batch id under the query's folder, and every
  batch writes its output under its own batch id.  A replayed batch reads the
  same state and overwrites its own output, so restarts neither lose nor
  repeat rows, and the result does not depend on how the input is split into
  micro-batches.
"""
