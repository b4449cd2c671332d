"""Structured Streaming jobs.

Each job reads a stream, applies the same operators as the batch queries and
writes through ``foreachBatch`` into keyed table folders whose batches are
idempotent (see ``sources.sinks``), so a restart from the checkpoint neither
loses nor repeats rows. ``run`` starts a job; ``finish`` waits for an
``availableNow`` run to drain its input.
"""
