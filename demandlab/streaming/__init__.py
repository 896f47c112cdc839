"""Structured Streaming jobs.

Every job keeps its progress in a checkpoint and writes its results so that a
stop and restart neither loses nor repeats input: file sinks are exactly-once,
and ``foreachBatch`` writers replace the output of their batch id, so a batch
replayed after a failure overwrites its own earlier attempt.
"""
