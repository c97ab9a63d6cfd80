"""Structured Streaming versions of the continuous jobs: replica upkeep, the replicator's log summary, hourly
competitor coverage and the price collection. Each keeps its progress in a checkpoint and writes its sink
idempotently per micro-batch, so a restart resumes without losing or doubling rows."""
