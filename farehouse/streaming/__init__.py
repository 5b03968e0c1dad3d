"""Structured Streaming jobs that update tables using the same operators as the batch jobs.

No job uses a watermark, because late-arriving trips must still be counted. Long-lived state is
persisted in tables rather than in Spark's state store. A micro-batch replayed after a restart is
either applied idempotently or detected and skipped.
"""
