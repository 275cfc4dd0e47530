"""Structured Streaming jobs: incremental history load, streaming waste
flags and a continuously maintained cohort-retention table.

Every job runs with a checkpoint location, so a stopped job restarts where
its last committed micro-batch ended; sinks are either Spark's exactly-once
file sink or idempotent per-batch writes.
"""
