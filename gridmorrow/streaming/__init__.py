"""Structured Streaming jobs that incrementally update tables as files land.

Corrections can arrive months late and a first value must be accepted at any delay, so watermarks
cannot be used. State is persisted in tables instead, and each micro-batch is merged by an idempotent,
order-independent aggregation. Batch boundaries, replays and restarts do not affect the results.
"""
