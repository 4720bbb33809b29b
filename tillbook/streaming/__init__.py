"""Streaming queries that keep warehouse tables up to date as files arrive.

Late data is always accepted, so there are no watermarks. Every micro-batch is merged idempotently, which together
with Spark's checkpoints gives each stream exactly-once semantics across restarts.
"""
