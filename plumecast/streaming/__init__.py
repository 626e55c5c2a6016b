"""Structured Streaming jobs that incrementally update stored tables.

Readings, files and corrections may arrive arbitrarily late, so state is kept in the tables themselves rather than in a
state store that could never evict it. Each micro-batch is applied as an idempotent merge. Combined with Spark's replay
of uncommitted batches, this makes the result independent of input order, batch boundaries and restarts.
"""
