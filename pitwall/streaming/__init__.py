"""Streaming sinks that update tables incrementally.

State lives in the target tables rather than Spark's state store, so it needs no watermark, never
drops late data and can be queried like any other table. Every sink is idempotent and produces the
same result regardless of row order or batch boundaries.
"""
