"""Structured Streaming jobs that update tables incrementally.

Arbitrarily late data is accepted, so no job uses a watermark. Every sink is idempotent: replaying
a batch after a restart produces the same tables.
"""
