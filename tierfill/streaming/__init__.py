"""Structured Streaming jobs that keep stored tables up to date.

Rows can arrive weeks late and must not be dropped, so no job uses a watermark. Every micro-batch
is written idempotently, so a restart causes no data loss or duplicates.
"""
