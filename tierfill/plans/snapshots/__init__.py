"""Publish, load, compare and allocate from timestamped CSV extracts."""
