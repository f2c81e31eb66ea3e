"""Exact substring deduplication using suffix arrays built by prefix-free parsing."""
