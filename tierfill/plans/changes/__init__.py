"""Merge change feeds into stored tables and compute their impact on tiers and allocations."""
