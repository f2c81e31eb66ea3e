"""Collocation mining using phrase counts from a weighted de Bruijn graph."""
