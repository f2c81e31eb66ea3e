"""Allocation of constrained supply to demand, and its downstream effects."""
