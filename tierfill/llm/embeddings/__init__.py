"""Operators on a table of vectors with the columns ``vec_id``, ``embedding`` and ``label``."""
