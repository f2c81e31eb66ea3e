"""PII detection and redaction using fixed patterns and a boosted-tree candidate classifier."""
