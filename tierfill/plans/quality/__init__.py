"""Data quality: quarantine invalid rows before allocation and audit the rows that pass."""
