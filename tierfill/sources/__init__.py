"""Data I/O: explicit schemas, Parquet tables, CSV extracts and safe overwrites."""
