"""Domain-agnostic DataFrame operators that preserve parallelism under data skew."""
