"""Data quality: validation, profiling, deduplication and timestamp checks."""
