"""Sources and sinks: ZIP archives, CSV files, raw Parquet tables and upsert tables."""
