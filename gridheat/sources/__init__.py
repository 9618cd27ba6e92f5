"""I/O for Parquet tables, delimited files, shared folders and persisted tables."""
