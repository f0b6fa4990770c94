"""Data sources and sinks: Parquet tables, download folders, databases and scratch storage."""
