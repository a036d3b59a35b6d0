"""Readers and writers: Parquet tables, CSV files, raw uploaded files, and table sinks."""
