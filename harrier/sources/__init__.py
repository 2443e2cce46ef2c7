"""Readers and writers: Parquet tables, raw log files, text stores, versioned tables."""
