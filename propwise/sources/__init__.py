"""Readers and writers: parquet tables, CSV files, stage tables and feeds."""
