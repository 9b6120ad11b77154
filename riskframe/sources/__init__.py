"""Readers and writers: Parquet tables, delimited files and raw export lines."""
