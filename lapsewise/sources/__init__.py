"""Readers and writers: Parquet tables, role CSV files and report files."""
