"""Readers and writers: Parquet tables, JSON and CSV files, raw review dumps, result tables."""
