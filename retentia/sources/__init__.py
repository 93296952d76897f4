"""Readers and writers: Parquet tables, delivered CSV files and CSV reports."""
