"""Readers and writers for Parquet tables, CSV files, CSV text in tables, and SQL databases."""
