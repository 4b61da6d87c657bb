"""Readers and writers: input tables, CSV files, Parquet tables and SQL databases."""
