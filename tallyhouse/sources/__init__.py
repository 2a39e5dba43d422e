"""Readers and writers: Parquet tables, legacy CSV exports and relational databases."""
