"""Readers and writers for Parquet tables, CSV files, published snapshots and relational databases."""
