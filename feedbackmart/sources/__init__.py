"""Readers and writers for incoming CSV files, Parquet stores and relational databases."""
