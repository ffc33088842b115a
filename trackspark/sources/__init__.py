"""Readers and writers for source files, Parquet tables, CSV reports and relational databases."""
