"""Readers and writers for CSV feeds, Parquet tables, staging tables and scratch storage."""
