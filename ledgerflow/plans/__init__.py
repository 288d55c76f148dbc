"""Batch jobs that read stored tables, transform them and store the result."""
