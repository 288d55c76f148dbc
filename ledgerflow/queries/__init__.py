"""Predefined queries over a directory of bank tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The input directory is never modified. Queries that write tables use a new directory under ``spark.checkpoint.dir``.
Each module has a companion ``_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
