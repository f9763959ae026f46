"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Queries that write files use a new directory under ``spark.checkpoint.dir``. Queries that can be expressed in SQL
have a ``*_SQL`` constant with the equivalent DuckDB query, and the tests compare the two results.
"""
