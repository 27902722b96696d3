"""Predefined queries over a directory of input tables, each taking ``(spark, data_dir)``.

Queries that write output use a new directory under ``spark.checkpoint.dir``. To write to a
custom location, call the underlying function in ``jobs`` or ``streaming``.
Each ``*_sql`` module holds DuckDB reference queries used to test the corresponding module.
"""
