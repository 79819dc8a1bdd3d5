"""Predefined jobs on the standard tables, each a function of ``(spark, data_dir)``.

Plans that write data accept an optional ``output`` directory, which defaults to a new directory
under ``spark.checkpoint.dir``. Each module has a matching ``*_sql`` module with equivalent DuckDB
queries that the tests use as a reference.
"""
