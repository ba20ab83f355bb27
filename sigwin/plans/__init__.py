"""Predefined queries over a directory of tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write output also accept ``output_dir``, which defaults to a new directory under the shared
checkpoint directory. The ``*_sql`` modules provide equivalent DuckDB SQL queries that the tests use as a reference.
"""
