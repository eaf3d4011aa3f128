"""Predefined queries over a directory of tables.

Each takes a SparkSession and the directory path, and returns a DataFrame. Queries that run a job use a new
output directory under ``spark.checkpoint.dir``. The ``*_sql`` modules define equivalent queries in
DuckDB SQL, which the tests use as an independent reference implementation.
"""
