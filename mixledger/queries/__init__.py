"""Predefined queries over a directory of tables.

Each query is a function ``(spark, data_dir) -> DataFrame``. The input directory is never modified:
queries that run a job write to a new warehouse in the cluster's shared directory.
``load_statements`` provides the SQL equivalents of queries that can be expressed in plain SQL.
"""
