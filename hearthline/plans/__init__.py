"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

A query that wraps a job runs it against a scratch warehouse and reads the job's output tables, so the data directory
is never modified. Each module has a companion `_sql` module with equivalent queries in plain DuckDB SQL,
which the tests use as the reference implementation.
"""
