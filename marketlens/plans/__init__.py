"""Named queries and jobs.

A query takes a SparkSession and a source (a directory of tables, or DataFrames keyed by table name) and
returns a DataFrame. Queries that can be expressed in plain SQL have a DuckDB reference query in the adjacent
``sql`` directory, and the tests compare the two results.
"""
