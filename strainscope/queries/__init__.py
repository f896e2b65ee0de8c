"""Predefined queries. Each takes a SparkSession and a folder of input tables and returns a DataFrame.

Batch queries that write take an output ``root`` and return the result read back from it. If ``root``
is omitted, they write to scratch space, which lasts for the lifetime of the application. Clusters in
a text report are identified by ``line_no``. Queries that can be expressed in plain SQL have a DuckDB
reference implementation named ``<NAME>_SQL``, which the tests compare against.
"""
