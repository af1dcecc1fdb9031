"""Predefined queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries that wrap a batch or streaming job write its output to scratch storage and return its main table. Where a
query can be expressed in SQL, the sibling `<name>_sql` module provides a DuckDB reference that tests compare against.
"""
