"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns one DataFrame.

Queries that write tables use a new directory under the session's checkpoint directory and return the data read back
from it. The ``sql`` directory holds DuckDB SQL equivalents of the exact queries, which the tests use as a reference.
"""
