"""Batch jobs and queries, organized by domain.

In each package, ``queries`` applies the other modules to the tables in a data directory, and ``sql`` defines
equivalent DuckDB queries that the tests use as a reference.
"""
