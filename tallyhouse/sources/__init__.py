"""Readers and sinks: Parquet and CSV files, drop folders, durable tables, JSON documents, JDBC and HTTP."""
