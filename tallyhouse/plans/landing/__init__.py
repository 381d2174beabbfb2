"""Ingest files from a landing directory into a keyed store or a typed table."""
