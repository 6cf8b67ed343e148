"""Readers and writers for Parquet, the JSON archive, CSV extracts and relational tables."""
