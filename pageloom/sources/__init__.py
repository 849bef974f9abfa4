"""Readers and writers: input tables, JSON Lines, scratch space and versioned Parquet tables."""
