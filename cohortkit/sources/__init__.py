"""Readers with declared schemas, and table maintenance on Parquet."""
