"""Scans of raw exports and Parquet table storage."""
