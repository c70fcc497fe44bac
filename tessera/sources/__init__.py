"""Readers and writers: stored tables, CSV/JSON/Parquet files, JSON pages, remote fetches."""
