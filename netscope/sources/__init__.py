"""Readers and writers: text, CSV, JSON, Parquet stores and message topics."""
