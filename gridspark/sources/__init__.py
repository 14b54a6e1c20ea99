"""Readers for raw input: Parquet feeds, JSON replies, workbooks, CSV files and the remote service."""
