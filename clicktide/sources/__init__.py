"""Readers for event tables, message topics and Parquet archives."""
