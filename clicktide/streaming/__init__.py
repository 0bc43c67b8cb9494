"""Structured Streaming aggregations and utilities to start, supervise and replay them."""
