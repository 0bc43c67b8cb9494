"""Batch and streaming session and activity analytics for website and player events."""
