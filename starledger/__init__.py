"""Ingest product ratings with Spark, maintain a keyed review table and report on it."""

__version__ = "0.1.0"
