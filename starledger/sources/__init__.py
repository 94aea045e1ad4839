"""Readers for tables, rating files, product metadata and message topics."""
