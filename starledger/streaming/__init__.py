"""Structured Streaming jobs. Each resumes from its checkpoint and is idempotent on batch retry."""
