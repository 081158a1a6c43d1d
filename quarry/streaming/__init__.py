"""Structured Streaming versions of the ingest and assignment jobs."""
