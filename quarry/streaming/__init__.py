"""Structured Streaming versions of the counting, de-duplication and ingest jobs."""
