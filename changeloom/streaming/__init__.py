"""Structured Streaming versions of the sync and enrichment jobs."""
