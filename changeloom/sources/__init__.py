"""Readers for topic record dumps, exports and collections."""
