"""Structured Streaming jobs over landing folders of the raw feeds."""
