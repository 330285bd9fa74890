"""Structured Streaming queries that incrementally update stored results and resume after a restart."""
