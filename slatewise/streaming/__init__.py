"""Structured Streaming queries that update tables incrementally as log data arrives."""
