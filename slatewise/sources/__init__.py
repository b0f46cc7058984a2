"""Readers and writers for data directories, delimited text, job outputs and intermediate tables."""
