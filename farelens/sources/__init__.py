"""Readers and writers: stored tables, delivered CSV files and the report sink."""
