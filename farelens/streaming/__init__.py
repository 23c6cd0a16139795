"""Incremental ingestion of delivered ticket files with Structured Streaming."""
