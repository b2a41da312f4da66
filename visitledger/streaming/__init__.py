"""Continuous ingestion of arriving feed files with Structured Streaming."""
