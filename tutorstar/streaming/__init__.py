"""Structured Streaming ingestion of landed drops."""
