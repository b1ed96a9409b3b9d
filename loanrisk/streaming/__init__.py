"""Structured Streaming jobs: incremental ingest and application scoring."""
