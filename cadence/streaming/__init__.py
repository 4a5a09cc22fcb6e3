"""Structured Streaming: topic ingest into the lake and catalog tables."""
