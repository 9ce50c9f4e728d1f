"""Structured Streaming ingest, scoring and evaluation."""
