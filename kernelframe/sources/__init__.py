"""Readers and ingest jobs for LIBSVM lines, comma-separated lines and dense matrices."""
