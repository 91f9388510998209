"""Incremental processing of arriving records with Structured Streaming."""
