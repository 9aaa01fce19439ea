"""Structured Streaming versions of the loads and summaries."""
