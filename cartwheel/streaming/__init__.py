"""Incremental loads over arriving deliveries with Structured Streaming."""
