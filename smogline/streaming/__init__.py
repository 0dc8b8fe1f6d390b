"""Structured Streaming: landed batch files loaded as they arrive."""
