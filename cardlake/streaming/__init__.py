"""Structured Streaming jobs over the growing purchase feed."""
