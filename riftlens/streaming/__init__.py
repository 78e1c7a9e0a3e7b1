"""Structured Streaming jobs over landed API responses."""
