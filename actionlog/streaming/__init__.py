"""Structured Streaming jobs over arriving log rows."""
