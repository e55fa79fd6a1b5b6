"""Structured Streaming jobs over arriving rental readings."""
