"""Structured Streaming jobs over arriving ratings."""
