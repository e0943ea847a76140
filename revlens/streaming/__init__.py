"""Structured Streaming jobs over arriving review-data files."""
