"""Structured Streaming jobs over the correction feed and new paper records."""
