"""Structured Streaming jobs over arriving history and snapshot rows."""
