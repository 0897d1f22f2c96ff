"""Structured Streaming jobs over arriving culture result lines."""
