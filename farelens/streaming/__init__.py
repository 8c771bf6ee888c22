"""Structured Streaming jobs over the landing log of fare-service answers."""
