"""Structured Streaming jobs over the servicing feed."""
