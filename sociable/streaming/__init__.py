"""Structured Streaming jobs over trust events and friend lines."""
