"""Structured Streaming jobs over inventory loads."""
