"""Structured Streaming jobs over contract files."""
