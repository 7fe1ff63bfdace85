"""Structured Streaming jobs over landing listing files."""
