"""Streaming jobs over delivered feed files (Structured Streaming)."""
