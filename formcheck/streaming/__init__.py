"""Structured Streaming jobs that update tables as submissions arrive."""
