"""Continuous jobs over statuses landing as files (Structured Streaming)."""
