"""Continuous jobs over a stream of log files (Structured Streaming)."""
