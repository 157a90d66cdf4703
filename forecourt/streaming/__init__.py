"""Structured Streaming jobs that keep the report's tables current as rows arrive."""
