"""Structured Streaming jobs: the same operators over live sources."""
