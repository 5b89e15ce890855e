"""Structured Streaming jobs: sources, replay-safe sinks and the stream operators."""
