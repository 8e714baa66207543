"""Structured Streaming jobs with checkpoints and retry-safe sinks."""
