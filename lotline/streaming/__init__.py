"""Structured Streaming jobs. Each applies every micro-batch exactly once."""
