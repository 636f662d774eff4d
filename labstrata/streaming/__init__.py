"""Structured Streaming jobs. Each call processes the available data, checkpoints its progress and returns."""
