"""Structured Streaming jobs that incrementally update stores, counts and predictions."""
