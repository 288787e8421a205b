"""Structured Streaming jobs that process the readings topic with exactly-once semantics."""
