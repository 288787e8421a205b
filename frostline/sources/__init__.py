"""Data sources and sinks: exports, topics, catalog tables and scratch storage."""
