"""Batch and streaming analytics for cold-chain warehouse sensors, built on PySpark."""

__version__ = "0.1.0"
