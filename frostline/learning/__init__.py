"""Estimates and models that are fitted to the readings."""
