"""Data quality checks and cleaning for the readings, sensor registry and topic."""
