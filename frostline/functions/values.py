"""Predicates and labels for the fields of a reading."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from frostline.model import TEMPERATURE, MeasurementSpec

ABOVE, BELOW, NORMAL = "above", "below", "normal"


def is_finite(value: Column) -> Column:
    """Return true for finite numbers and false for null, NaN and infinite values."""
    # Spark sorts NaN above infinity, so one comparison rules out both.
    return value.isNotNull() & (F.abs(value) < float("inf"))


def is_filled(text: Column) -> Column:
    """Return true for non-null, non-empty strings and false otherwise."""
    return text.isNotNull() & (text != "")


def range_state(value: Column, spec: MeasurementSpec = TEMPERATURE) -> Column:
    """Classify a finite value as ``above``, ``below`` or within the ``normal`` range."""
    return (
        F.when(value > spec.high, ABOVE).when(value < spec.low, BELOW).otherwise(NORMAL)
    )
