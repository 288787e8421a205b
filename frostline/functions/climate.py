"""Physical formulas for cold storage. Temperatures are in degrees Celsius."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO_CELSIUS_IN_KELVIN = 273.15
# The conventional activation energy of 83.144 kJ/mol, divided by the gas constant.
ACTIVATION_KELVIN = 10_000.0
# Coefficients of the Magnus formula over water, and their valid temperature range.
MAGNUS_SLOPE = 17.62
MAGNUS_CELSIUS = 243.12
MAGNUS_RANGE = (-45.0, 60.0)


def fahrenheit_to_celsius(fahrenheit: Column) -> Column:
    """Convert a temperature from Fahrenheit to Celsius."""
    return (fahrenheit - 32) * 5 / 9


def dew_point(temperature: Column, humidity: Column) -> Column:
    """Return the dew point from the Magnus formula, or null outside its valid range."""
    gamma = F.ln(humidity / 100) + MAGNUS_SLOPE * temperature / (
        MAGNUS_CELSIUS + temperature
    )
    is_valid = temperature.between(*MAGNUS_RANGE) & (humidity > 0) & (humidity <= 100)
    return F.when(is_valid, MAGNUS_CELSIUS * gamma / (MAGNUS_SLOPE - gamma))


def degradation_rate(temperature: Column) -> Column:
    """Return the Arrhenius degradation rate at a temperature, up to a constant factor."""
    return F.exp(-ACTIVATION_KELVIN / (temperature + ZERO_CELSIUS_IN_KELVIN))


def kinetic_temperature(mean_rate: Column) -> Column:
    """Return the constant temperature at which goods would degrade at ``mean_rate``."""
    return -ACTIVATION_KELVIN / F.ln(mean_rate) - ZERO_CELSIUS_IN_KELVIN
