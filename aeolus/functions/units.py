"""Unit conversions from the logger's stored US units to metric.

The order of operations is kept fixed, ``(x - 32) * 5 / 9`` for temperature,
so results agree bit for bit with other engines evaluating the same formula.
"""

from pyspark.sql import Column

# Conversion factors, stored unit to reported unit.
HPA_PER_INHG = 33.8639
KM_PER_MILE = 1.60934
MM_PER_INCH = 25.4
M_PER_FOOT = 0.3048


def f_to_c(c: Column) -> Column:
    """Degrees Fahrenheit to Celsius."""
    return (c - 32) * 5 / 9


def inhg_to_hpa(c: Column) -> Column:
    """Inches of mercury to hectopascals."""
    return c * HPA_PER_INHG


def mph_to_kmh(c: Column) -> Column:
    """Miles per hour to kilometres per hour."""
    return c * KM_PER_MILE


def miles_to_km(c: Column) -> Column:
    """Miles to kilometres."""
    return c * KM_PER_MILE


def inches_to_mm(c: Column) -> Column:
    """Inches (of rain) to millimetres."""
    return c * MM_PER_INCH


def lux_to_klux(c: Column) -> Column:
    """Lux to kilolux."""
    return c / 1000


def feet_to_m(c: Column) -> Column:
    """Feet to metres."""
    return c * M_PER_FOOT
