"""Unit conversions for raw readings, as column expressions.

Raw temperatures are tenths of a degree Celsius and raw rainfall is tenths of a
millimetre.  Every result is a double: integer columns are cast before the
division so that no decimal type or integer division sneaks in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNITS = ("C", "F", "mm", "in")


def tenths_to_celsius(value: Column, whole_celsius: bool = False) -> Column:
    """Degrees Celsius; with whole_celsius, truncated toward zero (-15 gives -1)."""
    if whole_celsius:
        return _div_toward_zero(value, 10).cast("double")
    return value.cast("double") / F.lit(10.0)


def _div_toward_zero(value: Column, divisor: int) -> Column:
    """Integer division that truncates toward zero, unlike floor (-15 div 10 is -1)."""
    quotient = F.floor(F.abs(value.cast("long")) / F.lit(divisor))
    return F.when(value < 0, -quotient).otherwise(quotient)


def celsius_to_fahrenheit(celsius: Column) -> Column:
    return celsius * F.lit(9.0) / F.lit(5.0) + F.lit(32.0)


def tenths_to_fahrenheit(value: Column, whole_celsius: bool = False) -> Column:
    return celsius_to_fahrenheit(tenths_to_celsius(value, whole_celsius))


def tenths_to_mm(value: Column) -> Column:
    return value.cast("double") / F.lit(10.0)


def tenths_mm_to_inches(value: Column) -> Column:
    return value.cast("double") / F.lit(254.0)


def convert(value: Column, unit: str, whole_celsius: bool = False) -> Column:
    """Raw tenths expressed in one of 'C', 'F', 'mm' or 'in'."""
    if unit == "C":
        return tenths_to_celsius(value, whole_celsius)
    if unit == "F":
        return tenths_to_fahrenheit(value, whole_celsius)
    if unit == "mm":
        return tenths_to_mm(value)
    if unit == "in":
        return tenths_mm_to_inches(value)
    raise ValueError(f"unit must be one of {UNITS}, not {unit!r}")
