"""Rounding modes and NULL-preserving clipping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, digits: int = 0) -> Column:
    """Round a double half to even at ``digits`` places, as NumPy and pandas do.

    ``bround`` works on the decimal expansion; ``rint(x * 10^d) / 10^d`` matches the
    binary-float behaviour of NumPy (1.015 -> 1.01).
    """
    if digits == 0:
        return F.rint(c)
    scale = float(10**digits)
    return F.rint(c * scale) / scale


def round_half_up(c: Column, digits: int = 0) -> Column:
    """Round half away from zero (SQL ``ROUND`` on decimals)."""
    return F.round(c, digits)


def clip(c: Column, lower: Column, upper: Column) -> Column:
    """Clip to [lower, upper] keeping NULLs NULL (``least``/``greatest`` skip NULL inputs)."""
    return F.when(c.isNotNull(), F.least(F.greatest(c, lower), upper))


def trunc_to_long(c: Column) -> Column:
    """Truncate toward zero, like Python's ``int()``."""
    return F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c)).cast("long")
