"""Exact rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_percentage(part: Column, whole: Column) -> Column:
    """100 * part / whole, rounded half up to two decimals from the exact fraction.

    Integer arithmetic avoids binary rounding: in doubles 23/160 would give
    14.37 instead of 14.38. Null when ``whole`` is zero or null.
    """
    part = part.cast("long")
    whole = whole.cast("long")
    hundredths = F.floor((F.lit(20000) * part + whole) / (F.lit(2) * whole))
    return F.when(whole > 0, hundredths / F.lit(100.0))
