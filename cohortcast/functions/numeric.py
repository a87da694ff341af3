"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; null when either is null or
    the denominator is zero (ANSI mode would otherwise raise)."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
