"""Arithmetic helpers that keep division errors out of ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(num: Column, den: Column) -> Column:
    """Floating-point division that is null when the divisor is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))
