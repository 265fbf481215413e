"""Calendar attributes as column expressions.

The report calendar uses its own conventions, kept here in one place:

* ``week_of_year``: weeks start on Sunday; days before the year's first Sunday
  are week 0, so values run 0-53 (the C library's ``%U``).  Spark's
  ``weekofyear`` is ISO-8601 and differs on about half of all days.
* ``third_of_month``: days 1-9 are 1, 10-19 are 2, 20-31 are 3.
* ``shifted_quarter``: January-February 1, March-May 2, June-August 3,
  September-December 4 (``month div 3 + 1``, capped at 4).  ``standard=True``
  gives calendar quarters instead.
* ``weekend_flag``: 'YES' on Saturday and Sunday, otherwise 'NO'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(d) -> Column:
    """The Sunday on or before the date: a week key that runs on across year ends."""
    d = _col(d)
    return F.date_sub(d, F.dayofweek(d) - 1)


def week_of_year(d) -> Column:
    """Sunday-based week number 0-53."""
    d = _col(d)
    return ((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def third_of_month(d) -> Column:
    d = _col(d)
    return F.least((F.dayofmonth(d) / 10).cast("int") + 1, F.lit(3))


def shifted_quarter(d, standard: bool = False) -> Column:
    d = _col(d)
    if standard:
        return F.quarter(d)
    return F.least((F.month(d) / 3).cast("int") + 1, F.lit(4))


def weekend_flag(d) -> Column:
    d = _col(d)
    return F.when(F.dayofweek(d).isin(1, 7), F.lit("YES")).otherwise(F.lit("NO"))


def is_weekend(d) -> Column:
    return F.dayofweek(_col(d)).isin(1, 7)


def day_name(d) -> Column:
    """Full English weekday name, e.g. 'Sunday'."""
    return F.date_format(_col(d), "EEEE")


def month_name(d) -> Column:
    """Full English month name, e.g. 'March'."""
    return F.date_format(_col(d), "MMMM")


def month_start(d) -> Column:
    return F.trunc(_col(d), "month")
