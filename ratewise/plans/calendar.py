"""The report calendar: one row per day with its reporting attributes.

``build_calendar`` generates a closed date range with ``spark.range``, so the
rows are produced in parallel on executors.  ``extend_calendar`` adds only
dates the stored calendar lacks (an anti-join), so reruns change nothing.
``register_calendar_function`` exposes the generator to SQL users as a table
function: ``SELECT * FROM calendar(DATE'2019-01-01', DATE'2022-12-31')``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.calendar import (day_name, month_name, shifted_quarter,
                                         third_of_month, week_of_year, weekend_flag)
from ratewise.schemas import CALENDAR

REPORT_CALENDAR_START = dt.date(2019, 1, 1)
REPORT_CALENDAR_END = dt.date(2022, 12, 31)


def _as_date(d) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def calendar_attributes(dates: DataFrame, standard_quarter: bool = False) -> DataFrame:
    d = F.col("date")
    return dates.select(
        d,
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        day_name(d).alias("day_name"),
        month_name(d).alias("month_name"),
        week_of_year(d).alias("week_num"),
        third_of_month(d).alias("decade"),
        shifted_quarter(d, standard_quarter).alias("quarter"),
        weekend_flag(d).alias("weekend"),
    )


def build_calendar(spark: SparkSession, start=REPORT_CALENDAR_START, end=REPORT_CALENDAR_END,
                   standard_quarter: bool = False) -> DataFrame:
    """One row per day in ``[start, end]``; a reversed range is empty."""
    start, end = _as_date(start), _as_date(end)
    n = max((end - start).days + 1, 0)
    dates = spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
    return calendar_attributes(dates, standard_quarter)


def extend_calendar(calendar: DataFrame, start, end) -> DataFrame:
    """Rows of ``[start, end]`` that ``calendar`` lacks."""
    spark = calendar.sparkSession
    fresh = build_calendar(spark, start, end)
    return fresh.join(calendar.select("date"), "date", "left_anti")


def write_calendar(calendar: DataFrame, path: str) -> None:
    calendar.write.mode("overwrite").parquet(path)


def read_calendar(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CALENDAR).parquet(path)


def extend_stored_calendar(spark: SparkSession, path: str, start, end, staging: str) -> int:
    """Append the absent dates of ``[start, end]`` to the stored calendar at ``path``.

    The new rows are first written to ``staging`` (a fresh folder), so the
    append never reads the folder it writes.  Returns the number of dates added.
    """
    extend_calendar(read_calendar(spark, path), start, end).write.mode("overwrite").parquet(staging)
    fresh = read_calendar(spark, staging)
    added = fresh.count()
    if added:
        fresh.write.mode("append").parquet(path)
    return added


def register_calendar_function(spark: SparkSession, name: str = "calendar") -> None:
    """Register ``name(start DATE, end DATE)`` as a SQL table function."""
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(start_date DATE, end_date DATE)
        RETURNS TABLE (date DATE, day INT, month INT, year INT, day_name STRING,
                       month_name STRING, week_num INT, decade INT, quarter INT,
                       weekend STRING)
        RETURN
        SELECT d, dayofmonth(d), month(d), year(d), date_format(d, 'EEEE'),
               date_format(d, 'MMMM'),
               CAST((dayofyear(d) + 7 - dayofweek(d)) / 7 AS INT),
               least(CAST(dayofmonth(d) / 10 AS INT) + 1, 3),
               least(CAST(month(d) / 3 AS INT) + 1, 4),
               CASE WHEN dayofweek(d) IN (1, 7) THEN 'YES' ELSE 'NO' END
        FROM (SELECT explode(sequence(start_date, end_date)) AS d
              WHERE start_date <= end_date)
    """)
