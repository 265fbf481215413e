"""Load-quality checks over fact tables.

Each check first reduces the facts to one row per date (or per key and
date) with a partially aggregated ``groupBy``; the calendar joins and the
trailing windows then run over those small daily rows, never over raw facts.
Figures that depend on today take an explicit ``as_of`` date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.calendar import month_start
from ratewise.functions.numeric import safe_divide

MICROS_PER_DAY = 86_400_000_000


def _date_lit(d) -> F.Column:
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)


def daily_counts(facts: DataFrame, date: str = "date") -> DataFrame:
    """Rows per date, every row and duplicate included."""
    return facts.groupBy(date).agg(F.count(F.lit(1)).alias("rows"))


def missing_dates(facts: DataFrame, calendar: DataFrame, as_of) -> DataFrame:
    """Calendar dates from the first fact date up to ``as_of`` (excluded) with no fact row.

    An empty fact table has no first date, so the result is empty; dates past
    the calendar's end are not seen (extend the calendar first).
    """
    loaded = facts.select("date").distinct()
    first = facts.agg(F.min("date")).scalar()
    window = calendar.select("date").where(
        (F.col("date") >= first) & (F.col("date") < _date_lit(as_of)))
    return window.join(loaded, "date", "left_anti")


def load_health(facts: DataFrame, as_of, recent: int = 30, tolerance: float = 0.1) -> DataFrame:
    """One row: volume and day-count verdicts of a fact table.

    ``rows_cnt`` is 'OK' when total rows / elapsed days lies within
    ``tolerance`` of the mean daily count of the ``recent`` latest loaded
    dates; ``days_cnt`` is 'OK' when every day since the first is loaded.
    Null figures (an empty table, or no elapsed day) give 'WARNING'.
    """
    daily = daily_counts(facts)
    recent_mean = (daily.orderBy(F.col("date").desc()).limit(recent)
                   .agg(F.avg(F.col("rows").cast("double"))).scalar())
    summary = daily.agg(
        F.sum("rows").cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_dates"),
        F.min("date").alias("_first"))
    summary = summary.withColumn("elapsed", F.datediff(_date_lit(as_of), "_first").cast("int"))
    summary = summary.withColumn("recent_mean", recent_mean)
    per_day = safe_divide(F.col("total_rows"), F.col("elapsed"))
    rows_ok = per_day.between(F.col("recent_mean") * (1 - tolerance),
                              F.col("recent_mean") * (1 + tolerance))
    days_ok = F.col("distinct_dates") == F.col("elapsed")
    return summary.select(
        F.when(F.col("distinct_dates") > 0, F.col("total_rows")).alias("total_rows"),
        F.when(F.col("distinct_dates") > 0, F.col("distinct_dates")).alias("distinct_dates"),
        "elapsed", "recent_mean",
        verdict(rows_ok).alias("rows_cnt"), verdict(days_ok).alias("days_cnt"))


def verdict(ok: F.Column) -> F.Column:
    """'OK' when the condition holds; 'WARNING' when it fails or is null."""
    return F.when(ok, F.lit("OK")).otherwise(F.lit("WARNING"))


def fact_health_line(fact_name: str, facts: DataFrame, calendar: DataFrame, as_of,
                     recent: int = 30, tolerance: float = 0.1) -> DataFrame:
    """One monitoring line: missing-day count, verdicts and last loaded date."""
    missing = missing_dates(facts, calendar, as_of).agg(F.count(F.lit(1))).scalar()
    last = facts.agg(F.max("date")).scalar()
    health = load_health(facts, as_of, recent, tolerance)
    return health.select(
        F.lit(fact_name).alias("fact"),
        F.coalesce(health["total_rows"], F.lit(0)).cast("bigint").alias("rows"),
        missing.cast("bigint").alias("missing_dates"),
        "rows_cnt", "days_cnt", last.alias("last_date"))


def missing_dates_per_key(facts: DataFrame, key: str = "country_id") -> DataFrame:
    """Per key, the days inside its own first-to-last span with no row at all."""
    present = facts.select(key, "date").distinct()
    spans = facts.groupBy(key).agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    days = spans.select(key, F.explode(F.sequence("_lo", "_hi")).alias("date"))
    return days.join(present, [key, "date"], "left_anti")


def revision_audit(fx_rates: DataFrame) -> DataFrame:
    """(code, day) pairs loaded with two or more distinct non-null values."""
    g = fx_rates.groupBy("country_id", "date").agg(
        F.count(F.lit(1)).alias("loads"),
        F.count_distinct("value").alias("distinct_values"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded"))
    return g.where(F.col("distinct_values") >= 2).select(
        "country_id", "date", F.col("loads").cast("bigint"),
        F.col("distinct_values").cast("bigint"), "min_value", "max_value",
        "first_loaded", "last_loaded")


def duplicate_load_audit(facts: DataFrame, run: str = "run_id") -> DataFrame:
    """Runs that appended identical rows more than once (nulls equal)."""
    copies = facts.groupBy(*facts.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_run = copies.groupBy(run).agg(
        F.sum(F.col("_n") - 1).cast("bigint").alias("duplicate_rows"),
        F.sum("_n").cast("bigint").alias("rows"))
    return per_run.where(F.col("duplicate_rows") > 0)


def utc_date(ts: str) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(F.col(ts))
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def late_load_report(fx_rates: DataFrame, max_delay_days: int = 7) -> DataFrame:
    """Per month: rows loaded more than ``max_delay_days`` after their date."""
    delay = F.datediff(utc_date("loaded_at"), F.col("date"))
    late = fx_rates.select(month_start("date").alias("month"), delay.alias("delay")).where(
        F.col("delay") > max_delay_days)
    return late.groupBy("month").agg(F.count(F.lit(1)).cast("bigint").alias("late_rows"),
                                     F.max("delay").cast("int").alias("max_delay"))


def volume_anomalies(facts: DataFrame, trailing: int = 30, tolerance: float = 0.1) -> DataFrame:
    """Dates whose row count departs from the mean of the preceding loaded dates.

    The trailing window runs over one row per loaded date (a few hundred per
    year of data), so its single ordered partition stays small at any scale.
    """
    daily = daily_counts(facts)
    w = Window.orderBy("date").rowsBetween(-trailing, -1)
    scored = (daily.withColumn("trailing_mean", F.avg(F.col("rows").cast("double")).over(w))
                   .withColumn("_prior", F.count(F.lit(1)).over(w)))
    lo = F.col("trailing_mean") * (1 - tolerance)
    hi = F.col("trailing_mean") * (1 + tolerance)
    return scored.where((F.col("_prior") >= trailing) & ~F.col("rows").between(lo, hi)).select(
        "date", F.col("rows").cast("bigint"), "trailing_mean")


def dates_outside_calendar(fact_name: str, facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fact dates absent from the calendar, with their row counts."""
    daily = daily_counts(facts)
    return daily.join(calendar.select("date"), "date", "left_anti").select(
        F.lit(fact_name).alias("fact"), "date", F.col("rows").cast("bigint"))
