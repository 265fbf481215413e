"""Sketch-based and fitted figures: distinct counts, heavy hitters, forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.calendar import month_start
from ratewise.functions.numeric import safe_divide

FORECAST_EPOCH = dt.date(2020, 1, 1)


def approx_series_per_month(fx_rates: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: HyperLogLog++ estimate of distinct codes, and exact row count.

    The sketch keeps a fixed-size register set per month, so the estimate
    costs the same whether a month holds a thousand rows or a billion.
    """
    return fx_rates.groupBy(month_start("date").alias("month")).agg(
        F.approx_count_distinct("country_id", rsd).cast("double").alias("series_estimate"),
        F.count(F.lit(1)).cast("bigint").alias("exact_rows"))


def heavy_hitters(fx_rates: DataFrame, support: float = 0.01,
                  key: str = "country_id") -> DataFrame:
    """Codes holding at least ``support`` of all rows, with their row counts.

    Counts come from a partially aggregated ``groupBy``: every map task sends
    one partial count per code it saw, so even a code holding a third of the
    table travels as a handful of numbers.  The result is exact, which is
    within any error an approximate answer would be allowed.
    """
    per_key = fx_rates.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = per_key.agg(F.sum("_n")).scalar()
    return per_key.where(F.col("_n") >= total * F.lit(support)).select(
        key, F.col("_n").cast("double").alias("rows_estimate"))


def forecast_next(rates: DataFrame, window: int = 30, min_points: int = 10,
                  key: str = "country_id") -> DataFrame:
    """Next-day forecast per key from a least-squares line over its latest rows.

    Only rows with a value count.  The ``window`` latest per key are kept
    with a rank window partitioned by key (one row per key and day), and the
    line is fitted with the built-in regression aggregates.
    """
    obs = rates.where(F.col("value").isNotNull())
    w = Window.partitionBy(key).orderBy(F.col("date").desc())
    latest = obs.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= window)
    t = F.datediff("date", F.lit(FORECAST_EPOCH)).cast("double")
    y = F.col("value").cast("double")
    fit = latest.groupBy(key).agg(
        F.regr_slope(y, t).alias("_b"), F.regr_intercept(y, t).alias("_a"),
        F.max("date").alias("_last"), F.count(F.lit(1)).alias("points"))
    nxt = F.date_add("_last", 1)
    return fit.where(F.col("points") >= min_points).select(
        key, nxt.alias("forecast_date"),
        (F.col("_a") + F.col("_b") * F.datediff(nxt, F.lit(FORECAST_EPOCH))).alias("forecast"),
        F.col("points").cast("int"))


def backtest_forecast(rates: DataFrame, window: int = 30, min_points: int = 10,
                      key: str = "country_id") -> DataFrame:
    """Per key, the past error of the straight-line forecast beside that of the last rate.

    Every observation with ``min_points`` earlier ones is forecast from the ``window``
    observations before it, by their least-squares line and by the latest of them.  An
    error is the sum of absolute misses over the sum of absolute values; null if that is 0.
    """
    obs = rates.where(F.col("value").isNotNull()).select(
        key, "date", "value", F.datediff("date", F.lit(FORECAST_EPOCH)).cast("double").alias("_t"))
    by_date = Window.partitionBy(key).orderBy("date")
    before = by_date.rowsBetween(-window, -1)
    y, t = F.col("value").cast("double"), F.col("_t")
    line = F.avg(y).over(before) + F.regr_slope(y, t).over(before) * (t - F.avg(t).over(before))
    missed = obs.select(
        key, "value", F.abs(line - y).alias("_line"), F.abs(F.lag("value").over(by_date) - F.col("value")).alias("_repeat"),
        F.count(F.lit(1)).over(before).alias("_points")).where(F.col("_points") >= min_points)
    total = F.sum(F.abs("value"))
    return missed.groupBy(key).agg(
        F.count(F.lit(1)).cast("bigint").alias("forecasts"),
        F.round(safe_divide(F.sum("_line"), total), 6).alias("line_error"),
        F.round(safe_divide(F.sum("_repeat"), total), 6).alias("repeat_error"))
