"""Fluctuation rankings of keyed daily series.

Weekly fluctuation: per key and Sunday-based week number, ``(max - min) /
mean`` of the non-null values, unrounded; null when there are none or the mean
is 0.  Dense-ranked ascending within the week (nulls first), so place 1 is the
steadiest.  By default the years are merged (week 10 of every year is one
group); ``by_year=True`` keeps them apart.

Daily fluctuation: ``p`` is the key's previous observation, however far back,
rounded to 5 places; ``raw = |(p - v) / (v + p) / 2|``, null when either side
is null or the sum is 0.  Only the previous value is rounded, so a small
unchanged rate can score above 0.  The coefficient is shown to 6 places but
ranked within each date on the unrounded value.  Differences and sums stay
exact decimals; only the final division is floating point.

Both rankings first aggregate or reduce to one row per key and period, so the
rank windows partition by week or date over at most one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.calendar import week_of_year
from ratewise.functions.numeric import safe_divide


def spread_over_mean(value: str = "value"):
    """(max - min) / mean of the non-null values; the mean is sum / count in double."""
    v = F.col(value)
    return safe_divide(F.max(v) - F.min(v), F.sum(v).cast("double") / F.count(v))


def weekly_fluctuation(series: DataFrame, key: str = "country_id", value: str = "value",
                       by_year: bool = False) -> DataFrame:
    """Rank keys by weekly spread over mean; see the module docstring."""
    groups = [key, "week_num"]
    df = series.withColumn("week_num", week_of_year("date"))
    if by_year:
        df = df.withColumn("year", F.year("date"))
        groups = [key, "year", "week_num"]
    agg = df.groupBy(*groups).agg(spread_over_mean(value).alias("delta_coef"))
    if by_year:
        return rank_weeks(agg, ["year", "week_num"]).select(key, "year", "week_num", "delta_coef", "place")
    return rank_weeks(agg).select(key, "delta_coef", "week_num", "place")


def rank_weeks(coefficients: DataFrame, weeks: tuple[str, ...] | list[str] = ("week_num",)) -> DataFrame:
    """Add ``place``: the dense rank of ``delta_coef`` within each week, nulls first."""
    w = Window.partitionBy(*weeks).orderBy(F.col("delta_coef").asc_nulls_first())
    return coefficients.withColumn("place", F.dense_rank().over(w).cast("int"))


def daily_change(previous: Column, value: Column) -> Column:
    """The unrounded change between two observations; see the module docstring."""
    return F.abs(safe_divide(previous - value, value + previous) / 2)


def with_daily_change(series: DataFrame, key: str = "country_id", value: str = "value",
                      round_previous: int | None = 5) -> DataFrame:
    """Add ``raw``: the unrounded daily change against the previous observation.

    The lag window partitions by key over current rows, i.e. at most one row
    per key and day, so no partition grows with the number of loads.
    """
    w = Window.partitionBy(key).orderBy("date")
    prev = F.lag(value).over(w)
    if round_previous is not None:
        prev = F.round(prev, round_previous)
    df = series.withColumn("_p", prev)
    return df.withColumn("raw", daily_change(F.col("_p"), F.col(value))).drop("_p")


def daily_fluctuation(series: DataFrame, key: str = "country_id", value: str = "value",
                      round_previous: int | None = 5) -> DataFrame:
    """Rank keys each day by the change from their previous observation."""
    return rank_days(with_daily_change(series, key, value, round_previous), key)


def rank_days(changes: DataFrame, key: str = "country_id") -> DataFrame:
    """Round the ``raw`` changes for display and add their dense rank within each date, nulls first."""
    w = Window.partitionBy("date").orderBy(F.col("raw").asc_nulls_first())
    return changes.select(
        key,
        F.round("raw", 6).alias("delta_coef"),
        "date",
        F.dense_rank().over(w).cast("int").alias("place"),
    )


def daily_top_movers(series: DataFrame, top: int = 3, key: str = "country_id",
                     value: str = "value") -> DataFrame:
    """Per date, keys whose change is among the ``top`` largest dense ranks."""
    df = with_daily_change(series, key, value).where(F.col("raw").isNotNull())
    w = Window.partitionBy("date").orderBy(F.col("raw").desc())
    ranked = df.withColumn("rank", F.dense_rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select(
        "date", key, F.round("raw", 6).alias("delta_coef"), "rank")


def weekend_vs_weekday(series: DataFrame, key: str = "country_id",
                       value: str = "value") -> DataFrame:
    """Mean daily change per key on weekend days against weekdays."""
    df = with_daily_change(series, key, value)
    weekend = F.dayofweek("date").isin(1, 7)
    raw = F.col("raw")
    return df.groupBy(key).agg(
        F.avg(F.when(~weekend, raw)).alias("weekday_mean"),
        F.avg(F.when(weekend, raw)).alias("weekend_mean"),
        F.count(F.when(~weekend, raw)).alias("weekday_rows"),
        F.count(F.when(weekend, raw)).alias("weekend_rows"),
    )


def coefficient_percentiles(series: DataFrame, accuracy: int = 10000,
                            key: str = "country_id", value: str = "value") -> DataFrame:
    """Per date: count of non-null daily changes with approximate p50 and p90.

    ``percentile_approx`` keeps a bounded sketch per group, so the result does
    not need all of a date's values in memory; with the default accuracy the
    rank error is at most n / 10000.
    """
    df = with_daily_change(series, key, value).where(F.col("raw").isNotNull())
    pct = F.percentile_approx("raw", [0.5, 0.9], accuracy)
    out = df.groupBy("date").agg(F.count("raw").alias("n"), pct.alias("_q"))
    return out.select("date", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
