"""Chart-ready series and gap filling.

A chart shows the latest ``days`` loaded dates.  They are found first, from the date
column alone, so the figures are worked out for those dates and not for the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.text import match_form
from ratewise.operators.enrich import active_cases


def latest_dates(df: DataFrame, days: int) -> DataFrame:
    """The ``days`` latest distinct dates of ``df`` (all, if fewer)."""
    return df.select("date").distinct().orderBy(F.col("date").desc()).limit(days)


def latest_rows(df: DataFrame, days: int) -> DataFrame:
    """The rows of the ``days`` latest distinct dates."""
    return df.where(F.col("date") >= latest_dates(df, days).agg(F.min("date")).scalar())


def average_series(rates: DataFrame, days: int = 30) -> DataFrame:
    """Mean of non-null values per date over the latest ``days`` dates."""
    v = F.col("value")
    per_day = latest_rows(rates, days).groupBy("date").agg(
        (F.sum(v).cast("double") / F.count(v)).alias("value"))
    return per_day.select("value", "date")


def count_series(rates: DataFrame, days: int = 30) -> DataFrame:
    """Rows per date over the latest ``days`` dates, null values included."""
    per_day = latest_rows(rates, days).groupBy("date").agg(F.count(F.lit(1)).cast("bigint").alias("value"))
    return per_day.select("value", "date")


def code_equals(column: str, code: str) -> F.Column:
    """Code equality ignoring case and trailing spaces."""
    return F.lower(F.rtrim(F.col(column))) == F.lit(code.rstrip(" ").lower())


def currency_series(rates: DataFrame, code: str, days: int = 30) -> DataFrame:
    """One code's rows on its ``days`` latest dates."""
    rows = rates.where(code_equals("country_id", code))
    return rows.join(latest_dates(rows, days), "date").select("value", "date")


def country_case_series(counts: DataFrame, country: str, days: int = 30) -> DataFrame:
    """One country's active case counts on its ``days`` latest dates."""
    from ratewise.functions.text import python_match_form
    rows = counts.where(match_form("country_name") == F.lit(python_match_form(country)))
    return rows.join(latest_dates(rows, days), "date").select(
        active_cases().cast("bigint").alias("value"), "date")


def forward_fill(rates: DataFrame, key: str = "country_id") -> DataFrame:
    """Every day of each key's span, carrying the last non-null value forward."""
    spans = rates.groupBy(key).agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    days = spans.select(key, F.explode(F.sequence("_lo", "_hi")).alias("date"))
    obs = rates.select(key, "date", F.col("value").alias("_v"))
    grid = days.join(obs, [key, "date"], "left")
    w = (Window.partitionBy(key).orderBy("date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return grid.select(
        key, "date",
        F.last("_v", ignorenulls=True).over(w).alias("value"),
        F.col("_v").isNull().alias("filled"))


def new_per_day(counts: DataFrame, key: str = "country_name") -> DataFrame:
    """Day-over-day differences of cumulative confirmed cases and deaths."""
    w = Window.partitionBy(key).orderBy("date")
    return counts.select(
        key, "date",
        (F.col("confirmed") - F.lag("confirmed").over(w)).cast("bigint").alias("new_confirmed"),
        (F.col("deaths") - F.lag("deaths").over(w)).cast("bigint").alias("new_deaths"))


def confirmed_per_country(counts: DataFrame) -> DataFrame:
    """One confirmed count per match form and day: the greatest of its spellings; days without one are left out."""
    return (counts.where(F.col("confirmed").isNotNull()).groupBy(match_form("country_name").alias("match_form"), "date")
            .agg(F.max("confirmed").alias("confirmed")))
