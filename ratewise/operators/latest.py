"""The latest earlier report within a maximum age.

Every report is spread over the days it can serve and each key and day keeps its latest, so
an ordinary join on key and day finds it.  A key with very many rows is split by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.text import match_form
from ratewise.operators.enrich import active_cases


def served_days(reports: DataFrame, keys: list[str], value: str, max_age: int) -> DataFrame:
    """Rows ``(*keys, date, reported_on, value)``: what was last reported up to ``max_age`` days before.

    Of several reports of one day the greatest value counts.  Null values are no reports.
    """
    known = reports.where(F.col(value).isNotNull()).groupBy(*keys, "date").agg(F.max(value).alias(value))
    return _latest(known.withColumnRenamed("date", "reported_on").select(
        *keys, "reported_on", value, F.explode(F.sequence("reported_on", F.date_add("reported_on", max_age))).alias("date")),
        [*keys, "date"], value)


def _latest(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    best = rows.groupBy(*keys).agg(F.max(F.struct("reported_on", value)).alias("_best"))
    return best.select(*keys, F.col("_best.reported_on").alias("reported_on"), F.col("_best")[value].alias(value))


def rates_with_latest_cases(rates: DataFrame, currency_dim: DataFrame, counts: DataFrame,
                            max_age: int = 7) -> DataFrame:
    """Every rate once, with the latest active cases of its currency's countries up to ``max_age`` days old."""
    reports = counts.select(match_form("country_name").alias("_country"), "date",
                            active_cases().cast("bigint").alias("active_cases"))
    served = served_days(reports, ["_country"], "active_cases", max_age)
    countries = currency_dim.select(match_form("cur_id").alias("_code"), match_form("country").alias("_country")).distinct()
    by_code = _latest(served.join(countries, "_country"), ["_code", "date"], "active_cases")
    return (rates.withColumn("_code", match_form("country_id")).join(by_code, ["_code", "date"], "left")
            .select("country_id", "date", "value", "active_cases", "reported_on"))
