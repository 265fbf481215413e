"""Named report views, templated SQL and the chart entry point.

``register_report_views`` registers, as temporary views, the facts as loaded
(``fx_rates``, ``covid_counts``) and reduced to current rows (``rates``, ``cases``), the
dimension (``currencies``), the report ``calendar`` and the three report
views (``weekly_fluctuation``, ``daily_fluctuation``,
``rates_with_active_cases``).  ``calendar(from, to)`` is a table function for any other
range of dates.  Views are unmaterialised: each query that
names one is planned by Catalyst together with the view's definition, so
filters on a view still reach the Parquet scan.

``templated_sql`` runs SQL text with bound parameters: values as ``:name``
markers and table names through ``IDENTIFIER(:table)``, never pasted into
the text.

``chart_series`` is the chart entry point: no argument or ``average`` gives the
average series, ``count`` the count series, any other single word one code's
series, and anything longer is run as SQL over the views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import enrich, fluctuation, series
from ratewise.operators.current import current_counts, current_rates
from ratewise.plans.calendar import build_calendar, register_calendar_function

REPORT_VIEWS = ("weekly_fluctuation", "daily_fluctuation", "rates_with_active_cases")


def register_report_views(spark: SparkSession, fx_rates: DataFrame, currency_dim: DataFrame,
                          covid_counts: DataFrame) -> list[str]:
    """Register fact, dimension and report views; returns their names."""
    rates = current_rates(fx_rates)
    counts = current_counts(covid_counts)
    views = {
        "fx_rates": fx_rates,
        "covid_counts": covid_counts,
        "rates": rates,
        "cases": counts,
        "currencies": currency_dim,
        "calendar": build_calendar(spark),
        "weekly_fluctuation": fluctuation.weekly_fluctuation(rates),
        "daily_fluctuation": fluctuation.daily_fluctuation(rates),
        "rates_with_active_cases": enrich.rates_with_active_cases(rates, currency_dim, counts),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    register_calendar_function(spark)
    return list(views)


def view_row_counts(spark: SparkSession, names) -> DataFrame:
    """One row per view with its row count, computed in one job per view."""
    parts = [spark.table(n).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(n).alias("view_name"), "rows") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def templated_sql(spark: SparkSession, text: str, **params) -> DataFrame:
    """Run ``text`` with named parameters bound, e.g. ``IDENTIFIER(:table)`` and ``:days``."""
    return spark.sql(text, args=params)


# The default templated report: per day over the latest days of a table,
# the row count and, with option 'average', the mean value.
LATEST_DAYS_SQL = """
SELECT date, count(*) AS rows,
       CASE WHEN :option = 'average' THEN avg(CAST(value AS DOUBLE)) END AS mean_value
FROM IDENTIFIER(:table)
WHERE date > (SELECT max(date) FROM IDENTIFIER(:table)) - make_interval(0, 0, 0, :days)
GROUP BY date
"""


# What was loaded for each calendar day; days without rows count 0.
CALENDAR_LOAD_SQL = """
SELECT c.*, coalesce(r.n, 0) AS rate_rows, coalesce(r.codes, 0) AS rate_codes,
       coalesce(k.n, 0) AS case_rows, coalesce(k.countries, 0) AS case_countries
FROM calendar c
LEFT JOIN (SELECT date, sum(n) AS n, count(*) AS codes
           FROM (SELECT date, country_id, count(*) AS n FROM fx_rates GROUP BY date, country_id)
           GROUP BY date) r ON r.date = c.date
LEFT JOIN (SELECT date, sum(n) AS n, count(*) AS countries
           FROM (SELECT date, country_name, count(*) AS n FROM covid_counts GROUP BY date, country_name)
           GROUP BY date) k ON k.date = c.date
"""


def chart_series(spark: SparkSession, rates: DataFrame, argument: str | None = None,
                 days: int = 30) -> DataFrame:
    """Chart data (value, date) chosen by one argument, as the chart command takes it."""
    if argument is None or argument == "average":
        return series.average_series(rates, days)
    if argument == "count":
        return series.count_series(rates, days)
    if len(argument.split()) == 1:  # no SQL query is a single word
        return series.currency_series(rates, argument.strip(), days)
    return spark.sql(argument)
