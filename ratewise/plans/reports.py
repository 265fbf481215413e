"""Report jobs: each takes a session and the folder holding the tables.

These read the fact and dimension tables with explicit schemas, reduce the
facts to current rows, and return the report as a lazy DataFrame; the caller
decides whether to collect, write or show it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import (clustering, dimension, enrich, estimates, fluctuation, history, latest,
                                levels, linking, quality, series, thinning)
from ratewise.operators.current import current_counts, current_rates
from ratewise.plans.audit import landed_rate_problems
from ratewise.plans.calendar import build_calendar
from ratewise.plans.gaps import SEVEN_DAY_CASES_SQL, register_gap_filling
from ratewise.session import prepare_session
from ratewise.sources.tables import read_table

HEALTH_AS_OF = dt.date(2023, 1, 1)


def _rates(spark: SparkSession, tables: str) -> DataFrame:
    prepare_session(spark)
    return current_rates(read_table(spark, tables, "fx_rates"))


def _counts(spark: SparkSession, tables: str) -> DataFrame:
    prepare_session(spark)
    return current_counts(read_table(spark, tables, "covid_counts"))


def _as_view(report: DataFrame, name: str) -> DataFrame:
    """Leave the report behind as a named view for SQL users."""
    report.createOrReplaceTempView(name)
    return report


def weekly_fluctuation_report(spark: SparkSession, tables: str) -> DataFrame:
    """Currencies ranked by weekly spread over mean, years merged."""
    return _as_view(fluctuation.weekly_fluctuation(_rates(spark, tables)), "weekly_fluctuation")


def weekly_fluctuation_by_year_report(spark: SparkSession, tables: str) -> DataFrame:
    """Currencies ranked by weekly spread over mean within each year and week."""
    return fluctuation.weekly_fluctuation(_rates(spark, tables), by_year=True)


def daily_fluctuation_report(spark: SparkSession, tables: str) -> DataFrame:
    """Currencies ranked each day by the change from their previous observation."""
    return _as_view(fluctuation.daily_fluctuation(_rates(spark, tables)), "daily_fluctuation")


def daily_top_movers_report(spark: SparkSession, tables: str, top: int = 3) -> DataFrame:
    """Each day, the codes whose change from their previous observation ranks among the largest."""
    return fluctuation.daily_top_movers(_rates(spark, tables), top)


def weekend_vs_weekday_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per code, the mean daily change on weekend days beside that on weekdays."""
    return fluctuation.weekend_vs_weekday(_rates(spark, tables))


def coefficient_percentiles_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per day, the approximate median and 90th percentile of the daily change across codes."""
    return fluctuation.coefficient_percentiles(_rates(spark, tables))


def rates_with_active_cases_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every current rate with its country's active cases on the same day."""
    dim = read_table(spark, tables, "currency_dim")
    return _as_view(enrich.rates_with_active_cases(_rates(spark, tables), dim, _counts(spark, tables)),
                    "rates_with_active_cases")


def rate_case_correlation_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per code, how closely its rate follows its country's active case count."""
    dim = read_table(spark, tables, "currency_dim")
    enriched = enrich.rates_with_active_cases(_rates(spark, tables), dim, _counts(spark, tables))
    return enrich.rate_case_correlation(enriched)


def weekly_rate_case_lag_report(spark: SparkSession, tables: str, max_lag: int = 4) -> DataFrame:
    """Per code, whether its weekly rate moves follow earlier changes in its country's cases."""
    rates = _rates(spark, tables)
    dim = read_table(spark, tables, "currency_dim")
    enriched = enrich.rates_with_active_cases(rates, dim, _counts(spark, tables))
    return enrich.rate_case_lag_correlation(rates, enriched, max_lag)


def case_peak_report(spark: SparkSession, tables: str, days: int = 30) -> DataFrame:
    """Per code, how its rate moved before and after its country's highest active case count."""
    rates = _rates(spark, tables)
    dim = read_table(spark, tables, "currency_dim")
    enriched = enrich.rates_with_active_cases(rates, dim, _counts(spark, tables))
    return enrich.rates_around_case_peak(rates, enriched, days)


def weekly_active_cases_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per code, year and week: weekly fluctuation beside the mean active cases of its country."""
    rates = _rates(spark, tables)
    dim = read_table(spark, tables, "currency_dim")
    enriched = enrich.rates_with_active_cases(rates, dim, _counts(spark, tables))
    return enrich.weekly_active_cases(rates, enriched)


def steadiest_currency_report(spark: SparkSession, tables: str) -> DataFrame:
    """For each week number, the codes with the least weekly fluctuation and their countries."""
    weekly = fluctuation.weekly_fluctuation(_rates(spark, tables))
    return enrich.steadiest_per_week(weekly, read_table(spark, tables, "currency_dim"))


def rates_calendar_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every current rate with its calendar attributes: day name, week, third, quarter, weekend."""
    return enrich.with_calendar_attributes(_rates(spark, tables))


def monthly_rate_summary_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per code and month: min, max, mean, first, last and observation count."""
    rates = _rates(spark, tables).withColumn("month", F.trunc("date", "month"))
    v = F.col("value")
    return rates.groupBy("country_id", "month").agg(
        F.min(v).alias("min_value"), F.max(v).alias("max_value"),
        (F.sum(v).cast("double") / F.count(v)).alias("avg_value"),
        F.min(F.struct("date", "value"))["value"].alias("first_value"),
        F.max(F.struct("date", "value"))["value"].alias("last_value"),
        F.count(F.lit(1)).cast("bigint").alias("observations"))


def weekly_case_fluctuation_report(spark: SparkSession, tables: str) -> DataFrame:
    """Countries ranked by the weekly spread over mean of confirmed cases."""
    return fluctuation.weekly_fluctuation(_counts(spark, tables), key="country_name",
                                          value="confirmed")


def daily_case_fluctuation_report(spark: SparkSession, tables: str) -> DataFrame:
    """Countries ranked each day by the change of confirmed cases from their previous report."""
    return fluctuation.daily_fluctuation(_counts(spark, tables), key="country_name",
                                         value="confirmed", round_previous=None)


def cases_new_per_day_report(spark: SparkSession, tables: str) -> DataFrame:
    """Daily new confirmed cases and deaths per country from the cumulative counts."""
    return series.new_per_day(_counts(spark, tables))


def backfill_codes_report(spark: SparkSession, tables: str) -> DataFrame:
    """Fact codes the dimension lacks, each as a new row with a null country."""
    prepare_session(spark)
    return dimension.backfill_codes(read_table(spark, tables, "currency_dim"),
                                    read_table(spark, tables, "fx_rates"))


def backfill_countries_report(spark: SparkSession, tables: str) -> DataFrame:
    """Case countries the dimension lacks, each as a new row with a null code."""
    prepare_session(spark)
    return dimension.backfill_countries(read_table(spark, tables, "currency_dim"),
                                        read_table(spark, tables, "covid_counts"))


def dimension_conflicts_report(spark: SparkSession, tables: str) -> DataFrame:
    """Codes tied to several countries and countries tied to several codes in the dimension."""
    prepare_session(spark)
    return dimension.dimension_conflicts(read_table(spark, tables, "currency_dim"))


def unmapped_series_report(spark: SparkSession, tables: str) -> DataFrame:
    """Fact codes no dimension row maps to a country, with their row count and date range."""
    prepare_session(spark)
    return dimension.unmapped_series(read_table(spark, tables, "fx_rates"),
                                     read_table(spark, tables, "currency_dim"))


def case_name_variants_report(spark: SparkSession, tables: str) -> DataFrame:
    """Country spellings in the case facts that differ only by case, accents or trailing spaces."""
    prepare_session(spark)
    return dimension.name_variants(read_table(spark, tables, "covid_counts"))


def missing_dates_report(spark: SparkSession, tables: str, as_of=HEALTH_AS_OF) -> DataFrame:
    """Report-calendar days since the first rate with no rate loaded."""
    prepare_session(spark)
    return quality.missing_dates(read_table(spark, tables, "fx_rates"), build_calendar(spark), as_of)


def case_missing_dates_report(spark: SparkSession, tables: str, as_of=HEALTH_AS_OF) -> DataFrame:
    """Report-calendar days since the first case count with no count loaded."""
    prepare_session(spark)
    return quality.missing_dates(read_table(spark, tables, "covid_counts"),
                                 build_calendar(spark), as_of)


def load_health_report(spark: SparkSession, tables: str, as_of=HEALTH_AS_OF) -> DataFrame:
    """One row of volume and day-count verdicts for the rate loads."""
    prepare_session(spark)
    return quality.load_health(read_table(spark, tables, "fx_rates"), as_of)


def case_load_health_report(spark: SparkSession, tables: str, as_of=HEALTH_AS_OF) -> DataFrame:
    """One row of volume and day-count verdicts for the case loads."""
    prepare_session(spark)
    return quality.load_health(read_table(spark, tables, "covid_counts"), as_of)


def missing_dates_per_code_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per code, the days inside its own first-to-last span without a rate row."""
    prepare_session(spark)
    return quality.missing_dates_per_key(read_table(spark, tables, "fx_rates"))


def revision_audit_report(spark: SparkSession, tables: str) -> DataFrame:
    """Code and day pairs loaded with different values by different loads."""
    prepare_session(spark)
    return quality.revision_audit(read_table(spark, tables, "fx_rates"))


def duplicate_load_audit_report(spark: SparkSession, tables: str) -> DataFrame:
    """Load runs that appended identical rows more than once."""
    prepare_session(spark)
    return quality.duplicate_load_audit(read_table(spark, tables, "fx_rates"))


def late_load_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per month, rate rows loaded more than a week after their date, and the longest delay."""
    prepare_session(spark)
    return quality.late_load_report(read_table(spark, tables, "fx_rates"))


def volume_anomaly_report(spark: SparkSession, tables: str) -> DataFrame:
    """Days whose loaded rate volume departs more than 10% from the 30 loaded days before."""
    prepare_session(spark)
    return quality.volume_anomalies(read_table(spark, tables, "fx_rates"))


def dates_outside_calendar_report(spark: SparkSession, tables: str) -> DataFrame:
    """Fact dates of either fact table that the report calendar does not cover."""
    prepare_session(spark)
    cal = build_calendar(spark)
    return quality.dates_outside_calendar("fx_rates", read_table(spark, tables, "fx_rates"), cal) \
        .unionByName(quality.dates_outside_calendar(
            "covid_counts", read_table(spark, tables, "covid_counts"), cal))


def average_series_report(spark: SparkSession, tables: str, days: int = 30) -> DataFrame:
    """Chart data: the mean rate per day over the latest loaded days."""
    return series.average_series(_rates(spark, tables), days)


def count_series_report(spark: SparkSession, tables: str, days: int = 30) -> DataFrame:
    """Chart data: the number of rates per day over the latest loaded days."""
    return series.count_series(_rates(spark, tables), days)


def currency_series_report(spark: SparkSession, tables: str, code: str = "QRX",
                           days: int = 30) -> DataFrame:
    """Chart data for one code: its rates on its latest days."""
    return series.currency_series(_rates(spark, tables), code, days)


def country_case_series_report(spark: SparkSession, tables: str, country: str = "Varnessé",
                               days: int = 30) -> DataFrame:
    """Chart data for one country: active cases on its latest reported days."""
    return series.country_case_series(_counts(spark, tables), country, days)


def forward_fill_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every day of each code's span, carrying its last known rate forward."""
    return series.forward_fill(_rates(spark, tables))


def approx_series_per_month_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per month, a HyperLogLog estimate of distinct reporting codes, beside the exact row count."""
    prepare_session(spark)
    return estimates.approx_series_per_month(read_table(spark, tables, "fx_rates"))


def heavy_hitter_report(spark: SparkSession, tables: str, support: float = 0.01) -> DataFrame:
    """Codes holding at least the given share of all rate rows, with their row counts."""
    prepare_session(spark)
    return estimates.heavy_hitters(read_table(spark, tables, "fx_rates"), support)


def forecast_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per code, the next day's rate from a least-squares line through its latest observations."""
    return estimates.forecast_next(_rates(spark, tables))


def forecast_backtest_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per code, whether the straight-line forecast was closer than repeating the last rate."""
    return estimates.backtest_forecast(_rates(spark, tables))


def rate_versions_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every value that a rate ever had and how long it stood, to reproduce past reports."""
    prepare_session(spark)
    return history.rate_versions(read_table(spark, tables, "fx_rates"))


def rebased_rates_report(spark: SparkSession, tables: str, base: str = "QRX") -> DataFrame:
    """Every current rate quoted against a currency of the caller's choice."""
    return history.rebase_rates(_rates(spark, tables), base)


def landed_rate_audit_report(spark: SparkSession, tables: str) -> DataFrame:
    """Landed rates that never reached the facts, or stand there with another value."""
    prepare_session(spark)
    return landed_rate_problems(read_table(spark, tables, "rate_docs"), read_table(spark, tables, "fx_rates"))


def cluster_movement_report(spark: SparkSession, tables: str, k: int = 8) -> DataFrame:
    """A k-means cluster per code; codes in one cluster move alike week to week."""
    return clustering.cluster_movement(_rates(spark, tables), k)


def linked_names_report(spark: SparkSession, tables: str) -> DataFrame:
    """For every case country that the dimension lacks, the country it most likely misspells."""
    prepare_session(spark)
    return linking.link_names(read_table(spark, tables, "covid_counts"), read_table(spark, tables, "currency_dim"))


def latest_cases_report(spark: SparkSession, tables: str, max_age: int = 7) -> DataFrame:
    """Every current rate with its country's latest active case count, up to a week old."""
    return latest.rates_with_latest_cases(_rates(spark, tables), read_table(spark, tables, "currency_dim"),
                                          _counts(spark, tables), max_age)


def level_shift_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per code, the lasting levels of its rate and when each began."""
    return levels.level_shifts(_rates(spark, tables))


def full_history_report(spark: SparkSession, tables: str, most: int = 200) -> DataFrame:
    """Chart data: each code's whole history in at most 200 points that keep the line's shape."""
    return thinning.thin_series(_rates(spark, tables), most)


def seven_day_cases_report(spark: SparkSession, tables: str) -> DataFrame:
    """New confirmed cases of the last seven days per country and calendar day, gaps bridged in SQL."""
    register_gap_filling(spark)
    per_day = series.confirmed_per_country(_counts(spark, tables))
    per_day.createOrReplaceTempView("confirmed_per_country")
    return spark.sql(SEVEN_DAY_CASES_SQL)
