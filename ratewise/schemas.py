"""Explicit schemas for every table and document ratewise reads or writes."""

from pyspark.sql import types as T

RATE_VALUE = T.DecimalType(24, 12)

FX_RATES = T.StructType([
    T.StructField("country_id", T.StringType()),
    T.StructField("value", RATE_VALUE),
    T.StructField("date", T.DateType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

COVID_COUNTS = T.StructType([
    T.StructField("country_name", T.StringType()),
    T.StructField("confirmed", T.LongType()),
    T.StructField("deaths", T.LongType()),
    T.StructField("recovered", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

CURRENCY_DIM = T.StructType([
    T.StructField("cur_id", T.StringType()),
    T.StructField("country", T.StringType()),
])

RATE_DOCS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("feed_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

CASE_DOCS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("since", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

CALENDAR = T.StructType([
    T.StructField("date", T.DateType(), False),
    T.StructField("day", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("day_name", T.StringType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("week_num", T.IntegerType()),
    T.StructField("decade", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("weekend", T.StringType()),
])

TABLE_SCHEMAS = {
    "fx_rates": FX_RATES,
    "covid_counts": COVID_COUNTS,
    "currency_dim": CURRENCY_DIM,
    "rate_docs": RATE_DOCS,
    "case_docs": CASE_DOCS,
}
