"""Small hand-made inputs whose expected results are worked out by hand."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

D = dt.date

RATES = [
    ("BTC", "0.000114", D(2020, 3, 5)), ("GBP", "0.8", D(2020, 3, 5)),
    ("KRW", "1000", D(2020, 3, 5)), ("USD", "1", D(2020, 3, 5)), ("ZZZ", "0", D(2020, 3, 5)),
    ("ZZZ", "0", D(2020, 3, 6)), ("USD", "1", D(2020, 3, 6)), ("BTC", "0.000114", D(2020, 3, 6)),
    ("GBP", "0.88", D(2020, 3, 6)), ("KRW", "1250", D(2020, 3, 6)),
    ("USD", "1", D(2020, 3, 8)), ("GBP", "0.8", D(2020, 3, 8)),
]

RATE_SCHEMA = T.StructType([
    T.StructField("country_id", T.StringType()),
    T.StructField("value", T.DecimalType(24, 12)),
    T.StructField("date", T.DateType()),
])

CURRENCIES = [("USD", "United States"), ("GBP", "United Kingdom"), ("KRW", "South Korea"),
              ("KRW", "South Korea"), ("CLP", "Chile")]

CASES = [
    ("United States", 100, 5, 10, D(2020, 3, 5)), ("united kingdom", 50, 2, 8, D(2020, 3, 5)),
    ("United Kingdom", 60, 3, None, D(2020, 3, 6)), ("South Korea", 200, 10, 20, D(2020, 3, 5)),
    ("South Korea", 10, 5, 20, D(2020, 3, 6)), ("France", 70, 1, 4, D(2020, 3, 5)),
]

CASE_SCHEMA = T.StructType([
    T.StructField("country_name", T.StringType()),
    T.StructField("confirmed", T.LongType()),
    T.StructField("deaths", T.LongType()),
    T.StructField("recovered", T.LongType()),
    T.StructField("date", T.DateType()),
])


def rates_df(spark, rows=RATES):
    return spark.createDataFrame([(c, Decimal(v), d) for c, v, d in rows], RATE_SCHEMA)


def fact_rows(spark, rows=RATES):
    """The rates as raw facts, each loaded once by its own run."""
    from ratewise.schemas import FX_RATES
    return spark.createDataFrame(
        [(c, Decimal(v), d, i, dt.datetime(2020, 3, 10, 0, 0, i)) for i, (c, v, d) in enumerate(rows)],
        FX_RATES)


def currencies_df(spark):
    from ratewise.schemas import CURRENCY_DIM
    return spark.createDataFrame(CURRENCIES, CURRENCY_DIM)


def cases_df(spark):
    return spark.createDataFrame(CASES, CASE_SCHEMA)
