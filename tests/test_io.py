"""Staged CSV, relational round trip, request URLs and the calendar SQL function."""

import datetime as dt
import os
import urllib.parse
import json
from decimal import Decimal

from ratewise.plans.calendar import build_calendar, register_calendar_function
from ratewise.schemas import CASE_DOCS, RATE_DOCS
from ratewise.session import new_work_dir
from ratewise.sources import requests, staging
from tests.fixtures import rates_df


def test_staged_csv_format_and_bulk_load_round_trip(spark):
    ws = new_work_dir(spark, "test-stage")
    rows = rates_df(spark).unionByName(spark.createDataFrame(
        [('A,"B', Decimal("0.000000000001"), dt.date(2020, 1, 1)), (None, None, dt.date(2020, 1, 2))],
        rates_df(spark).schema))
    staging.stage_csv(rows, f"{ws}/staged")
    lines = []
    for name in sorted(os.listdir(f"{ws}/staged")):
        if name.endswith(".csv"):
            with open(f"{ws}/staged/{name}", newline="") as f:
                lines += f.read().split("\n")
    assert '"A,""B",0.000000000001,2020-01-01' in lines
    assert "NULL,NULL,2020-01-02" in lines
    assert "GBP,0.880000000000,2020-03-06" in lines
    with open(f"{ws}/staged/stray.csv", "w", newline="") as f:
        f.write("\r\n")
    loaded = staging.bulk_load(spark, f"{ws}/staged", f"{ws}/table")
    assert sorted(map(tuple, loaded.collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)


def test_request_urls_use_form_encoding(spark):
    t = dt.datetime(2022, 12, 2)
    rate_docs = spark.createDataFrame([(1, "fx-a", dt.date(2022, 12, 1), t, 200, "{}")], RATE_DOCS)
    case_docs = spark.createDataFrame([(1, "cases-a", dt.date(2022, 11, 29), t, 200, "{}")], CASE_DOCS)
    got = requests.feed_requests(rate_docs, case_docs, "2022-12-01", "2022-12-03").collect()
    urls = sorted((r.kind, r.day, r.url) for r in got)
    where = urllib.parse.quote_plus(json.dumps(
        {"date": {"$gte": {"__type": "Date", "iso": "2022-11-29T00:00:00.000"}}}))
    assert urls == [
        ("case", dt.date(2022, 11, 29), f"https://cases.example.invalid/classes/Daily?feed=cases-a&where={where}"),
        ("rate", dt.date(2022, 12, 1), "https://rates.example.invalid/fx-a/2022-12-01.json"),
        ("rate", dt.date(2022, 12, 2), "https://rates.example.invalid/fx-a/2022-12-02.json"),
    ]


def test_calendar_table_function_matches_the_generator(spark):
    register_calendar_function(spark, "report_calendar")
    via_sql = spark.sql("SELECT * FROM report_calendar(DATE'2019-12-25', DATE'2020-03-10')")
    direct = build_calendar(spark, "2019-12-25", "2020-03-10")
    assert sorted(map(tuple, via_sql.collect())) == sorted(map(tuple, direct.collect()))
    empty = spark.sql("SELECT * FROM report_calendar(DATE'2020-01-02', DATE'2020-01-01')")
    assert empty.count() == 0
