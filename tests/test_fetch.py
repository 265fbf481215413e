"""The feed fetch sources: one row per request, shaped like the landed document tables."""

import datetime as dt
import http.client
import os
import urllib.parse
import urllib.request

import pytest
from pyspark.sql import functions as F

from ratewise.plans import loads, retries, store
from ratewise.schemas import CASE_DOCS, FX_RATES, RATE_DOCS
from ratewise.session import new_work_dir
from ratewise.sources import requests
from ratewise.sources.fetch import case_url, fetch, register_feed_sources
from ratewise.sources.tables import read_table
from ratewise.streaming.feeds import run_available
from tests.conftest import tables


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_rate_source_fetches_every_feed_day_once(spark):
    root = new_work_dir(spark, "test-fetch-rates")
    # Made-up documents: two good days, one body that is not JSON, one day with no file.
    _write(f"{root}/fx-a/2022-12-01.json", '{"rates": {"GBP": 0.88, "JPY": "151.2"}}')
    _write(f"{root}/fx-a/2022-12-02.json", "<html>busy</html>")
    _write(f"{root}/fx-b/2022-12-01.json", '{"rates": {"Ünï": 1}}')
    register_feed_sources(spark)
    docs = (spark.read.format("ratewise_rates")
            .option("url_template", f"file://{root}/{{feed}}/{{date}}.json")
            .option("feeds", "fx-a,fx-b").option("start", "2022-12-01").option("end", "2022-12-04")
            .option("days_per_partition", "2").load())
    assert docs.schema == RATE_DOCS
    assert docs.rdd.getNumPartitions() == 4
    got = sorted((r.feed, r.feed_date, r.status, r.body) for r in docs.collect())
    assert got == [
        ("fx-a", dt.date(2022, 12, 1), 200, '{"rates": {"GBP": 0.88, "JPY": "151.2"}}'),
        ("fx-a", dt.date(2022, 12, 2), 200, "<html>busy</html>"),
        ("fx-a", dt.date(2022, 12, 3), None, None),
        ("fx-b", dt.date(2022, 12, 1), 200, '{"rates": {"Ünï": 1}}'),
        ("fx-b", dt.date(2022, 12, 2), None, None),
        ("fx-b", dt.date(2022, 12, 3), None, None),
    ]
    assert docs.select("fetch_id").distinct().count() == 6


def test_a_filtered_read_leaves_the_dataframe_whole(spark):
    root = new_work_dir(spark, "test-fetch-filters")
    register_feed_sources(spark)
    docs = (spark.read.format("ratewise_rates")
            .option("url_template", f"file://{root}/{{feed}}/{{date}}.json")
            .option("feeds", "fx-a,fx-b").option("start", "2022-06-01").option("end", "2022-06-04")
            .load())
    picked = docs.where((F.col("feed") == "fx-b") & (F.col("feed_date") >= dt.date(2022, 6, 2)))
    assert sorted((r.feed, r.feed_date) for r in picked.collect()) == [
        ("fx-b", dt.date(2022, 6, 2)), ("fx-b", dt.date(2022, 6, 3))]
    assert docs.count() == 6


def test_case_source_sends_the_filtered_request(spark):
    root = new_work_dir(spark, "test-fetch-cases")
    base = f"file://{root}/classes/Daily"
    url = case_url(base, "cases-a", dt.date(2022, 11, 29))
    # A file URL keeps the query in its path, so the document is stored under that name.
    selector = url[len("file://"):]
    _write(urllib.request.url2pathname(selector), '{"results": []}')
    register_feed_sources(spark)
    docs = (spark.read.format("ratewise_cases").option("url", base)
            .option("feeds", "cases-a").option("since", "2022-11-29,2022-12-05").load())
    assert docs.schema == CASE_DOCS
    got = sorted((r.feed, r.since, r.status, r.body) for r in docs.collect())
    assert got == [("cases-a", dt.date(2022, 11, 29), 200, '{"results": []}'),
                   ("cases-a", dt.date(2022, 12, 5), None, None)]


def test_case_url_matches_the_request_table(spark):
    t = dt.datetime(2022, 12, 2)
    case_docs = spark.createDataFrame([(1, "cases-a", dt.date(2022, 11, 29), t, 200, "{}")], CASE_DOCS)
    table_url = requests.case_requests(case_docs, "https://x.invalid/Daily").first().url
    assert table_url == case_url("https://x.invalid/Daily", "cases-a", dt.date(2022, 11, 29))
    assert urllib.parse.urlsplit(table_url).query.startswith("feed=cases-a&where=")


def test_fetched_documents_parse_like_the_landed_ones(spark):
    from pyspark.sql import Window

    from ratewise.sources.documents import rate_rows
    from ratewise.sources.tables import read_table
    from tests.conftest import tables

    root = new_work_dir(spark, "test-fetch-round-trip")
    docs = read_table(spark, tables("odd"), "rate_docs")
    newest = Window.partitionBy("feed", "feed_date").orderBy(F.col("fetched_at").desc(),
                                                             F.col("fetch_id").desc())
    served = docs.withColumn("_n", F.row_number().over(newest)).where("_n = 1").drop("_n")
    for r in served.where((F.col("status") == 200) & F.col("body").isNotNull()).collect():
        _write(f"{root}/{r.feed}/{r.feed_date.isoformat()}.json", r.body)
    lo, hi = docs.agg(F.min("feed_date"), F.max("feed_date")).first()
    feeds = ",".join(sorted(r.feed for r in docs.select("feed").distinct().collect()))
    register_feed_sources(spark)
    fetched = (spark.read.format("ratewise_rates")
               .option("url_template", f"file://{root}/{{feed}}/{{date}}.json")
               .option("feeds", feeds).option("start", lo.isoformat())
               .option("end", (hi + dt.timedelta(days=1)).isoformat()).load())

    def parsed(df):
        rows = rate_rows(df).select("country_id", "value", "date").collect()
        return sorted((tuple(r) for r in rows), key=lambda r: tuple((v is None, str(v)) for v in r))

    assert parsed(fetched) == parsed(served)
    assert len(parsed(fetched)) > 0


def test_one_call_fetches_lands_and_loads_until_a_feed_fails(spark):
    root = new_work_dir(spark, "test-fetch-load")
    # Made-up documents: fx-a fails on its third day, fx-b on its first.
    for name, text in {"fx-a/2022-12-01": '{"rates": {"GBP": 0.8}}', "fx-a/2022-12-02": '{"rates": {"GBP": 0.9}}',
                       "fx-a/2022-12-03": "<html>busy</html>", "fx-a/2022-12-04": '{"rates": {"GBP": 7}}',
                       "fx-b/2022-12-02": '{"rates": {"JPY": 150}}'}.items():
        _write(f"{root}/{name}.json", text)
    feeds = spark.createDataFrame([("fx-a",), ("fx-b",)], "feed string")
    store.create_store(spark.createDataFrame([], FX_RATES), f"{root}/facts", store.RATES)
    loads.fetch_and_load_rates(spark, feeds, f"{root}/facts", "2022-12-01", "2022-12-08", f"{root}/landed",
                               f"{root}/failures", f"{root}/staging", base_url=f"file://{root}/", days_per_round=2)
    facts = store.read_store(spark, f"{root}/facts", store.RATES).collect()
    assert sorted((r.country_id, r.date.day, float(r.value)) for r in facts) == [("GBP", 1, 0.8), ("GBP", 2, 0.9)]
    landed = spark.read.parquet(f"{root}/landed").collect()
    assert sorted((r.feed, r.feed_date.day) for r in landed) == [
        ("fx-a", 1), ("fx-a", 2), ("fx-a", 3), ("fx-a", 4), ("fx-b", 1), ("fx-b", 2)]
    failed = spark.read.parquet(f"{root}/failures").collect()
    assert sorted((r.feed, r.day.day, r.stage) for r in failed) == [("fx-a", 3, "parse"), ("fx-b", 1, "fetch")]


def test_a_transfer_cut_midway_is_a_failed_request(monkeypatch):
    class Cut:
        status = 200

        def __enter__(self):
            return self

        def __exit__(self, *error):
            return False

        def read(self):
            raise http.client.IncompleteRead(b'{"rates": {"GBP"')

    monkeypatch.setattr(urllib.request, "urlopen", lambda *args, **kwargs: Cut())
    assert fetch("https://rates.example.invalid/fx-a/2022-12-01.json") == (None, None)


def test_one_call_fetches_lands_and_loads_cases(spark):
    root = new_work_dir(spark, "test-fetch-cases-load")
    # Made-up documents: a good one with a junk name, a day without an answer, an error object.
    record = '{{"countryName": "{}", "cases": {}, "date": {{"iso": "2022-12-0{}T08:00:00.000Z"}}}}'
    for day, body in ((1, f'{{"results": [{record.format("Chile", 5, 1)}, {record.format("1 case", 9, 1)}]}}'),
                      (3, '{"error": "busy"}'), (4, f'{{"results": [{record.format("Chile", 8, 4)}]}}')):
        url = case_url(f"file://{root}/Daily", "cases-a", dt.date(2022, 12, day))
        _write(urllib.request.url2pathname(url[len("file://"):]), body)
    feeds = spark.createDataFrame([("cases-a",)], "feed string")
    for _ in range(2):  # the second call asks again and changes nothing
        loads.fetch_and_load_cases(spark, feeds, f"{root}/facts", "2022-12-01", "2022-12-05", f"{root}/landed",
                                   f"{root}/failures", f"{root}/rejects", f"{root}/staging", base_url=f"file://{root}/Daily")
        facts = store.read_store(spark, f"{root}/facts", store.COUNTS).collect()
        assert sorted((r.country_name, r.date.day, r.confirmed) for r in facts) == [("Chile", 1, 5), ("Chile", 4, 8)]
    failed = spark.read.parquet(f"{root}/failures").select("day", "stage").distinct().collect()
    assert sorted((r.day.day, r.stage) for r in failed) == [(2, "fetch"), (3, "parse")]
    assert {(r.raw_name, r.reason) for r in spark.read.parquet(f"{root}/rejects").collect()} == {("1 case", "digit")}


def test_failed_requests_wait_longer_each_time_and_resume_after_a_stop(spark):
    work, start = new_work_dir(spark, "test-retries"), dt.datetime(2022, 12, 2, 5)
    day, asked = dt.date(2022, 12, 1), []
    requests = spark.createDataFrame([(feed, day, feed, start) for feed in ("good", "late", "never")],
                                     "feed string, day date, url string, next_try timestamp")

    def answer(due):  # "late" has a good document from its third try on, "never" has none
        rows = [(r.feed, r.asked_at) for r in due.collect()]
        asked.extend(rows)
        good = lambda feed, at: feed == "good" or (feed == "late" and at >= start + dt.timedelta(hours=3))
        return spark.createDataFrame([(i, feed, day, at, 200 if good(feed, at) else 503, '{"rates": {"GBP": 0.8}}')
                                      for i, (feed, at) in enumerate(rows)], RATE_DOCS)

    def stop(due):
        raise RuntimeError("stopped")

    retries.open_queue(spark, requests, work)
    assert retries.ask_due(spark, work, start - dt.timedelta(hours=1), answer) == 0
    assert retries.ask_due(spark, work, start, answer) == 3
    with pytest.raises(RuntimeError):
        retries.ask_due(spark, work, dt.datetime(2023, 1, 1), stop)
    retries.open_queue(spark, requests, work)  # a restart goes on with the open requests
    while retries.ask_due(spark, work, dt.datetime(2023, 1, 1), answer, most_tries=4):
        pass
    hours = lambda feed: [(at - start).total_seconds() / 3600 for name, at in asked if name == feed]
    assert (hours("good"), hours("late"), hours("never")) == ([0], [0, 1, 3], [0, 1, 3, 7])
    found = retries.answered_rates(spark, work).collect()
    assert sorted((r.feed, r.country_id, r.requests) for r in found) == [("good", "GBP", 1), ("late", "GBP", 3)]
    assert [(r.feed, r.tries) for r in spark.read.parquet(f"{work}/given-up").collect()] == [("never", 4)]


def test_rate_days_stream_in_once_each_despite_a_stop(spark):
    root = new_work_dir(spark, "test-fetch-stream")
    good = (read_table(spark, tables("odd"), "rate_docs").where("status = 200 and body is not null")
            .orderBy("fetch_id").collect())
    bodies = {(r.feed, r.feed_date): r.body for r in good if r.feed and r.feed_date}
    for (feed, day), body in bodies.items():
        _write(f"{root}/{feed}/{day}.json", body)
    feeds, days = sorted({f for f, _ in bodies}), sorted({d for _, d in bodies if d >= dt.date(2022, 12, 1)})
    register_feed_sources(spark)

    def stream_until(end: dt.date) -> None:
        docs = (spark.readStream.format("ratewise_rates").option("feeds", ",".join(feeds))
                .option("url_template", f"file://{root}/{{feed}}/{{date}}.json")
                .option("start", days[0].isoformat()).option("end", end.isoformat()).load())
        run_available(docs.writeStream.format("parquet").option("path", f"{root}/landed"), f"{root}/checkpoint")

    for end in (days[len(days) // 2], days[-1] + dt.timedelta(days=1), days[-1] + dt.timedelta(days=1)):
        stream_until(end)
        landed = spark.read.schema(RATE_DOCS).parquet(f"{root}/landed").collect()
        assert len(landed) == len(feeds) * (end - days[0]).days
        found = {(r.feed, r.feed_date): r.body for r in landed if r.body is not None}
        assert found == {(f, d): body for (f, d), body in bodies.items() if days[0] <= d < end}
