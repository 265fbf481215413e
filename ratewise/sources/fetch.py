"""Feed fetching as Spark data sources.

The two feeds are HTTP JSON endpoints: the rate feed serves one document per
day at a URL built from a template, the case feed one document per request,
filtered server-side to days on or after ``since``.  Both sources return rows
shaped exactly like the landed document tables (``rate_docs`` and
``case_docs``), so a fetch can be appended to them and every load, audit and
stream reads it unchanged.

Fetching is spread over executors: the rate source splits the ``feeds x
[start, end)`` grid into input partitions of ``days_per_partition``
consecutive days of one feed, so a multi-year backfill is many small tasks,
and a lost task refetches only its own days.  The grid is fixed by the
``feeds``, ``start`` and ``end`` options; filters are applied by Spark after
the fetch, so the options are what bound the number of requests.  (Pushing
filters into a Python source would narrow the grid, but the narrowed bound
stays with the DataFrame and cuts later unfiltered reads of it short.)

A failed request is a row, not an error: an HTTP error keeps its status and
body; a connection error gives a null status and body, which every load
treats as a failed fetch.  ``file://`` URLs are served as status 200, which
lets landed folders be re-read through the same path.

Usage::

    register_feed_sources(spark)
    docs = (spark.read.format("ratewise_rates")
            .option("url_template", "https://host/{feed}/{date}.json")
            .option("feeds", "main,backup")
            .option("start", "2022-12-01").option("end", "2023-02-01")
            .load())
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from ratewise.schemas import CASE_DOCS, RATE_DOCS

DEFAULT_TIMEOUT_SECONDS = 60
DEFAULT_DAYS_PER_PARTITION = 7


def fetch(url: str, headers: dict[str, str] | None = None,
          timeout: float = DEFAULT_TIMEOUT_SECONDS) -> tuple[int | None, str | None]:
    """``(status, body)`` of one GET; HTTP errors keep their status, others give nulls."""
    request = urllib.request.Request(url, headers=headers or {})
    try:
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                payload = response.read()
                status = getattr(response, "status", None) or 200
        except urllib.error.HTTPError as err:
            payload, status = err.read(), err.code
    except (http.client.HTTPException, OSError, ValueError):  # a transfer may also break off midway
        return None, None
    return status, payload.decode("utf-8", errors="replace")


def fetch_id(*parts: object) -> int:
    """A stable 63-bit id of one fetch, from its feed, day and fetch time."""
    text = "\x1f".join(str(p) for p in parts)
    return xxhash.xxh64_intdigest(text.encode("utf-8")) & 0x7FFF_FFFF_FFFF_FFFF


def _get_requests(asked: DataFrame, documents: StructType, headers: dict[str, str] | None, timeout: float) -> DataFrame:
    """The answers to requests (``feed``, ``day``, ``url``), one row each in the layout of ``documents``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for feed, day, url in zip(batch["feed"], batch["day"], batch["url"]):
                fetched_at = dt.datetime.now(dt.timezone.utc)
                status, body = fetch(url, headers, timeout)
                yield pd.DataFrame(dict(zip(documents.names, (
                    [fetch_id(feed, day, fetched_at.isoformat())], [feed], [day], [fetched_at],
                    pd.array([status], "Int32"), [body]))))

    return asked.select("feed", "day", "url").mapInPandas(run, documents)


def get_rate_requests(asked: DataFrame, headers: dict[str, str] | None = None,
                      timeout: float = DEFAULT_TIMEOUT_SECONDS) -> DataFrame:
    """The answers to rate requests, each one row as in ``rate_docs``."""
    return _get_requests(asked, RATE_DOCS, headers, timeout)


def get_case_requests(asked: DataFrame, headers: dict[str, str] | None = None,
                      timeout: float = DEFAULT_TIMEOUT_SECONDS) -> DataFrame:
    """The answers to case requests, whose day is the first one asked for; rows as in ``case_docs``."""
    return _get_requests(asked, CASE_DOCS, headers, timeout)


def since_filter_json(since: dt.date) -> str:
    """The case feed's server-side filter: days on or after ``since``."""
    return json.dumps({"date": {"$gte": {"__type": "Date",
                                         "iso": since.strftime("%Y-%m-%dT00:00:00.000")}}})


def case_url(base: str, feed: str, since: dt.date) -> str:
    """The filtered case URL: ``base?feed=...&where=<form-encoded JSON filter>``."""
    return f"{base}?feed={feed}&where={urllib.parse.quote_plus(since_filter_json(since))}"


def _date(value: str | None) -> dt.date | None:
    return dt.date.fromisoformat(value) if value else None


@dataclass
class DayRange(InputPartition):
    """Days ``[start, end)`` of one rate feed."""
    feed: str
    start: dt.date
    end: dt.date


class RateFeedReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.template = options["url_template"]
        self.feeds = [f.strip() for f in options.get("feeds", "main").split(",") if f.strip()]
        self.start = _date(options["start"])
        self.end = _date(options["end"])
        self.days_per_partition = int(options.get("days_per_partition", DEFAULT_DAYS_PER_PARTITION))
        self.timeout = float(options.get("timeout", DEFAULT_TIMEOUT_SECONDS))
        self.headers = json.loads(options.get("headers", "{}"))

    def partitions(self):
        return self.ranges(self.start, self.end)

    def ranges(self, start: dt.date, end: dt.date) -> list[DayRange]:
        step = dt.timedelta(days=max(self.days_per_partition, 1))
        parts = []
        for feed in self.feeds:
            lo = start
            while lo < end:
                hi = min(lo + step, end)
                parts.append(DayRange(feed, lo, hi))
                lo = hi
        return parts or [DayRange("", start, start)]

    def read(self, partition: DayRange):
        day = partition.start
        while day < partition.end:
            url = self.template.format(feed=partition.feed, date=day.isoformat())
            fetched_at = dt.datetime.now(dt.timezone.utc)
            status, body = fetch(url, self.headers, self.timeout)
            yield (fetch_id(partition.feed, day, fetched_at.isoformat()), partition.feed, day,
                   fetched_at, status, body)
            day += dt.timedelta(days=1)


class RateFeedStream(DataSourceStreamReader):
    """The days of the rate feeds as a stream, whose offset is the next day to ask for.

    A day may be asked for once it is over in UTC; ``end`` stops the stream earlier.
    """

    def __init__(self, options: dict[str, str]):
        self.days = RateFeedReader({"end": "", **options})

    def initialOffset(self):
        return {"day": self.days.start.isoformat()}

    def latestOffset(self):
        today = dt.datetime.now(dt.timezone.utc).date()
        return {"day": max(min(self.days.end or today, today), self.days.start).isoformat()}

    def partitions(self, start: dict, end: dict):
        return self.days.ranges(_date(start["day"]), _date(end["day"]))

    def read(self, partition: DayRange):
        return self.days.read(partition)


class RateFeedSource(DataSource):
    """Rate documents fetched one URL per feed and day; rows as in ``rate_docs``.

    Options: ``url_template`` (with ``{feed}`` and ``{date}``), ``feeds``
    (comma-separated), ``start`` and ``end`` (ISO dates, end excluded),
    ``days_per_partition``, ``timeout`` (seconds), ``headers`` (JSON object).

    ``spark.readStream`` gives the same rows day by day and goes on from its checkpoint.  There
    ``end`` may be left out.  A batch repeated after a failure asks for its days again.
    """

    @classmethod
    def name(cls):
        return "ratewise_rates"

    def schema(self):
        return RATE_DOCS

    def reader(self, schema):
        return RateFeedReader(self.options)

    def streamReader(self, schema):
        return RateFeedStream(self.options)


@dataclass
class CaseRequest(InputPartition):
    feed: str
    since: dt.date


class CaseFeedReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.base = options["url"]
        self.feeds = [f.strip() for f in options.get("feeds", "main").split(",") if f.strip()]
        self.since = [_date(s.strip()) for s in options["since"].split(",") if s.strip()]
        self.timeout = float(options.get("timeout", DEFAULT_TIMEOUT_SECONDS))
        self.headers = json.loads(options.get("headers", "{}"))

    def partitions(self):
        parts = [CaseRequest(feed, since) for feed in self.feeds for since in self.since]
        return parts or [CaseRequest("", dt.date.min)]

    def read(self, partition: CaseRequest):
        if not partition.feed:
            return
        fetched_at = dt.datetime.now(dt.timezone.utc)
        status, body = fetch(case_url(self.base, partition.feed, partition.since),
                             self.headers, self.timeout)
        yield (fetch_id(partition.feed, partition.since, fetched_at.isoformat()), partition.feed,
               partition.since, fetched_at, status, body)


class CaseFeedSource(DataSource):
    """Case documents, one filtered request per feed and start date; rows as in ``case_docs``.

    Options: ``url`` (endpoint without query), ``feeds`` and ``since``
    (comma-separated), ``timeout`` (seconds), ``headers`` (JSON object, e.g.
    the two application key headers the endpoint requires).
    """

    @classmethod
    def name(cls):
        return "ratewise_cases"

    def schema(self):
        return CASE_DOCS

    def reader(self, schema):
        return CaseFeedReader(self.options)


def register_feed_sources(spark: SparkSession) -> SparkSession:
    """Make ``ratewise_rates`` and ``ratewise_cases`` available to ``spark.read.format``."""
    spark.dataSource.register(RateFeedSource)
    spark.dataSource.register(CaseFeedSource)
    return spark
