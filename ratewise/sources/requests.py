"""The table of requests the feeds must make.

Rate feeds are fetched one URL per feed and day; case feeds are fetched
once per feed and start date, with a server-side filter ``date >= since``
passed as URL-encoded JSON.  The encoding keeps ASCII letters, digits and
``_.-~``, turns a space into ``+`` and writes every other byte as ``%XX``.
Spark's ``url_encode`` differs from that only on ``*`` and ``~``, which are
corrected after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RATE_URL_BASE = "https://rates.example.invalid/"
CASE_URL_BASE = "https://cases.example.invalid/classes/Daily"


def form_encode(text: Column) -> Column:
    encoded = F.url_encode(text)
    return F.replace(F.replace(encoded, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def since_filter(since: Column) -> Column:
    """The JSON filter asking for days on or after ``since``."""
    iso = F.date_format(since, "yyyy-MM-dd'T00:00:00.000'")
    return F.concat(F.lit('{"date": {"$gte": {"__type": "Date", "iso": "'), iso, F.lit('"}}}'))


def rate_requests(rate_docs: DataFrame, start, end, base: str = RATE_URL_BASE) -> DataFrame:
    """One rate URL per feed and day of ``[start, end)``."""
    start = dt.date.fromisoformat(start) if isinstance(start, str) else start
    end = dt.date.fromisoformat(end) if isinstance(end, str) else end
    feeds = rate_docs.select("feed").distinct()
    if end <= start:
        return feeds.select(F.lit("rate").alias("kind"), "feed",
                            F.lit(None).cast("date").alias("day"),
                            F.lit(None).cast("string").alias("url")).where(F.lit(False))
    days = feeds.select("feed", F.explode(F.sequence(
        F.lit(start), F.lit(end - dt.timedelta(days=1)))).alias("day"))
    url = F.concat(F.lit(base), F.col("feed"), F.lit("/"), F.date_format("day", "yyyy-MM-dd"),
                   F.lit(".json"))
    return days.select(F.lit("rate").alias("kind"), "feed", "day", url.alias("url"))


def case_requests(case_docs: DataFrame, base: str = CASE_URL_BASE) -> DataFrame:
    """One filtered case URL per distinct (feed, since)."""
    pairs = case_docs.select("feed", "since").distinct()
    url = F.concat(F.lit(base), F.lit("?feed="), F.col("feed"), F.lit("&where="),
                   form_encode(since_filter(F.col("since"))))
    return pairs.select(F.lit("case").alias("kind"), "feed", F.col("since").alias("day"),
                        url.alias("url"))


def daily_case_requests(feeds: DataFrame, start: dt.date, end: dt.date, base: str = CASE_URL_BASE) -> DataFrame:
    """One filtered case URL per feed for every start day of ``[start, end)``."""
    days = F.sequence(F.lit(start), F.lit(end - dt.timedelta(days=1))) if start < end else F.array().cast("array<date>")
    return case_requests(feeds.select("feed", F.explode(days).alias("since")), base)


def feed_requests(rate_docs: DataFrame, case_docs: DataFrame, start, end) -> DataFrame:
    return rate_requests(rate_docs, start, end).unionByName(case_requests(case_docs))
