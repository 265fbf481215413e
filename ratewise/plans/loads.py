"""Feed loads: landed documents into the month-partitioned fact stores.

``load_rate_feed`` mirrors a day-by-day rate load over ``[start, as_of)``:
each feed's day is served by its latest good fetch, and a feed stops at its
first day without one (later days of that feed load nothing, and the stop
is recorded in the failure table).  ``load_case_feed`` flattens case
documents, screens names and counts, and records rejected records with their
reason.  ``backfill_rates_from_date`` loads every good fetch from a start
date one month at a time, recording finished months so a restart resumes at
the first unfinished one.

``fetch_and_load_rates`` and ``fetch_and_load_cases`` ask the feeds themselves, land every answer and
load the good ones.

All loads upsert through ``store.upsert``: only touched months are
rewritten, newest load winning per key, so a rerun gives the same rows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.operators.current import newest_per_key
from ratewise.plans import store
from ratewise.plans.audit import case_failures, failed_days, first_failed_days, good_days, rate_failures
from ratewise.schemas import CASE_DOCS, RATE_DOCS
from ratewise.sources.documents import (as_count_rows, as_fact_rows, case_records,
                                        with_rate_payload)
from ratewise.sources.fetch import get_case_requests, get_rate_requests
from ratewise.sources.requests import CASE_URL_BASE, RATE_URL_BASE, daily_case_requests, rate_requests


def _as_date(d) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def _staged(df: DataFrame, staging: str) -> DataFrame:
    """Write rows that several steps read to a fresh folder, so they are worked out once."""
    path = f"{staging}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def chosen_rate_documents(rate_docs: DataFrame, start, as_of, staging: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The document serving each (feed, day) of the window, each feed's first failed day, and its good days.

    Returns ``(documents, stops, good)``: documents carry the parsed ``entries`` of
    the latest good fetch (by fetched_at, then fetch_id) for days before the
    feed's first failure; ``stops`` has one row per feed with ``first_failed``.
    """
    start, as_of = _as_date(start), _as_date(as_of)
    window = rate_docs.where((F.col("feed_date") >= F.lit(start)) & (F.col("feed_date") < F.lit(as_of)))
    parsed = with_rate_payload(window)
    # The greatest (good, fetched_at, fetch_id) per feed and day is its latest
    # good fetch if it has one; as an aggregate, repeated fetches of one day
    # are combined map-side instead of gathered in one window partition.
    best = newest_per_key(parsed, ["feed", "feed_date"], ["good", "fetched_at", "fetch_id"],
                          ["good", "fetched_at", "fetch_id", "entries"])
    chosen = _staged(best, staging).where(F.col("good"))
    good = chosen.select("feed", F.col("feed_date").alias("day"))
    stops = first_failed_days(rate_docs.select("feed").distinct(), good, start, as_of)
    kept = chosen.join(stops, "feed", "left").where(
        F.col("first_failed").isNull() | (F.col("feed_date") < F.col("first_failed")))
    return kept.drop("first_failed"), stops, good


def documents_to_rate_rows(documents: DataFrame) -> DataFrame:
    """Fact rows (country_id, value, date, run_id, loaded_at) of parsed rate documents."""
    flat = documents.select("fetch_id", "feed", "feed_date", "fetched_at",
                            F.inline_outer("entries")).where(F.col("key").isNotNull())
    rows = flat.select("fetch_id", "feed", F.col("key").alias("country_id"), "value",
                       F.col("feed_date").alias("date"), "fetched_at")
    return as_fact_rows(rows)


def append_new(spark: SparkSession, path: str, rows: DataFrame, keys: list[str]) -> None:
    """Append the rows whose keys the table lacks, so that a rerun adds nothing."""
    rows = rows.withColumn("recorded_at", F.current_timestamp())
    try:
        known = spark.read.schema(rows.schema).parquet(path).select(*keys).distinct()
        rows = rows.alias("r").join(known.alias("k"), [F.col(f"r.{k}").eqNullSafe(F.col(f"k.{k}")) for k in keys],
                                    "left_anti")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
    rows.write.mode("append").parquet(path)


def load_rate_feed(spark: SparkSession, rate_docs: DataFrame, fact_store: str, start, as_of,
                   staging: str, failures: str) -> list:
    """Load the window's rate documents into the store; returns touched months."""
    documents, stops, good = chosen_rate_documents(rate_docs, start, as_of, staging)
    touched = store.upsert(spark, fact_store, store.RATES, documents_to_rate_rows(documents), staging)
    failed = failed_days(stops.select("feed"), good, start, as_of)
    stopped = failed.join(stops, "feed").select(
        "feed", "day", F.when(F.col("day") == F.col("first_failed"), "stopped").otherwise("failed").alias("stage"),
        F.when(F.col("day") == F.col("first_failed"),
               "no good fetch for this day; the feed's later days were not loaded")
        .otherwise("no good fetch for this day").alias("message"))
    append_new(spark, failures, stopped, ["feed", "day"])
    return touched


def fetch_and_load_rates(spark: SparkSession, feeds: DataFrame, fact_store: str, start, as_of, landed: str,
                         failures: str, staging: str, base_url: str = RATE_URL_BASE,
                         answer: Callable[[DataFrame], DataFrame] = get_rate_requests,
                         days_per_round: int = 7) -> list:
    """Fetch the feeds' days of ``[start, as_of)`` in order and load them; returns touched months.

    ``feeds`` has a ``feed`` column.  Each round asks for the next ``days_per_round`` days
    of all feeds at once and lands every answer, failed ones too, before it is parsed.  A
    feed with a failed day isn't asked in later rounds, and loads only the days before
    its first failure.  Failed requests go to ``failures``.  A rerun with the same answers
    adds nothing.
    """
    start, as_of = _as_date(start), _as_date(as_of)
    first, asked = start, feeds
    while first < as_of:
        end = min(first + dt.timedelta(days=days_per_round), as_of)
        append_new(spark, landed, answer(rate_requests(asked, first, end, base_url)), ["fetch_id"])
        documents = spark.read.schema(RATE_DOCS).parquet(landed)
        asked = (good_days(documents, first, end).groupBy("feed").agg(F.count(F.lit(1)).alias("_days"))
                 .where(F.col("_days") == (end - first).days).select("feed"))
        first = end
    if start >= as_of:
        return []
    append_new(spark, failures, rate_failures(documents), ["fetch_id"])
    chosen, _, _ = chosen_rate_documents(documents, start, as_of, staging)
    return store.upsert(spark, fact_store, store.RATES, documents_to_rate_rows(chosen), staging)


def load_case_feed(spark: SparkSession, case_docs: DataFrame, fact_store: str, staging: str,
                   rejects: str) -> list:
    """Load kept case records into the store and record rejected ones; returns touched months."""
    records = _staged(case_records(case_docs), staging)
    kept = records.where(F.col("reason").isNull())
    touched = store.upsert(spark, fact_store, store.COUNTS, as_count_rows(kept), staging)
    append_new(spark, rejects, records.where(F.col("reason").isNotNull()).select(
        "fetch_id", "feed", "since", "raw_name", "reason"), ["fetch_id"])
    return touched


def fetch_and_load_cases(spark: SparkSession, feeds: DataFrame, fact_store: str, start, as_of, landed: str,
                         failures: str, rejects: str, staging: str, base_url: str = CASE_URL_BASE,
                         answer: Callable[[DataFrame], DataFrame] = get_case_requests) -> list:
    """Ask every case feed once for each start day of ``[start, as_of)`` and load the answers; returns touched months.

    ``feeds`` has a ``feed`` column.  Every answer is landed before it is parsed.  A failed request
    goes to ``failures`` and stops no other; dropped records go to ``rejects`` with their reason.
    To send the feed's key headers, pass ``functools.partial(get_case_requests, headers=...)`` as
    ``answer``.  A rerun with the same answers adds nothing.
    """
    start, as_of = _as_date(start), _as_date(as_of)
    append_new(spark, landed, answer(daily_case_requests(feeds, start, as_of, base_url)), ["fetch_id"])
    documents = spark.read.schema(CASE_DOCS).parquet(landed).where(F.col("since").between(start, as_of - dt.timedelta(days=1)))
    append_new(spark, failures, case_failures(documents).where(F.col("stage") != "record"), ["fetch_id"])
    return load_case_feed(spark, documents, fact_store, staging, rejects)


PROGRESS_SCHEMA = T.StructType([
    T.StructField("month", T.DateType()),
    T.StructField("finished_at", T.TimestampType()),
])


def finished_months(spark: SparkSession, progress: str) -> set:
    try:
        rows = spark.read.schema(PROGRESS_SCHEMA).parquet(progress).select("month").collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return set()
        raise
    return {r["month"] for r in rows}


def next_month(m: dt.date) -> dt.date:
    return (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    months, m = [], first.replace(day=1)
    while m <= last:
        months.append(m)
        m = next_month(m)
    return months


def backfill_rates_from_date(spark: SparkSession, rate_docs: DataFrame, fact_store: str, start,
                             progress: str, staging_root: str, stop_after: int | None = None) -> list:
    """Load every good rate fetch dated on or after ``start``, one month per iteration.

    Each finished month is appended to ``progress``; months already recorded
    there are skipped, so a restart resumes at the first unfinished month.
    ``stop_after`` ends the run after that many months (an interrupted run).
    Returns the months loaded by this run.
    """
    start = _as_date(start)
    last = rate_docs.agg(F.max("feed_date")).first()[0]
    if last is None or last < start:
        return []
    done = finished_months(spark, progress)
    loaded = []
    for month in month_starts(start, last):
        if month in done:
            continue
        if stop_after is not None and len(loaded) >= stop_after:
            break
        following = next_month(month)
        lo = max(month, start)
        docs = rate_docs.where((F.col("feed_date") >= F.lit(lo)) & (F.col("feed_date") < F.lit(following)))
        rows = documents_to_rate_rows(with_rate_payload(docs))
        store.upsert(spark, fact_store, store.RATES, rows, f"{staging_root}/{month.isoformat()}")
        spark.createDataFrame([(month, dt.datetime.now(dt.timezone.utc))], PROGRESS_SCHEMA) \
            .write.mode("append").parquet(progress)
        loaded.append(month)
    return loaded
