"""Audits of the landed feed documents: failures, name screening, load reach.

Everything here is computed per document with in-row expressions (the
rejected-record count is an ``aggregate`` over the parsed results array), so
no record-level shuffle is needed to report on a fetch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.current import current_rates, newest_per_key
from ratewise.sources.documents import (case_date, case_records, computed_once, fetch_ok, name_reason,
                                        rate_rows, repaired_name, with_case_payload, with_rate_payload)

AUDIT_COLUMNS = ["fetch_id", "feed", "day", "stage", "rejected", "message"]


def _as_date(d) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def _fetch_message() -> F.Column:
    status = F.coalesce(F.col("status").cast("string"), F.lit("none"))
    return F.when(F.col("body").isNull(), F.concat(F.lit("status "), status, F.lit(", no body"))) \
        .otherwise(F.concat(F.lit("status "), status, F.lit(": "), F.col("body")))


def rate_failures(rate_docs: DataFrame) -> DataFrame:
    """Rate fetches that failed (status or no body) or could not be parsed."""
    parsed = with_rate_payload(rate_docs)
    failed_fetch = ~F.coalesce(fetch_ok(), F.lit(False))
    stage = F.when(failed_fetch, F.lit("fetch")).when(~F.col("good"), F.lit("parse"))
    message = F.when(failed_fetch, _fetch_message()).otherwise(
        F.lit("body is not a JSON object with a rates object"))
    return computed_once(
        parsed, F.col("fetch_id"), F.col("feed"), F.col("feed_date").alias("day"), stage.alias("stage"),
        F.lit(0).cast("bigint").alias("rejected"), message.alias("message"),
        F.col("body")).where(F.col("stage").isNotNull())


def case_failures(case_docs: DataFrame) -> DataFrame:
    """Case fetches that failed, could not be parsed, or carried rejected records."""
    parsed = with_case_payload(case_docs)
    failed_fetch = ~F.coalesce(fetch_ok(), F.lit(False))

    def rejected_record(r):
        bad_name = name_reason(r["countryName"]).isNotNull()
        return bad_name | case_date(r["date"]["iso"]).isNull()

    rejected = F.aggregate(
        F.coalesce(F.col("results"), F.array()), F.lit(0).cast("bigint"),
        lambda acc, r: acc + F.when(r.isNotNull() & rejected_record(r), 1).otherwise(0))
    stage = (F.when(failed_fetch, F.lit("fetch"))
              .when(~F.col("good"), F.lit("parse"))
              .when(F.col("rejected") > 0, F.lit("record")))
    message = (F.when(failed_fetch, _fetch_message())
                .when(~F.col("good"), F.lit("body is not a JSON object with a results array"))
                .otherwise(F.concat(F.col("rejected").cast("string"),
                                    F.lit(" records rejected by name or date"))))
    with_count = parsed.withColumn("rejected", F.when(F.col("good"), rejected).otherwise(F.lit(0)))
    return computed_once(
        with_count, F.col("fetch_id"), F.col("feed"), F.col("since").alias("day"), stage.alias("stage"),
        F.col("rejected").cast("bigint").alias("rejected"), message.alias("message"),
        F.col("body")).where(F.col("stage").isNotNull())


def load_failures(rate_docs: DataFrame, case_docs: DataFrame, keep_input: bool = False) -> DataFrame:
    """One row per fetch with a problem, for the audit table.

    With ``keep_input`` the failed body is kept beside the report row.
    """
    rows = rate_failures(rate_docs).unionByName(case_failures(case_docs))
    return rows if keep_input else rows.select(*AUDIT_COLUMNS)


def screen_names(case_docs: DataFrame) -> DataFrame:
    """Every distinct name the case feed sent: kept, repaired or dropped, and why."""
    recs = case_records(case_docs).where(F.col("raw_name").isNotNull())
    per_name = recs.groupBy("raw_name").agg(F.count(F.lit(1)).cast("bigint").alias("records"))
    reason = name_reason(F.col("raw_name"))
    return per_name.select(
        "raw_name", reason.isNull().alias("kept"),
        F.when(reason.isNull(), repaired_name(F.col("raw_name"))).alias("clean_name"),
        reason.alias("reason"), "records")


def good_days(rate_docs: DataFrame, start, end) -> DataFrame:
    """(feed, day) pairs of the window ``[start, end)`` with at least one good fetch."""
    start, end = _as_date(start), _as_date(end)
    window = rate_docs.where((F.col("feed_date") >= F.lit(start)) & (F.col("feed_date") < F.lit(end)))
    return (with_rate_payload(window).where("good")
            .select("feed", F.col("feed_date").alias("day")).distinct())


def failed_days(feeds: DataFrame, good: DataFrame, start, end) -> DataFrame:
    """Every (feed, day) of the window ``[start, end)`` without a good fetch."""
    start, last = _as_date(start), _as_date(end) - dt.timedelta(days=1)
    days = F.sequence(F.lit(start), F.lit(last)) if start <= last else F.array().cast("array<date>")
    return feeds.select("feed", F.explode(days).alias("day")).join(good, ["feed", "day"], "left_anti")


def first_failed_days(feeds: DataFrame, good: DataFrame, start, end) -> DataFrame:
    """Per feed, the first window day without a good fetch (null when none failed)."""
    first = failed_days(feeds, good, start, end).groupBy("feed").agg(F.min("day").alias("first_failed"))
    return feeds.join(first, "feed", "left")


def successful_prefix(rate_docs: DataFrame, start, end) -> DataFrame:
    """Per feed: days a day-by-day load gets through before its first failed day."""
    start, end = _as_date(start), _as_date(end)
    feeds = rate_docs.select("feed").distinct()
    first = first_failed_days(feeds, good_days(rate_docs, start, end), start, end)
    total = (end - start).days
    loaded = F.coalesce(F.datediff("first_failed", F.lit(start)), F.lit(total)).cast("int")
    last = F.when(loaded > 0, F.coalesce(F.date_sub("first_failed", 1),
                                         F.lit(end - dt.timedelta(days=1))))
    return first.select("feed", loaded.alias("days_loaded"), last.alias("last_loaded"),
                        "first_failed")


def landed_rate_problems(rate_docs: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Landed rates that the facts lack or hold with another value.

    Per code and day the latest good fetch counts.  ``missing`` has no stored row, an
    ``outdated`` one was stored before the fetch, and ``replaced`` means a later load
    changed the value.  Facts outside the landed days are never reduced.
    """
    landed = newest_per_key(rate_rows(rate_docs), ["country_id", "date"], ["fetched_at", "fetch_id"],
                            ["fetch_id", "fetched_at", "value"])
    days = rate_docs.agg(F.min("feed_date").alias("lo"), F.max("feed_date").alias("hi"))
    facts = fx_rates.where(F.col("date").between(days.select("lo").scalar(), days.select("hi").scalar()))
    stored = current_rates(facts, ("loaded_at",)).withColumnRenamed("value", "stored_value")
    problem = (F.when(F.col("loaded_at").isNull(), "missing")
               .when(F.col("loaded_at") < F.col("fetched_at"), "outdated").otherwise("replaced"))
    return (landed.join(stored, ["country_id", "date"], "left")
            .where(F.col("loaded_at").isNull() | ~F.col("value").eqNullSafe(F.col("stored_value")))
            .select("country_id", "date", "fetch_id", F.col("value").alias("landed_value"), "stored_value",
                    problem.alias("problem")))
