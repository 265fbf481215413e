"""Fetching from an unreliable remote with a queue of open requests.

The queue is a table of requests with the time of their next try.  ``ask_due`` asks those whose
time has come, lands every answer and writes the queue anew: answered requests leave it, failed
ones wait twice as long as before, and after the last try they are recorded as given up.  Each
round writes its own folders, the next queue last, so a run that stops repeats its open round
only and never asks a finished request again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.schemas import RATE_DOCS
from ratewise.sources.documents import computed_once, with_rate_payload

QUEUE = "feed string, day date, url string, tries int, next_try timestamp"
LANDED = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in RATE_DOCS)}, tries int, asked_at timestamp"


def _round(spark: SparkSession, work: str) -> int | None:
    """The number of the open round; none before the first."""
    try:
        return spark.read.schema(f"{QUEUE}, round int").parquet(f"{work}/rounds").agg(F.max("round")).first()[0]
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return None


def open_queue(spark: SparkSession, requests: DataFrame, work: str) -> None:
    """Queue requests (``feed, day, url, next_try``); a queue that exists already goes on as it is."""
    if _round(spark, work) is None:
        _write_queue(requests.withColumn("tries", F.lit(0)), work, 0)


def _write_queue(requests: DataFrame, work: str, number: int) -> None:
    """Store the open requests, and a row that marks the round where none are left."""
    requests.select("feed", "day", "url", "tries", "next_try").write.mode("overwrite").parquet(f"{work}/queue/{number}")
    requests.sparkSession.range(1).selectExpr(f"{number} AS round").coalesce(1).write.mode("append").parquet(f"{work}/rounds")


def ask_due(spark: SparkSession, work: str, now: dt.datetime, answer: Callable[[DataFrame], DataFrame],
            most_tries: int = 6, first_delay: dt.timedelta = dt.timedelta(hours=1)) -> int:
    """Ask every queued request due by ``now`` once; returns how many were due.

    ``answer`` gets ``feed, day, url, asked_at`` and returns rows as in ``rate_docs``, or none for
    a request without an answer.
    """
    number = _round(spark, work)
    queue = spark.read.schema(QUEUE).parquet(f"{work}/queue/{number}")
    due = queue.where(F.col("next_try") <= F.lit(now))
    asked = due.count()
    if not asked:
        return 0
    answers = answer(due.select("feed", "day", "url", F.col("next_try").alias("asked_at")))
    tried = (F.col("tries") + 1).cast("int")
    landed = due.withColumnRenamed("day", "feed_date").join(answers, ["feed", "feed_date"], "left").select(
        *[f.name for f in RATE_DOCS], tried.alias("tries"), F.col("next_try").alias("asked_at"))
    landed.write.mode("overwrite").parquet(f"{work}/landed/round={number}")
    failed = (due.join(_answered(landed_answers(spark, work).where(F.col("round") == number)), ["feed", "day"], "left_anti")
              .withColumn("next_try", F.col("next_try") + F.lit(first_delay) * F.pow(F.lit(2), F.col("tries")))
              .withColumn("tries", tried))
    failed.where(F.col("tries") >= most_tries).select("feed", "day", "tries").write.mode("overwrite").parquet(
        f"{work}/given-up/round={number}")
    _write_queue(queue.where(F.col("next_try") > F.lit(now)).unionByName(failed.where(F.col("tries") < most_tries)),
                 work, number + 1)
    return asked


def landed_answers(spark: SparkSession, work: str) -> DataFrame:
    """Every answer so far, failed ones too, with the number of its try and when it was asked for."""
    return spark.read.schema(f"{LANDED}, round int").parquet(f"{work}/landed")


def _answered(landed: DataFrame) -> DataFrame:
    good = computed_once(with_rate_payload(landed), F.col("feed"), F.col("feed_date").alias("day"), F.col("good"))
    return good.where("good").select("feed", "day").distinct()


def answered_rates(spark: SparkSession, work: str) -> DataFrame:
    """One row per rate of the good answers: ``feed, country_id, date, value, requests, answered_at``."""
    parsed = with_rate_payload(landed_answers(spark, work))
    return (parsed.select("feed", "feed_date", "tries", "asked_at", F.inline_outer("entries")).where(F.col("key").isNotNull())
            .select("feed", F.col("key").alias("country_id"), F.col("feed_date").alias("date"), "value",
                    F.col("tries").alias("requests"), F.col("asked_at").alias("answered_at")))
