"""Streaming loads and monitors over landed feed documents.

Landed documents are read with the Parquet file source and an explicit
schema; the checkpoint records which files each micro-batch consumed, so a
stopped query resumes where it left off.  Every sink here is replay-safe:

* fact loads upsert each batch into the month-partitioned store; the upsert
  is deterministic (newest load wins per key), so replaying a batch after a
  failure writes the same rows;
* the failure audit writes each batch into its own ``batch_id`` folder with
  overwrite, so a replayed batch replaces its earlier attempt;
* the per-day volume monitor is a stateful aggregation (one state row per
  requested day) whose complete result replaces the output table.

No watermark is set: late documents (backfills weeks or years old) must
still change the facts, and the only unbounded state, the volume monitor's,
holds one row per day.  ``run_available`` processes everything available and
stops (``availableNow``), which suits scheduled incremental runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ratewise.functions.calendar import month_start
from ratewise.operators.current import current_rates
from ratewise.operators.fluctuation import daily_fluctuation
from ratewise.plans import store
from ratewise.plans.audit import case_failures, rate_failures, AUDIT_COLUMNS
from ratewise.schemas import CASE_DOCS, RATE_DOCS, RATE_VALUE
from ratewise.sources.documents import (as_count_rows, as_fact_rows, case_rows, rate_rows,
                                        with_rate_payload)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Ask the path's own file system, which need not be local."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(location) and files.getFileStatus(location).isFile()


def document_stream(spark: SparkSession, path: str, kind: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed rate or case documents as a stream; ``path`` as for ``table_stream``."""
    return table_stream(spark, path, RATE_DOCS if kind == "rate" else CASE_DOCS, max_files_per_trigger)


def table_stream(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table as a stream of its files.

    ``path`` is a folder of Parquet files, whatever its name, or a single file.
    Streams read folders only, so a single file is picked out of its own folder.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        path, _, name = path.rpartition("/")
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(path)


def run_available(query_builder, checkpoint: str) -> StreamingQuery:
    """Start with ``availableNow`` and wait until everything available is processed."""
    q = (query_builder.option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def stream_rate_facts(spark: SparkSession, docs_path: str, fact_store: str, checkpoint: str,
                      staging_root: str, max_files_per_trigger: int | None = None,
                      after_batch=None) -> StreamingQuery:
    """Upsert the rows of every good rate fetch into the store, batch by batch."""
    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = as_fact_rows(rate_rows(batch))
        touched = store.upsert(session, fact_store, store.RATES, rows,
                               f"{staging_root}/batch-{batch_id}")
        if after_batch is not None and touched:
            after_batch(session, touched, batch_id)

    stream = document_stream(spark, docs_path, "rate", max_files_per_trigger)
    return run_available(stream.writeStream.foreachBatch(upsert_batch), checkpoint)


def stream_case_facts(spark: SparkSession, docs_path: str, fact_store: str, checkpoint: str,
                      staging_root: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Upsert kept case records into the store; late and revised counts included."""
    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        rows = as_count_rows(case_rows(batch))
        store.upsert(batch.sparkSession, fact_store, store.COUNTS, rows,
                     f"{staging_root}/batch-{batch_id}")

    stream = document_stream(spark, docs_path, "case", max_files_per_trigger)
    return run_available(stream.writeStream.foreachBatch(upsert_batch), checkpoint)


def stream_rows_per_date(spark: SparkSession, docs_path: str, output: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running count of rate entries and good fetches per requested day."""
    stream = document_stream(spark, docs_path, "rate", max_files_per_trigger)
    parsed = with_rate_payload(stream).select(
        "feed_date", "good", F.when(F.col("good"), F.size("entries")).alias("n"))
    counts = parsed.groupBy("feed_date").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("entries"),
        F.count(F.when(F.col("good"), F.lit(1))).cast("bigint").alias("fetches"))

    def replace_output(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    writer = counts.writeStream.outputMode("complete").foreachBatch(replace_output)
    return run_available(writer, checkpoint)


def read_rows_per_date(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).where((F.col("entries") > 0) & (F.col("fetches") > 0)).select(
        "feed_date", "entries", "fetches")


def stream_failures(spark: SparkSession, docs_path: str, kind: str, audit: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append failed fetches and rejected records of one feed kind to the audit folder."""
    report = rate_failures if kind == "rate" else case_failures

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        report(batch).write.mode("overwrite").parquet(f"{audit}/kind={kind}/batch_id={batch_id}")

    stream = document_stream(spark, docs_path, kind, max_files_per_trigger)
    return run_available(stream.writeStream.foreachBatch(write_batch), checkpoint)


def read_failures(spark: SparkSession, audit: str) -> DataFrame:
    return spark.read.parquet(audit).select(*AUDIT_COLUMNS)


LAST_SEEN = T.StructType([
    T.StructField("country_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("value", RATE_VALUE),
    T.StructField("month", T.DateType()),
])


def last_seen_path(ranking: str) -> str:
    """Where the per-month last observations that seed a ranking refresh are kept."""
    return ranking.rstrip("/") + "-last-seen"


def monthly_last_observations(facts: DataFrame) -> DataFrame:
    """Each code's last current rate in each month: ``country_id, date, value, month``.

    This summary holds one row per code and month, so finding every code's
    last observation before some month reads it instead of the fact history.  It takes the
    newest load of the last day straight from the stored facts, without reducing the other days.
    """
    last = facts.groupBy("country_id", month_start("date").alias("month")).agg(
        F.max(F.struct("date", "loaded_at", "run_id", "value")).alias("_l"))
    return last.select("country_id", F.col("_l.date").alias("date"),
                       F.col("_l.value").alias("value"), "month")


def _write_by_month(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("month").parquet(path))


def facts_of_months(spark: SparkSession, fact_store: str, months: list | None) -> DataFrame:
    """The stored rates of the given months (all months for ``None``); the scan is pruned."""
    stored = store.read_store(spark, fact_store, store.RATES)
    if months is not None:
        stored = stored.where(F.col("month").isin(months))
    return stored.drop("month")


def current_rates_of_months(spark: SparkSession, fact_store: str, months: list | None) -> DataFrame:
    """Current rates of the given months of a store (all months for ``None``); the scan is pruned."""
    return current_rates(facts_of_months(spark, fact_store, months))


def build_daily_ranking(spark: SparkSession, fact_store: str, ranking: str) -> None:
    """Compute the daily fluctuation ranking and its seed summary from the whole store."""
    facts = facts_of_months(spark, fact_store, None)
    _write_by_month(monthly_last_observations(facts), last_seen_path(ranking))
    _write_by_month(daily_fluctuation(current_rates(facts)).withColumn("month", month_start("date")), ranking)


def months_to_rerank(spark: SparkSession, ranking: str, touched: list) -> list:
    """The touched months plus, per code, the first later month it appears in.

    A changed rate moves its own day's coefficient and that of the code's next
    observation, which may lie in a later month; no other day changes.  The
    months come from the per-month summary, so the list is bounded by the
    number of months, not rows.
    """
    summary = spark.read.schema(LAST_SEEN).parquet(last_seen_path(ranking))
    following = F.lead("month").over(Window.partitionBy("country_id").orderBy("month"))
    later = summary.select("month", following.alias("next")).where(F.col("month").isin(touched))
    nexts = [r["next"] for r in later.where("next is not null").select("next").distinct().collect()]
    return sorted(set(touched) | set(nexts))


def update_daily_ranking(spark: SparkSession, fact_store: str, ranking: str, touched: list) -> list:
    """Re-rank only the days a load can have changed; returns the rewritten months.

    The seed summary is first refreshed for the touched months.  Each
    re-ranked month is then computed from its own stored rows plus every
    code's last observation before it, taken from the summary, so earlier
    history is never rescanned and untouched months keep their ranking.
    """
    _write_by_month(monthly_last_observations(facts_of_months(spark, fact_store, touched)),
                    last_seen_path(ranking))
    months = months_to_rerank(spark, ranking, touched)
    summary = spark.read.schema(LAST_SEEN).parquet(last_seen_path(ranking))
    before = F.lag(F.struct("date", "value")).over(Window.partitionBy("country_id").orderBy("month"))
    seeds = (summary.withColumn("_l", before).where(F.col("month").isin(months) & F.col("_l").isNotNull())
             .select("country_id", F.col("_l.value").alias("value"), F.col("_l.date").alias("date")))
    rows = current_rates_of_months(spark, fact_store, months).unionByName(seeds) \
        .dropDuplicates(["country_id", "date"])
    ranked = daily_fluctuation(rows).withColumn("month", month_start("date")) \
        .where(F.col("month").isin(months))
    _write_by_month(ranked, ranking)
    return months


def read_daily_ranking(spark: SparkSession, ranking: str) -> DataFrame:
    return spark.read.parquet(ranking).select("country_id", "delta_coef", "date", "place")


def stream_daily_fluctuation(spark: SparkSession, docs_path: str, fact_store: str, ranking: str,
                             checkpoint: str, staging_root: str,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Load rate documents as they land and keep the daily ranking current.

    The ranking must first be built with ``build_daily_ranking``; each batch
    then re-ranks only the months it can have changed.
    """
    def refresh(session: SparkSession, touched: list, batch_id: int) -> None:
        update_daily_ranking(session, fact_store, ranking, touched)

    return stream_rate_facts(spark, docs_path, fact_store, checkpoint, staging_root,
                             max_files_per_trigger, after_batch=refresh)
