"""Jobs that keep state: loads, reconciliation, streams, staging, audits.

Each job takes a session and the folder holding the source tables.  Its
stored tables (fact stores, calendar, dimension, audit and monitoring
tables, checkpoints, staging) live in a fresh folder under the cluster's
shared checkpoint folder (``session.new_work_dir``).  A job that starts from
the given tables first adopts them into its stores, then runs the same code
a scheduled run would run against existing stores, and returns the stored
result as a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import dimension, history, profiling, quality
from ratewise.operators.current import current_rates
from ratewise.plans import audit, calendar, loads, store, summaries, views
from ratewise.schemas import CURRENCY_DIM, FX_RATES
from ratewise.session import new_work_dir, prepare_session
from ratewise.sources import relational, requests, staging
from ratewise.sources.documents import as_fact_rows, case_rows, rate_rows
from ratewise.sources.tables import read_table, table_path
from ratewise.streaming import changes, feeds

FEED_START = dt.date(2022, 12, 1)
FEED_AS_OF = dt.date(2023, 2, 1)
HEALTH_AS_OF = dt.date(2023, 1, 1)
BACKFILL_START = dt.date(2022, 10, 1)
FAULTY_RUN = 4294972296


class Workspace:
    """Paths of one job run under the shared checkpoint folder."""

    def __init__(self, spark: SparkSession, name: str):
        self.root = new_work_dir(spark, name)

    def __call__(self, *parts: str) -> str:
        return "/".join([self.root, *parts])


def _start(spark: SparkSession, name: str) -> Workspace:
    prepare_session(spark)
    return Workspace(spark, name)


def _adopt(spark: SparkSession, tables: str, ws: Workspace, kind: store.FactKind,
           reduce: bool = True) -> str:
    path = ws("facts", kind.name)
    store.create_store(read_table(spark, tables, kind.name), path, kind, reduce=reduce)
    return path


def _stored(spark: SparkSession, path: str, kind: store.FactKind, columns: list[str]) -> DataFrame:
    return store.read_store(spark, path, kind).select(*columns)


RATE_LOAD_COLUMNS = ["country_id", "value", "date", "loaded_at"]
CASE_LOAD_COLUMNS = ["country_name", "confirmed", "deaths", "recovered", "date", "loaded_at"]


# Document parsing and audits -------------------------------------------------

def parse_rate_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    """One row per rates member of every good rate fetch."""
    prepare_session(spark)
    rows = rate_rows(read_table(spark, tables, "rate_docs"))
    return rows.select("fetch_id", "feed", "country_id", "value", "date")


def parse_case_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    """Clean case rows of every good case fetch."""
    prepare_session(spark)
    return case_rows(read_table(spark, tables, "case_docs")).select(
        "fetch_id", "country_name", "confirmed", "deaths", "recovered", "date")


def screen_case_names_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every name the case feed sent: kept, repaired or dropped, with reason and record count."""
    prepare_session(spark)
    return audit.screen_names(read_table(spark, tables, "case_docs"))


def profile_feed_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    """Which fields both feeds really send, with which types and since when."""
    prepare_session(spark)
    return profiling.profile_documents(read_table(spark, tables, "rate_docs"), "rate_docs").unionByName(
        profiling.profile_documents(read_table(spark, tables, "case_docs"), "case_docs"))


def successful_rate_prefix_job(spark: SparkSession, tables: str, start=FEED_START,
                               end=FEED_AS_OF) -> DataFrame:
    """Per rate feed, how many days a day-by-day load gets through before its first failed day."""
    prepare_session(spark)
    return audit.successful_prefix(read_table(spark, tables, "rate_docs"), start, end)


def build_feed_requests_job(spark: SparkSession, tables: str, start=FEED_START,
                            end=FEED_AS_OF) -> DataFrame:
    """URLs to fetch: one per rate feed and day, one per case feed and start date."""
    prepare_session(spark)
    return requests.feed_requests(read_table(spark, tables, "rate_docs"),
                                  read_table(spark, tables, "case_docs"), start, end)


def load_failure_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """Append failed fetches and rejected records (with their input) to an audit table."""
    ws = _start(spark, "load-failures")
    report = audit.load_failures(read_table(spark, tables, "rate_docs"),
                                 read_table(spark, tables, "case_docs"), keep_input=True)
    report.withColumn("recorded_at", F.current_timestamp()).write.mode("append").parquet(ws("audit"))
    return spark.read.parquet(ws("audit")).select(*audit.AUDIT_COLUMNS)


# Loads and reconciliation ----------------------------------------------------

def load_rate_feed_job(spark: SparkSession, tables: str, start=FEED_START,
                       as_of=FEED_AS_OF) -> DataFrame:
    """Load the window's rate documents into a month store; a feed stops at its first failed day."""
    ws = _start(spark, "load-rate-feed")
    facts = _adopt(spark, tables, ws, store.RATES)
    loads.load_rate_feed(spark, read_table(spark, tables, "rate_docs"), facts, start, as_of,
                         ws("staging"), ws("failures"))
    return _stored(spark, facts, store.RATES, RATE_LOAD_COLUMNS)


def load_case_feed_job(spark: SparkSession, tables: str) -> DataFrame:
    """Load screened case records into a month-partitioned store and record the rejected ones."""
    ws = _start(spark, "load-case-feed")
    facts = _adopt(spark, tables, ws, store.COUNTS)
    loads.load_case_feed(spark, read_table(spark, tables, "case_docs"), facts, ws("staging"),
                         ws("rejects"))
    return _stored(spark, facts, store.COUNTS, CASE_LOAD_COLUMNS)


def weekly_ranking_changes_job(spark: SparkSession, tables: str, start=FEED_START, as_of=FEED_AS_OF) -> DataFrame:
    """Load the window's rates and list the codes whose weekly place changed, from stored summaries."""
    ws = _start(spark, "ranking-changes")
    facts = _adopt(spark, tables, ws, store.RATES)
    summaries.refresh_weekly_summary(spark, facts, ws("weekly"))
    summaries.weekly_ranking(spark, ws("weekly")).write.parquet(ws("ranking-before"))
    touched = loads.load_rate_feed(spark, read_table(spark, tables, "rate_docs"), facts, start, as_of,
                                   ws("staging"), ws("failures"))
    summaries.refresh_weekly_summary(spark, facts, ws("weekly"), touched)
    return summaries.ranking_changes(spark.read.parquet(ws("ranking-before")), summaries.weekly_ranking(spark, ws("weekly")))


def codes_between_months_job(spark: SparkSession, tables: str) -> DataFrame:
    """Sketch each month's codes once, then answer for every two months from the sketches."""
    ws = _start(spark, "code-sketches")
    facts = _adopt(spark, tables, ws, store.RATES)
    summaries.refresh_code_sketches(spark, facts, ws("codes"))
    return summaries.codes_between_months(spark, ws("codes"))


def roll_back_load_run_job(spark: SparkSession, tables: str, run: int = FAULTY_RUN) -> DataFrame:
    """Take one load run out of the stored rates; returns what each rate it touched was and becomes."""
    ws = _start(spark, "roll-back")
    facts = _adopt(spark, tables, ws, store.RATES, reduce=False)
    store.remove_run(spark, facts, store.RATES, run, ws("removed"))
    return history.run_removal(store.read_store(spark, facts, store.RATES), spark.read.parquet(ws("removed")))


def reconcile_rate_loads_job(spark: SparkSession, tables: str) -> DataFrame:
    """Adopt the raw rate facts, then collapse repeated loads month by month."""
    ws = _start(spark, "reconcile-rates")
    facts = _adopt(spark, tables, ws, store.RATES, reduce=False)
    store.reconcile(spark, facts, store.RATES)
    return _stored(spark, facts, store.RATES, ["country_id", "value", "date", "run_id", "loaded_at"])


def reconcile_case_loads_job(spark: SparkSession, tables: str) -> DataFrame:
    """Adopt the raw case facts, then collapse repeated loads month by month."""
    ws = _start(spark, "reconcile-cases")
    facts = _adopt(spark, tables, ws, store.COUNTS, reduce=False)
    store.reconcile(spark, facts, store.COUNTS)
    return _stored(spark, facts, store.COUNTS,
                   ["country_name", "confirmed", "deaths", "recovered", "date", "run_id", "loaded_at"])


def backfill_rates_from_date_job(spark: SparkSession, tables: str, start=BACKFILL_START) -> DataFrame:
    """Load every good rate fetch from a start date, one month at a time, resuming after a stop."""
    ws = _start(spark, "backfill-rates")
    facts = _adopt(spark, tables, ws, store.RATES)
    loads.backfill_rates_from_date(spark, read_table(spark, tables, "rate_docs"), facts, start,
                                   ws("progress"), ws("staging"))
    return _stored(spark, facts, store.RATES, RATE_LOAD_COLUMNS)


# Streams ----------------------------------------------------------------------

def stream_rate_feed_job(spark: SparkSession, tables: str) -> DataFrame:
    """Stream landed rate documents into the rate store, upserting each micro-batch."""
    ws = _start(spark, "stream-rates")
    facts = _adopt(spark, tables, ws, store.RATES)
    feeds.stream_rate_facts(spark, table_path(tables, "rate_docs"), facts, ws("checkpoint"),
                            ws("staging"))
    return _stored(spark, facts, store.RATES, RATE_LOAD_COLUMNS)


def stream_case_revisions_job(spark: SparkSession, tables: str) -> DataFrame:
    """Stream case documents into the case store; late and revised counts win by load time."""
    ws = _start(spark, "stream-cases")
    facts = _adopt(spark, tables, ws, store.COUNTS)
    feeds.stream_case_facts(spark, table_path(tables, "case_docs"), facts, ws("checkpoint"),
                            ws("staging"))
    return _stored(spark, facts, store.COUNTS, CASE_LOAD_COLUMNS)


def stream_rows_per_date_job(spark: SparkSession, tables: str) -> DataFrame:
    """A running count of rate entries and good fetches per requested day as documents stream in."""
    ws = _start(spark, "stream-volume")
    feeds.stream_rows_per_date(spark, table_path(tables, "rate_docs"), ws("volume"),
                               ws("checkpoint"))
    return feeds.read_rows_per_date(spark, ws("volume"))


def stream_load_failures_job(spark: SparkSession, tables: str) -> DataFrame:
    """Stream failed fetches and rejected records of both feeds into an audit table."""
    ws = _start(spark, "stream-failures")
    for kind, name in (("rate", "rate_docs"), ("case", "case_docs")):
        feeds.stream_failures(spark, table_path(tables, name), kind, ws("audit"),
                              ws("checkpoint", kind))
    return feeds.read_failures(spark, ws("audit"))


def stream_daily_fluctuation_job(spark: SparkSession, tables: str) -> DataFrame:
    """Keep the daily fluctuation ranking current while rate documents stream in."""
    ws = _start(spark, "stream-ranking")
    facts = _adopt(spark, tables, ws, store.RATES)
    feeds.build_daily_ranking(spark, facts, ws("ranking"))
    feeds.stream_daily_fluctuation(spark, table_path(tables, "rate_docs"), facts, ws("ranking"),
                                   ws("checkpoint"), ws("staging"))
    return feeds.read_daily_ranking(spark, ws("ranking"))


def stream_rate_changes_job(spark: SparkSession, tables: str) -> DataFrame:
    """Follow loaded facts and landed documents in one stream and rank each day's changes from per-code state."""
    ws = _start(spark, "stream-changes")
    facts = feeds.table_stream(spark, table_path(tables, "fx_rates"), FX_RATES)
    landed = as_fact_rows(rate_rows(feeds.document_stream(spark, table_path(tables, "rate_docs"), "rate")))
    changes.stream_rate_changes(facts.unionByName(landed), ws("changes"), ws("checkpoint"))
    return changes.read_rate_changes(spark, ws("changes"))


# Staging and relational round trip ------------------------------------------

def stage_and_bulk_load_job(spark: SparkSession, tables: str) -> DataFrame:
    """Stage the rate facts as headerless CSV, then bulk-load the file into a typed table."""
    ws = _start(spark, "stage-load")
    staging.stage_csv(read_table(spark, tables, "fx_rates"), ws("staged"))
    return staging.bulk_load(spark, ws("staged"), ws("loaded"))


def relational_round_trip_job(spark: SparkSession, tables: str, partitions: int = 8) -> DataFrame:
    """Write current rates to an embedded relational database and read them back by date ranges."""
    ws = _start(spark, "jdbc")
    rates = current_rates(read_table(spark, tables, "fx_rates"))
    url = relational.embedded_url(ws("db"))
    relational.write_table(rates, url, "CURRENT_RATES", driver=relational.EMBEDDED_DRIVER)
    lo, hi = rates.agg(F.min("date"), F.max("date")).first()
    back = relational.read_by_date(spark, url, "CURRENT_RATES", lo or FEED_START, hi or FEED_START,
                                   partitions, driver=relational.EMBEDDED_DRIVER)
    return back.select("country_id", F.col("value").cast("decimal(24,12)").alias("value"),
                       F.col("date").cast("date").alias("date"))


# Dimension, calendar and monitoring -------------------------------------------

def maintain_dimension(spark: SparkSession, dim_path: str, fx_rates: DataFrame,
                       covid_counts: DataFrame, staging_root: str) -> tuple[int, int]:
    """Append unseen codes, then unseen countries, to the stored dimension.

    Each backfill is staged before it is appended, so the append never
    reads the folder it writes.  Returns the numbers of rows added.
    """
    added = []
    for step, backfill, facts in (("codes", dimension.backfill_codes, fx_rates),
                                  ("countries", dimension.backfill_countries, covid_counts)):
        current = spark.read.schema(CURRENCY_DIM).parquet(dim_path)
        staged = f"{staging_root}/{step}"
        backfill(current, facts).write.mode("overwrite").parquet(staged)
        new = spark.read.schema(CURRENCY_DIM).parquet(staged)
        n = new.count()
        if n:
            new.write.mode("append").parquet(dim_path)
        added.append(n)
    return added[0], added[1]


def maintain_currency_dim_job(spark: SparkSession, tables: str) -> DataFrame:
    """Store the dimension, then add unseen fact codes and unseen case countries once each."""
    ws = _start(spark, "dimension")
    read_table(spark, tables, "currency_dim").write.parquet(ws("currency_dim"))
    maintain_dimension(spark, ws("currency_dim"), read_table(spark, tables, "fx_rates"),
                       read_table(spark, tables, "covid_counts"), ws("staging"))
    return spark.read.schema(CURRENCY_DIM).parquet(ws("currency_dim"))


def missing_dates_to_as_of_job(spark: SparkSession, tables: str, as_of=FEED_AS_OF) -> DataFrame:
    """Extend the stored report calendar to the day before ``as_of``, then list gaps."""
    ws = _start(spark, "calendar")
    calendar.write_calendar(calendar.build_calendar(spark), ws("calendar"))
    calendar.extend_stored_calendar(spark, ws("calendar"), calendar.REPORT_CALENDAR_START,
                                    as_of - dt.timedelta(days=1), ws("staging"))
    cal = calendar.read_calendar(spark, ws("calendar"))
    return quality.missing_dates(read_table(spark, tables, "fx_rates"), cal, as_of)


def health_lines(facts: dict, cal: DataFrame, as_of) -> DataFrame:
    lines = [quality.fact_health_line(name, df, cal, as_of) for name, df in facts.items()]
    out = lines[0]
    for line in lines[1:]:
        out = out.unionByName(line)
    return out


def append_monitoring(lines: DataFrame, path: str, run_date) -> DataFrame:
    """Store one run date's health lines; a rerun replaces them."""
    (lines.withColumn("run_date", F.lit(run_date)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(path))
    return lines.sparkSession.read.parquet(path).where(F.col("run_date") == F.lit(run_date))


def monitor_fact_loads_job(spark: SparkSession, tables: str, as_of=HEALTH_AS_OF) -> DataFrame:
    """Append one health line per fact table to the monitoring table and return them."""
    ws = _start(spark, "monitor")
    facts = {"fx_rates": read_table(spark, tables, "fx_rates"),
             "covid_counts": read_table(spark, tables, "covid_counts")}
    lines = health_lines(facts, calendar.build_calendar(spark), as_of)
    stored = append_monitoring(lines, ws("monitoring"), as_of)
    return stored.select("fact", "missing_dates", "rows_cnt", "days_cnt", "last_date")


class StepFailed(RuntimeError):
    pass


def nightly_refresh(spark: SparkSession, rate_docs: DataFrame, case_docs: DataFrame,
                    rate_store: str, case_store: str, dim_path: str, calendar_path: str,
                    monitoring: str, steps_log: str, work: str, start, as_of) -> DataFrame:
    """Load rates, then cases, maintain the dimension, extend the calendar, log health.

    Every step's outcome is appended to ``steps_log``; a failed step is
    recorded and then raised, so later steps do not run on partial input.
    Returns the health lines appended to ``monitoring`` for this run.
    """
    def record(step: str, status: str, detail: str) -> None:
        spark.createDataFrame([(as_of, step, status, detail, dt.datetime.now(dt.timezone.utc))],
                              "run_date date, step string, status string, detail string, "
                              "recorded_at timestamp").write.mode("append").parquet(steps_log)

    plan = [
        ("load_rates", lambda: loads.load_rate_feed(spark, rate_docs, rate_store, start, as_of,
                                                    f"{work}/staging/rates", f"{work}/failures")),
        ("load_cases", lambda: loads.load_case_feed(spark, case_docs, case_store,
                                                    f"{work}/staging/cases", f"{work}/rejects")),
        ("dimension", lambda: maintain_dimension(
            spark, dim_path, store.read_store(spark, rate_store, store.RATES),
            store.read_store(spark, case_store, store.COUNTS), f"{work}/staging/dimension")),
        ("calendar", lambda: calendar.extend_stored_calendar(
            spark, calendar_path, calendar.REPORT_CALENDAR_START, as_of - dt.timedelta(days=1),
            f"{work}/staging/calendar")),
        ("health", lambda: append_monitoring(health_lines(
            {"fx_rates": store.read_store(spark, rate_store, store.RATES).drop("month"),
             "covid_counts": store.read_store(spark, case_store, store.COUNTS).drop("month")},
            calendar.read_calendar(spark, calendar_path), as_of), monitoring, as_of)),
    ]
    for step, run in plan:
        try:
            result = run()
        except Exception as exc:
            record(step, "failed", str(exc))
            raise StepFailed(f"nightly refresh stopped at {step}") from exc
        record(step, "ok", str(result))
    return result


def nightly_refresh_job(spark: SparkSession, tables: str, start=FEED_START,
                        as_of=FEED_AS_OF) -> DataFrame:
    """Load both feeds, maintain the dimension, extend the calendar, log a health line per fact."""
    ws = _start(spark, "nightly")
    rate_store = _adopt(spark, tables, ws, store.RATES)
    case_store = _adopt(spark, tables, ws, store.COUNTS)
    read_table(spark, tables, "currency_dim").write.parquet(ws("currency_dim"))
    calendar.write_calendar(calendar.build_calendar(spark), ws("calendar"))
    out = nightly_refresh(spark, read_table(spark, tables, "rate_docs"),
                          read_table(spark, tables, "case_docs"), rate_store, case_store,
                          ws("currency_dim"), ws("calendar"), ws("monitoring"), ws("steps"),
                          ws("work"), start, as_of)
    return out.select("fact", "rows", "missing_dates", "rows_cnt", "days_cnt", "last_date")


def quarantine_rates_job(spark: SparkSession, tables: str) -> DataFrame:
    """Part the current rates into a table of implausible ones, with reasons, and one of clean ones."""
    ws = _start(spark, "quarantine")
    history.assess_rates(current_rates(read_table(spark, tables, "fx_rates"))).write.parquet(ws("assessed"))
    assessed = spark.read.parquet(ws("assessed"))
    assessed.where("reason is null").select("country_id", "value", "date").write.parquet(ws("clean"))
    assessed.where("reason is not null").write.parquet(ws("quarantined"))
    return spark.read.parquet(ws("quarantined"))


# Views, SQL and charts ----------------------------------------------------------

def refresh_report_views_job(spark: SparkSession, tables: str) -> DataFrame:
    """Register the report views over the current facts; returns each view's row count."""
    prepare_session(spark)
    names = views.register_report_views(spark, read_table(spark, tables, "fx_rates"),
                                        read_table(spark, tables, "currency_dim"),
                                        read_table(spark, tables, "covid_counts"))
    return views.view_row_counts(spark, [n for n in names if n in views.REPORT_VIEWS])


def calendar_load_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """What both facts hold for each calendar day, in SQL over the registered views."""
    prepare_session(spark)
    views.register_report_views(spark, read_table(spark, tables, "fx_rates"),
                                read_table(spark, tables, "currency_dim"),
                                read_table(spark, tables, "covid_counts"))
    return spark.sql(views.CALENDAR_LOAD_SQL)


def templated_sql_job(spark: SparkSession, tables: str, table: str = "rates", days: int = 30,
                      option: str = "average") -> DataFrame:
    """The latest-days report through templated SQL with bound parameters."""
    prepare_session(spark)
    views.register_report_views(spark, read_table(spark, tables, "fx_rates"),
                                read_table(spark, tables, "currency_dim"),
                                read_table(spark, tables, "covid_counts"))
    return views.templated_sql(spark, views.LATEST_DAYS_SQL, table=table, days=days, option=option)


def chart_series_request_job(spark: SparkSession, tables: str, argument: str | None = None,
                             days: int = 30) -> DataFrame:
    """The chart entry point: the argument picks the average or count series, one code, or SQL."""
    prepare_session(spark)
    views.register_report_views(spark, read_table(spark, tables, "fx_rates"),
                                read_table(spark, tables, "currency_dim"),
                                read_table(spark, tables, "covid_counts"))
    return views.chart_series(spark, spark.table("rates"), argument, days)
