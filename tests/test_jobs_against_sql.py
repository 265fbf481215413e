"""Loads, streams, audits and round trips must end with the rows their reference SQL states."""

import pytest

from ratewise.plans import jobs
from ratewise.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows
from tests.conftest import tables

JOBS = {
    "parse_rate_documents": jobs.parse_rate_documents_job,
    "parse_case_documents": jobs.parse_case_documents_job,
    "screen_case_names": jobs.screen_case_names_job,
    "successful_rate_prefix": jobs.successful_rate_prefix_job,
    "build_feed_requests": jobs.build_feed_requests_job,
    "load_failure_report": jobs.load_failure_report_job,
    "stream_load_failures": jobs.stream_load_failures_job,
    "load_rate_feed": jobs.load_rate_feed_job,
    "load_case_feed": jobs.load_case_feed_job,
    "stream_rate_feed": jobs.stream_rate_feed_job,
    "stream_case_revisions": jobs.stream_case_revisions_job,
    "stream_rows_per_date": jobs.stream_rows_per_date_job,
    "stream_daily_fluctuation": jobs.stream_daily_fluctuation_job,
    "backfill_rates_from_date": jobs.backfill_rates_from_date_job,
    "reconcile_rate_loads": jobs.reconcile_rate_loads_job,
    "reconcile_case_loads": jobs.reconcile_case_loads_job,
    "stage_and_bulk_load": jobs.stage_and_bulk_load_job,
    "relational_round_trip": jobs.relational_round_trip_job,
    "maintain_currency_dim": jobs.maintain_currency_dim_job,
    "missing_dates_to_as_of": jobs.missing_dates_to_as_of_job,
    "monitor_fact_loads": jobs.monitor_fact_loads_job,
    "nightly_refresh": jobs.nightly_refresh_job,
    "quarantine_implausible_rates": jobs.quarantine_rates_job,
    "calendar_load_report": jobs.calendar_load_report_job,
    "weekly_ranking_changes": jobs.weekly_ranking_changes_job,
    "profile_feed_documents": jobs.profile_feed_documents_job,
    "codes_gained_and_lost": jobs.codes_between_months_job,
    "roll_back_load_run": jobs.roll_back_load_run_job,
}


def test_failure_report_matches_reference_sql_on_truncated_bodies(spark):
    import datetime as dt

    from ratewise.schemas import RATE_DOCS
    from ratewise.session import new_work_dir
    from ratewise.sources.tables import read_table, table_path
    from tests.compare import TABLE_NAMES

    src, folder = tables("odd"), new_work_dir(spark, "test-truncated")
    # Made-up documents whose bodies were cut off mid-transfer.
    cut = spark.createDataFrame([
        (9_000_001, "fx-cut", dt.date(2022, 12, 3), dt.datetime(2022, 12, 4), 200,
         '{"base": "USD", "rates": {"GBP": 0.8'),
        (9_000_002, "fx-cut", dt.date(2022, 12, 4), dt.datetime(2022, 12, 5), 200, '{"rates": '),
    ], RATE_DOCS)
    for name in TABLE_NAMES:
        df = read_table(spark, src, name)
        if name == "rate_docs":
            df = df.unionByName(cut)
        df.write.parquet(table_path(folder, name))
    got = jobs.load_failure_report_job(spark, folder)
    assert got.where("feed = 'fx-cut' AND stage = 'parse'").count() == 2
    assert_same_rows(got, reference_sql()["load_failure_report"], folder)
