"""Query plans stay in the JVM and read only what they need."""

import contextlib
import io
import re

import pytest

from ratewise.plans import audit, jobs, reports
from ratewise.sources.tables import read_table
from tests.conftest import tables

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas",
                    "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


DOCUMENT_JOBS = {
    "parse_rate_documents": jobs.parse_rate_documents_job,
    "parse_case_documents": jobs.parse_case_documents_job,
    "screen_case_names": jobs.screen_case_names_job,
    "successful_rate_prefix": jobs.successful_rate_prefix_job,
    "build_feed_requests": jobs.build_feed_requests_job,
}


# Gap filling is a table function that SQL calls on any table; Spark has no such function of its own.
PYTHON_ALLOWED = {"seven_day_new_cases"}


def test_a_two_column_report_reads_two_columns(spark):
    text = plan_text(reports.late_load_report(spark, tables("sf0.001")))
    assert "ReadSchema: struct<date:date,loaded_at:timestamp>" in text


def test_document_window_filters_reach_the_scan(spark):
    text = plan_text(jobs.successful_rate_prefix_job(spark, tables("sf0.001")))
    assert "PushedFilters: [IsNotNull(feed_date), GreaterThanOrEqual(feed_date,2022-12-01)" in text


def test_hot_keys_are_combined_before_the_shuffle(spark):
    text = plan_text(reports.weekly_fluctuation_report(spark, tables("sf0.001")))
    assert "partial_max(struct(loaded_at" in text


# Volume anomalies compare each loaded date with the 30 loaded dates before
# it; the window runs over one row per loaded date, so it has no key to split on.
UNKEYED_WINDOW_ALLOWED = {"volume_anomaly_dates"}


def unkeyed_windows(text: str) -> list[str]:
    """Window specs whose first part is an ordering or a frame, i.e. with no partition key."""
    specs = re.findall(r"windowspecdefinition\(([^,)]*)", text)
    return [s for s in specs
            if s.startswith("specifiedwindowframe") or " ASC" in s or " DESC" in s]


@pytest.mark.parametrize("job", [reports.average_series_report, reports.count_series_report])
def test_charts_filter_to_their_dates_before_reducing(spark, job):
    text = plan_text(job(spark, tables("sf0.001")))
    assert "GreaterThanOrEqual(date,ScalarSubquery" in text


@pytest.mark.parametrize("name", ["parse_rate_documents", "parse_case_documents", "screen_case_names"])
def test_bodies_are_parsed_by_one_operator(spark, name):
    nodes = plan_text(DOCUMENT_JOBS[name](spark, tables("sf0.001"))).split("\n\n")
    assert sum("from_json" in node for node in nodes) == 1


def test_failure_filters_come_after_the_parse(spark):
    for kind, failures in (("rate_docs", audit.rate_failures), ("case_docs", audit.case_failures)):
        nodes = plan_text(failures(read_table(spark, tables("sf0.001"), kind))).split("\n\n")
        assert not any("from_json" in node for node in nodes if "Filter" in node.split("\n")[0])
