"""Audits and gap filling on small inputs, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

from ratewise.operators import quality, series
from ratewise.schemas import FX_RATES
from tests.fixtures import D, rates_df


def loads_df(spark, rows):
    """Raw rate facts from (code, value, date, run, loaded_at); made up for these tests."""
    return spark.createDataFrame(
        [(code, None if value is None else Decimal(value), date, run, loaded) for code, value, date, run, loaded in rows],
        FX_RATES)


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2020, 3, day, hour, tzinfo=dt.timezone.utc)


def test_revision_audit_lists_only_changed_values(spark):
    facts = loads_df(spark, [
        ("GBP", "0.8", D(2020, 3, 5), 1, at(5)), ("GBP", "0.9", D(2020, 3, 5), 2, at(6)),
        ("GBP", "0.8", D(2020, 3, 5), 3, at(7)), ("GBP", None, D(2020, 3, 5), 4, at(8)),
        ("USD", "1", D(2020, 3, 5), 1, at(5)), ("USD", "1", D(2020, 3, 5), 2, at(6)),
        ("KRW", "1000", D(2020, 3, 5), 1, at(5)), ("KRW", None, D(2020, 3, 5), 2, at(6))])
    (row,) = quality.revision_audit(facts).collect()
    assert (row.country_id, row.date, row.loads, row.distinct_values) == ("GBP", D(2020, 3, 5), 4, 2)
    assert (row.min_value, row.max_value) == (Decimal("0.8"), Decimal("0.9"))
    assert (row.last_loaded - row.first_loaded).days == 3


def test_duplicate_loads_are_counted_per_run(spark):
    once = ("GBP", "0.8", D(2020, 3, 5), 1, at(5))
    twice = ("GBP", None, D(2020, 3, 6), 2, at(6))
    facts = loads_df(spark, [once, twice, twice, twice, ("USD", "1", D(2020, 3, 6), 2, at(6))])
    assert [tuple(r) for r in quality.duplicate_load_audit(facts).collect()] == [(2, 2, 4)]


def test_late_loads_start_after_seven_days(spark):
    facts = loads_df(spark, [
        ("GBP", "1", D(2020, 3, 1), 1, at(8, 23)), ("GBP", "1", D(2020, 3, 1), 2, at(9)),
        ("GBP", "1", D(2020, 3, 2), 3, at(20)), ("GBP", "1", D(2020, 2, 28), 4, at(1))])
    assert [tuple(r) for r in quality.late_load_report(facts).collect()] == [(D(2020, 3, 1), 2, 18)]


def test_volume_is_compared_with_the_loaded_dates_before(spark):
    rows = [("GBP", "1", D(2020, 3, day), day, at(day)) for day in (1, 2, 4) for _ in range(10)]
    rows += [("GBP", "1", D(2020, 3, 5), 5, at(5))] * 11 + [("GBP", "1", D(2020, 3, 6), 6, at(6))] * 2
    found = quality.volume_anomalies(loads_df(spark, rows), trailing=3).collect()
    # 11 rows stay within a tenth of the mean of 10; 2 rows are far from (10 + 10 + 11) / 3.
    assert [(r.date, r.rows, round(r.trailing_mean, 3)) for r in found] == [(D(2020, 3, 6), 2, 10.333)]


def test_missing_dates_per_code_stay_inside_its_span(spark):
    found = quality.missing_dates_per_key(rates_df(spark)).collect()
    assert {tuple(r) for r in found} == {("USD", D(2020, 3, 7)), ("GBP", D(2020, 3, 7))}
