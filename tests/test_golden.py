"""Hand-worked results on small inputs: ranking traps, loose matching, checks, series."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ratewise.operators import dimension, fluctuation, quality, series
from ratewise.plans.calendar import build_calendar
from tests.fixtures import D, cases_df, currencies_df, fact_rows, rates_df


def as_set(df, *cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_daily_fluctuation_rounds_only_the_previous_value(spark):
    got = {(r.country_id, r.date): (r.delta_coef, r.place)
           for r in fluctuation.daily_fluctuation(rates_df(spark)).collect()}
    assert got[("ZZZ", D(2020, 3, 6))] == (None, 1)
    assert got[("USD", D(2020, 3, 6))] == (0.0, 2)
    assert got[("BTC", D(2020, 3, 6))] == (pytest.approx(0.008929), 3)
    assert got[("GBP", D(2020, 3, 6))] == (pytest.approx(0.02381), 4)
    assert got[("KRW", D(2020, 3, 6))] == (pytest.approx(0.055556), 5)
    assert got[("USD", D(2020, 3, 8))] == (0.0, 1)
    assert got[("GBP", D(2020, 3, 8))] == (pytest.approx(0.02381), 2)
    firsts = [v for (c, d), v in got.items() if d == D(2020, 3, 5)]
    assert firsts == [(None, 1)] * 5
    assert len(got) == 12


def test_weekly_fluctuation_merges_years_and_puts_nulls_first(spark):
    got = {(r.country_id, r.week_num): (r.delta_coef, r.place)
           for r in fluctuation.weekly_fluctuation(rates_df(spark)).collect()}
    assert got[("ZZZ", 9)] == (None, 1)
    assert got[("BTC", 9)] == (0.0, 2) and got[("USD", 9)] == (0.0, 2)
    assert got[("GBP", 9)] == (pytest.approx(0.095238, abs=1e-6), 3)
    assert got[("KRW", 9)] == (pytest.approx(0.222222, abs=1e-6), 4)
    assert got[("GBP", 10)] == (0.0, 1) and got[("USD", 10)] == (0.0, 1)
    assert len(got) == 7


def test_backfills_add_unseen_codes_and_countries_once(spark):
    dim = currencies_df(spark)
    codes = dimension.backfill_codes(dim, fact_rows(spark))
    assert as_set(codes, "cur_id", "country") == {("BTC", None), ("ZZZ", None)}
    dim2 = dim.unionByName(codes)
    countries = dimension.backfill_countries(dim2, cases_df(spark))
    assert as_set(countries, "cur_id", "country") == {(None, "France")}
    dim3 = dim2.unionByName(countries)
    assert dimension.backfill_codes(dim3, fact_rows(spark)).count() == 0
    assert dimension.backfill_countries(dim3, cases_df(spark)).count() == 0


def test_seeded_dimension_keeps_repeats_and_feeds_the_backfills(spark):
    seed = [("GBP", "United Kingdom"), ("KRW", "Korea"), ("KRW", "Korea"), (None, "Nowhere")]
    dim = dimension.dimension_from_rows(spark, seed)
    assert sorted(map(tuple, dim.collect()), key=str) == sorted(seed, key=str)
    codes = dimension.backfill_codes(dim, fact_rows(spark))
    assert as_set(codes, "cur_id") == {("USD",), ("BTC",), ("ZZZ",)}


def test_missing_dates_sees_gaps_only_inside_the_calendar(spark):
    cal = build_calendar(spark, "2020-01-01", "2020-12-31")
    got = quality.missing_dates(fact_rows(spark), cal, dt.date(2020, 3, 10))
    assert sorted(r.date for r in got.collect()) == [D(2020, 3, 7), D(2020, 3, 9)]
    empty = fact_rows(spark).where(F.lit(False))
    assert quality.missing_dates(empty, cal, dt.date(2020, 3, 10)).count() == 0


@pytest.mark.parametrize("dates,as_of,expected", [
    ({D(2020, 3, 5), D(2020, 3, 6)}, D(2020, 3, 7), ("OK", "OK")),
    (None, D(2020, 3, 9), ("WARNING", "WARNING")),
    ({D(2020, 3, 5), D(2020, 3, 6)}, D(2020, 3, 6), ("WARNING", "WARNING")),
    ({D(2020, 3, 5)}, D(2020, 3, 5), ("WARNING", "WARNING")),
    (set(), D(2020, 3, 9), ("WARNING", "WARNING")),
])
def test_load_health_verdicts(spark, dates, as_of, expected):
    facts = fact_rows(spark)
    if dates is not None:
        facts = facts.where(F.col("date").isin(list(dates)) if dates else F.lit(False))
    row = quality.load_health(facts, as_of).collect()
    assert len(row) == 1
    assert (row[0].rows_cnt, row[0].days_cnt) == expected


def test_load_health_figures_for_an_empty_table_are_null(spark):
    row = quality.load_health(fact_rows(spark).where(F.lit(False)), D(2020, 3, 9)).first()
    assert (row.total_rows, row.distinct_dates, row.elapsed, row.recent_mean) == (None,) * 4


def test_calendar_conventions(spark):
    cal = build_calendar(spark, "2019-01-01", "2023-12-31")
    rows = {r.date: r for r in cal.collect()}
    expected = {
        D(2019, 1, 1): ("Tuesday", 0, 1, 1, "NO"), D(2019, 1, 6): ("Sunday", 1, 1, 1, "YES"),
        D(2020, 2, 29): ("Saturday", 8, 3, 1, "YES"), D(2020, 3, 9): ("Monday", 10, 1, 2, "NO"),
        D(2020, 3, 10): ("Tuesday", 10, 2, 2, "NO"), D(2020, 6, 19): ("Friday", 24, 2, 3, "NO"),
        D(2020, 9, 20): ("Sunday", 38, 3, 4, "YES"), D(2020, 12, 31): ("Thursday", 52, 3, 4, "NO"),
        D(2021, 1, 1): ("Friday", 0, 1, 1, "NO"), D(2023, 12, 31): ("Sunday", 53, 3, 4, "YES"),
    }
    for d, want in expected.items():
        r = rows[d]
        assert (r.day_name, r.week_num, r.decade, r.quarter, r.weekend) == want, d
    four_years = [r for d, r in rows.items() if d.year <= 2022]
    assert len(four_years) == 1461
    assert sum(r.weekend == "YES" for r in four_years) == 417
    assert sum(r.week_num == 0 for r in four_years) == 12
    assert build_calendar(spark, "2020-01-02", "2020-01-01").count() == 0


def test_week_number_equals_sunday_based_strftime(spark):
    cal = build_calendar(spark, "1990-01-01", "2040-12-31").select("date", "week_num").collect()
    assert all(int(r.date.strftime("%U")) == r.week_num for r in cal)


def test_chart_series_over_the_latest_two_days(spark):
    rates = rates_df(spark)
    avg = {r.date: r.value for r in series.average_series(rates, 2).collect()}
    assert avg == {D(2020, 3, 6): pytest.approx(250.3760228), D(2020, 3, 8): pytest.approx(0.9)}
    cnt = {r.date: r.value for r in series.count_series(rates, 2).collect()}
    assert cnt == {D(2020, 3, 6): 5, D(2020, 3, 8): 2}
    gbp = {r.date: r.value for r in series.currency_series(rates, "gbp ", 2).collect()}
    assert gbp == {D(2020, 3, 6): Decimal("0.88"), D(2020, 3, 8): Decimal("0.8")}
