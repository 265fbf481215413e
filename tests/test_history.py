"""Hand-worked versions, implausible rates, other bases, forecasts and case peaks."""

import datetime as dt
from decimal import Decimal

import pytest

from ratewise.operators import estimates, history
from ratewise.plans.audit import landed_rate_problems
from ratewise.schemas import FX_RATES, RATE_DOCS
from tests.fixtures import D, rates_df


def test_versions_begin_where_the_value_changes(spark):
    day, at = D(2020, 3, 5), lambda hour: dt.datetime(2020, 3, 6, hour)
    loads = [("GBP", "1", 1, 1), ("GBP", "1", 2, 2), ("GBP", None, 3, 3), ("GBP", None, 4, 4), ("GBP", "1", 5, 5),
             ("GBP", "9", 4, 5), ("USD", None, 1, 1)]
    facts = spark.createDataFrame([(c, v and Decimal(v), day, run, at(h)) for c, v, run, h in loads * 2], FX_RATES)
    found = sorted((r.country_id, r.version, r.value, r.valid_from.hour, r.valid_to and r.valid_to.hour)
                   for r in history.rate_versions(facts).collect())
    assert found == [("GBP", 1, 1, 1, 3), ("GBP", 2, None, 3, 5), ("GBP", 3, 1, 5, None), ("USD", 1, None, 1, None)]


def test_spikes_need_both_neighbours_and_new_levels_pass(spark):
    values = ["1", "10.1", "1", "0", "10", "1", "20", "21", "3", "300"]
    rates = rates_df(spark, [("GBP", v, D(2020, 3, i)) for i, v in enumerate(values, 1)])
    found = {r.date.day: (r.reason, r.previous_value, r.next_value) for r in history.assess_rates(rates).collect()}
    assert len(found) == len(values)
    assert {day: row for day, row in found.items() if row[0]} == {2: ("spike", 1, 1), 4: ("not_positive", 1, 10)}


def test_rebasing_uses_the_last_quote_above_zero(spark):
    rates = rates_df(spark, [("GBP", "3", D(2020, 3, 1)), ("QRX", "2", D(2020, 3, 2)), ("QRX", "0", D(2020, 3, 3)),
                             ("GBP", "3", D(2020, 3, 4)), ("QRX", "4", D(2020, 3, 5)), ("GBP", "3", D(2020, 3, 9))])
    found = sorted((r.country_id, r.date.day, r.base_date and r.base_date.day, r.rebased)
                   for r in history.rebase_rates(rates, "QRX").collect())
    assert found == [("GBP", 1, None, None), ("GBP", 4, 2, 1.5), ("GBP", 9, 5, 0.75),
                     ("QRX", 2, 2, 1.0), ("QRX", 3, 2, 0.0), ("QRX", 5, 5, 1.0)]


def test_a_straight_line_is_forecast_without_error(spark):
    rates = rates_df(spark, [("GBP", str(i), D(2020, 3, i)) for i in range(1, 13)] + [("USD", "1", D(2020, 3, 1))])
    row, = estimates.backtest_forecast(rates).collect()
    assert (row.country_id, row.forecasts, row.line_error) == ("GBP", 2, 0)
    assert row.repeat_error == pytest.approx(2 / 23, abs=1e-6)


def test_landed_rates_are_missing_outdated_or_replaced(spark):
    day, at = D(2020, 3, 5), lambda hour: dt.datetime(2020, 3, 6, hour)
    # A made-up document with one rate for each outcome.
    body = '{"rates": {"NEW": 1, "OLD": 2, "LATER": 3, "SAME": 4, "NONE": null}}'
    docs = spark.createDataFrame([(7, "fx", day, at(5), 200, body), (8, "fx", day, at(9), 500, body)], RATE_DOCS)
    facts = spark.createDataFrame([(c, v, day, 1, at(h)) for c, v, h in [
        ("OLD", Decimal(9), 1), ("LATER", Decimal(9), 6), ("SAME", Decimal(4), 1), ("NONE", None, 1),
        ("OTHER", Decimal(1), 1)]], FX_RATES)
    found = {r.country_id: r.problem for r in landed_rate_problems(docs, facts).collect()}
    assert found == {"NEW": "missing", "OLD": "outdated", "LATER": "replaced"}
