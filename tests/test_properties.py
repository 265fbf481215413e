"""Properties on generated inputs: exact reduction, gap-free ranks, no lost rates."""

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ratewise.operators import fluctuation
from ratewise.operators.current import current_rates
from ratewise.schemas import FX_RATES

CODES = st.sampled_from(["USD", "gbp", "KRW ", "XXX"])
DAYS = st.dates(min_value=dt.date(2020, 3, 4), max_value=dt.date(2020, 3, 9))
VALUES = st.one_of(st.none(), st.decimals(min_value=0, max_value=1000, places=3,
                                          allow_nan=False, allow_infinity=False))
RUNS = st.integers(min_value=1, max_value=3)
LOADS = st.sampled_from([dt.datetime(2020, 3, 10), dt.datetime(2020, 3, 11)])
FACTS = st.lists(st.tuples(CODES, VALUES, DAYS, RUNS, LOADS), max_size=30)

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def newest(rows):
    """Brute force: per (code, day) the greatest (loaded_at, run_id, value), nulls lowest."""
    best = {}
    for code, value, day, run, loaded in rows:
        rank = (loaded, run, value is not None, value if value is not None else 0)
        if (code, day) not in best or rank > best[(code, day)][0]:
            best[(code, day)] = (rank, value)
    return {k: v for k, (_, v) in best.items()}


@SETTINGS
@given(rows=FACTS)
def test_current_rates_equal_a_brute_force_reduction(spark, rows):
    got = {(r.country_id, r.date): r.value
           for r in current_rates(spark.createDataFrame(rows, FX_RATES)).collect()}
    assert got == newest(rows)


@SETTINGS
@given(rows=FACTS)
def test_daily_ranks_are_dense_and_every_row_stays(spark, rows):
    rates = current_rates(spark.createDataFrame(rows, FX_RATES))
    ranked = fluctuation.daily_fluctuation(rates).collect()
    assert len(ranked) == len(newest(rows))
    places = defaultdict(set)
    for r in ranked:
        places[r.date].add(r.place)
    for found in places.values():
        assert found == set(range(1, len(found) + 1))
