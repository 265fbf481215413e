"""Linked names, levels and thinned charts against plain searches over small series."""

import datetime as dt
import random
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from ratewise.operators.levels import best_levels, level_shifts
from ratewise.operators import linking
from ratewise.operators.linking import link_names
from ratewise.operators.thinning import kept_points, thin_series
from ratewise.plans import reports
from tests.conftest import tables
from tests.fixtures import RATE_SCHEMA

FIRST = dt.date(2021, 1, 1)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_linking_looks_only_at_near_names_where_there_are_any(spark, monkeypatch):
    far = []
    search = linking._search_far
    monkeypatch.setattr(linking, "_search_far", lambda names, known: far.extend(
        r.form for r in names.collect()) or search(names, known))
    long = "z" * 50
    dim = spark.createDataFrame([(None, c) for c in ("Nini Bagiria", "Nini Bagoria", long)], "cur_id string, country string")
    cases = spark.createDataFrame([("nini bagira",), ("nni bageria",), ("Gopa",), (long[1:],)], "country_name string")
    found = {r.name_form: (r.country, r.edits) for r in link_names(cases, dim).collect()}
    assert found == {"nini bagira": ("Nini Bagiria", 1), "nni bageria": ("Nini Bagiria", 2),
                     "gopa": ("Nini Bagoria", 9), long[1:]: (long, 1)}
    assert sorted(far) == ["gopa", long[1:]]


def test_linked_names_equal_a_comparison_with_all(spark):
    rng = random.Random(2)
    known = ["".join(rng.choice("abcdé ") for _ in range(rng.randint(1, 12))).strip() or "x" for _ in range(40)]
    names = ["".join(rng.choice("abcd") for _ in range(rng.randint(1, 14))) for _ in range(40)]
    names += [k[:3] + "z" + k[4:] for k in known] + ["zzzzzzzzzzzzzzzzzzzz", "", "Kñown", known[0].upper() + "  "]
    dim = spark.createDataFrame([(None, k) for k in [*known, None, "known", "KNOWN"]], "cur_id string, country string")
    cases = spark.createDataFrame([(n,) for n in [*names, names[0], None]], "country_name string")
    plain = lambda text: text.rstrip(" ").lower().replace("é", "e").replace("ñ", "n")
    forms = {}
    for k in sorted([*known, "known", "KNOWN"], reverse=True):
        forms[plain(k)] = k
    expected = {}
    for name in names:
        if plain(name) not in forms:
            far, nearest = min((edits(plain(name), form), form) for form in forms)
            expected[plain(name)] = (forms[nearest], far, sum(plain(n) == plain(name) for n in [*names, names[0]]))
    assert {r.name_form: tuple(r)[1:] for r in link_names(cases, dim).collect()} == expected
    assert {r.country for r in link_names(cases, dim.limit(0)).collect()} == {None}


def test_levels_cost_least_of_all_splits():
    rng = np.random.default_rng(3)
    for _ in range(20):
        values = np.repeat(rng.normal(0, 1.5, 4), rng.integers(2, 6, 4)) + rng.normal(0, 0.1, 1)
        values += rng.normal(0, 0.2, len(values))
        splits = [(0, *breaks) for size in range(4) for breaks in combinations(range(3, len(values) - 2), size)
                  if all(b - a >= 3 for a, b in zip((0, *breaks), (*breaks, len(values))))]
        cost = lambda starts: sum(((part - part.mean()) ** 2).sum() for part in np.split(values, starts[1:])) + len(starts) - 1
        found = tuple(best_levels(values, 3, 1.0))
        assert cost(found) <= min(map(cost, splits)) + 1e-9
    assert best_levels(np.array([1.0, 1.0, 9.0, 9.0]), 3, 1.0) == [0]


def test_levels_name_their_days(spark):
    values = [Decimal(2)] * 8 + [None, Decimal(0)] + [Decimal(200)] * 7
    rows = [(code, value and value * times, FIRST + dt.timedelta(days=i))
            for code, times in (("AAA", 1), ("BBB", 3)) for i, value in enumerate(values)]
    found = sorted(map(tuple, level_shifts(spark.createDataFrame(rows, RATE_SCHEMA)).collect()))
    day = lambda i: FIRST + dt.timedelta(days=i)
    assert [(*r[:5], round(r[5], 9)) for r in found] == [
        (code, *level) for code, times in (("AAA", 1), ("BBB", 3))
        for level in ((1, day(0), day(7), 8, 2.0 * times), (2, day(10), day(16), 7, 200.0 * times))]


def test_thinned_points_follow_the_largest_triangles():
    rng = random.Random(5)
    days = sorted(rng.sample(range(2_000), 700))
    values = [rng.randint(1, 50) * 10**11 for _ in days]
    kept, n = [0], len(days)
    for b in range(196):
        bounds = lambda k: range(1 + k * (n - 2) // 196, 1 + (k + 1) * (n - 2) // 196)
        after = bounds(b + 1) if b < 195 else [n - 1]
        x, y = (Fraction(sum(v[i] for i in after), len(after)) for v in (days, values))
        a = kept[-1]
        area = {i: abs((days[a] - x) * (values[i] - values[a]) - (days[a] - days[i]) * (y - values[a])) for i in bounds(b)}
        kept.append(min(area, key=lambda i: (-area[i], i)))
    assert kept_points(days, values, 200) == sorted({*kept, n - 1, values.index(max(values)), values.index(min(values))})
    assert kept_points(days[:200], values[:200], 200) == list(range(200))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_charts_keep_given_points(spark, scale):
    found = reports.full_history_report(spark, tables(scale))
    assert max(r["count"] for r in found.groupBy("country_id").count().collect()) <= 200
    assert found.exceptAll(reports._rates(spark, tables(scale)).select(*found.columns)).count() == 0


def test_no_series_give_no_rows(spark):
    empty = spark.createDataFrame([], RATE_SCHEMA)
    assert thin_series(empty).count() == level_shifts(empty).count() == 0
