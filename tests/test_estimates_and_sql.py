"""Approximate figures within their bounds; forecasts, clusters, views, SQL and charts."""

import math

import numpy as np
import pytest

from ratewise.operators import estimates
from ratewise.operators.clustering import cluster_movement
from ratewise.operators.current import current_rates
from ratewise.plans import jobs, reports, views
from ratewise.sources.tables import read_table
from tests.compare import duckdb_rows
from tests.conftest import tables

CUR = """WITH cur AS (SELECT * FROM fx_rates QUALIFY row_number() OVER (
    PARTITION BY country_id, date ORDER BY loaded_at DESC, run_id DESC, value DESC NULLS LAST) = 1)"""


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_distinct_codes_per_month_within_five_percent(spark, scale):
    got = {r.month: (r.series_estimate, r.exact_rows)
           for r in reports.approx_series_per_month_report(spark, tables(scale)).collect()}
    _, want = duckdb_rows("SELECT CAST(date_trunc('month', date) AS DATE), count(DISTINCT country_id), "
                          "count(*) FROM fx_rates GROUP BY 1", tables(scale))
    assert len(got) == len(want)
    for month, exact, rows in want:
        est, n = got[month]
        assert n == rows and abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_percentiles_lie_in_the_allowed_rank_band(spark, scale):
    got = {r.date: r for r in reports.coefficient_percentiles_report(spark, tables(scale)).collect()}
    _, want = duckdb_rows(CUR + """, prev AS (SELECT country_id, value, date,
        round(lag(value) OVER (PARTITION BY country_id ORDER BY date), 5) AS p FROM cur)
        SELECT date, list(abs(CAST(p - value AS DOUBLE) / nullif(CAST(value + p AS DOUBLE), 0) / 2)
                          ORDER BY abs(CAST(p - value AS DOUBLE) / nullif(CAST(value + p AS DOUBLE), 0) / 2))
        FILTER (WHERE p IS NOT NULL AND nullif(CAST(value + p AS DOUBLE), 0) IS NOT NULL)
        FROM prev GROUP BY date""", tables(scale))
    want = {d: xs for d, xs in want if xs}
    assert set(got) == set(want)
    for d, xs in want.items():
        n = len(xs)
        assert got[d].n == n
        for q, value in ((0.5, got[d].p50), (0.9, got[d].p90)):
            lo = xs[max(1, math.ceil((q - 0.01) * n)) - 1]
            hi = xs[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert lo - 1e-12 <= value <= hi + 1e-12


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_heavy_hitters_meet_the_support_bounds(spark, scale):
    got = {r.country_id: r.rows_estimate for r in reports.heavy_hitter_report(spark, tables(scale)).collect()}
    _, counts = duckdb_rows("SELECT country_id, count(*) FROM fx_rates GROUP BY 1", tables(scale))
    total = sum(c for _, c in counts)
    for code, c in counts:
        if c >= 0.01 * total:
            assert abs(got[code] - c) <= 0.001 * total
        if c < 0.005 * total:
            assert code not in got


def test_forecast_equals_a_least_squares_line(spark):
    folder = tables("sf0.01")
    got = {r.country_id: r for r in reports.forecast_report(spark, folder).collect()}
    rates = current_rates(read_table(spark, folder, "fx_rates")).where("value IS NOT NULL").toPandas()
    checked = 0
    for code, g in rates.groupby("country_id"):
        g = g.sort_values("date").tail(30)
        if len(g) < 10:
            assert code not in got
            continue
        t = np.array([(d - estimates.FORECAST_EPOCH).days for d in g["date"]], dtype=float)
        y = g["value"].astype(float).to_numpy()
        b, a = np.polyfit(t, y, 1)
        nxt = t.max() + 1
        r = got[code]
        assert r.points == len(g)
        assert (r.forecast_date - estimates.FORECAST_EPOCH).days == nxt
        assert r.forecast == pytest.approx(a + b * nxt, rel=1e-6, abs=1e-9)
        checked += 1
    assert checked > 0


def test_linked_currencies_share_a_cluster(spark):
    import datetime as dt
    from decimal import Decimal
    from tests.fixtures import RATE_SCHEMA
    rng = np.random.default_rng(3)
    days = [dt.date(2021, 1, 1) + dt.timedelta(days=i) for i in range(140)]
    base = np.exp(np.cumsum(rng.normal(0, 0.02, len(days))))
    other = np.exp(np.cumsum(rng.normal(0, 0.02, len(days))))
    rows = []
    for code, path, scale in (("AAA", base, 1.0), ("BBB", base, 3.7), ("CCC", other, 1.0), ("DDD", other, 0.2)):
        rows += [(code, Decimal(f"{v * scale:.6f}"), d) for v, d in zip(path, days)]
    out = {r.country_id: r.cluster for r in cluster_movement(spark.createDataFrame(rows, RATE_SCHEMA), k=2).collect()}
    assert out["AAA"] == out["BBB"] and out["CCC"] == out["DDD"] and out["AAA"] != out["CCC"]


def test_report_views_are_queryable_by_name(spark):
    folder = tables("odd")
    counts = {r.view_name: r.rows for r in jobs.refresh_report_views_job(spark, folder).collect()}
    assert set(counts) == set(views.REPORT_VIEWS)
    direct = reports.daily_fluctuation_report(spark, folder).count()
    assert counts["daily_fluctuation"] == direct
    assert spark.sql("SELECT count(*) AS n FROM weekly_fluctuation WHERE place = 1").first().n > 0


def test_templated_sql_binds_table_days_and_option(spark):
    folder = tables("odd")
    out = jobs.templated_sql_job(spark, folder, table="rates", days=5, option="average").collect()
    assert len(out) == 5 and all(r.mean_value is not None for r in out)
    counts_only = jobs.templated_sql_job(spark, folder, table="rates", days=3, option="count").collect()
    assert len(counts_only) == 3 and all(r.mean_value is None for r in counts_only)


def test_chart_argument_picks_the_series(spark):
    folder = tables("odd")
    avg = jobs.chart_series_request_job(spark, folder).collect()
    cnt = jobs.chart_series_request_job(spark, folder, "count").collect()
    one = jobs.chart_series_request_job(spark, folder, "QRX").collect()
    free = jobs.chart_series_request_job(spark, folder, "SELECT 1.5 AS value, DATE'2020-01-01' AS date").collect()
    assert len(avg) == len(cnt) == 30 and len(one) >= 30 and len(free) == 1
