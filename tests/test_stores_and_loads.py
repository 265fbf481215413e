"""Fact stores, loads and reconciliation: month rewrites, idempotence, resumable backfill."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ratewise.plans import calendar, jobs, loads, store
from ratewise.schemas import FX_RATES, RATE_DOCS
from ratewise.session import new_work_dir
from ratewise.sources.tables import read_table
from tests.conftest import tables

T0 = dt.datetime(2022, 12, 2, 5, 0, 0)


def facts(spark, rows):
    return spark.createDataFrame(rows, FX_RATES)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_newest_load_wins_then_run_then_greatest_value(spark):
    d = dt.date(2021, 1, 5)
    df = facts(spark, [
        ("USD", Decimal("1"), d, 1, T0), ("USD", Decimal("2"), d, 2, T0),
        ("USD", None, d, 2, T0), ("USD", Decimal("0.5"), d, 1, T0 - dt.timedelta(days=1)),
        ("GBP", None, d, 1, T0), ("GBP", Decimal("3"), d, 1, T0 - dt.timedelta(hours=1)),
    ])
    got = {r.country_id: (r.value, r.run_id) for r in store.reduce_facts(df, store.RATES).collect()}
    assert got == {"USD": (Decimal("2"), 2), "GBP": (None, 1)}


def test_reconcile_rewrites_only_months_with_repeats_and_is_idempotent(spark):
    path = new_work_dir(spark, "test-reconcile")
    jan, feb = dt.date(2021, 1, 5), dt.date(2021, 2, 5)
    df = facts(spark, [("USD", Decimal("1"), jan, 1, T0), ("USD", Decimal("1"), jan, 1, T0),
                       ("USD", Decimal("2"), feb, 2, T0)])
    store.create_store(df, f"{path}/facts", store.RATES)
    before = store.month_versions(spark, f"{path}/facts")
    assert store.reconcile(spark, f"{path}/facts", store.RATES) == [dt.date(2021, 1, 1)]
    after = store.month_versions(spark, f"{path}/facts")
    assert after[feb.replace(day=1)] == before[feb.replace(day=1)]
    assert after[jan.replace(day=1)] != before[jan.replace(day=1)]
    assert store.reconcile(spark, f"{path}/facts", store.RATES) == []
    assert store.read_store(spark, f"{path}/facts", store.RATES).count() == 2


def test_upsert_touches_only_the_new_rows_months(spark):
    path = new_work_dir(spark, "test-upsert")
    jan, feb = dt.date(2021, 1, 5), dt.date(2021, 2, 5)
    store.create_store(facts(spark, [("USD", Decimal("1"), jan, 1, T0),
                                     ("USD", Decimal("2"), feb, 2, T0)]), f"{path}/f", store.RATES)
    before = store.month_versions(spark, f"{path}/f")
    new = facts(spark, [("USD", Decimal("5"), feb, 3, T0 + dt.timedelta(days=1)),
                        ("GBP", Decimal("7"), feb, 3, T0 + dt.timedelta(days=1))])
    assert store.upsert(spark, f"{path}/f", store.RATES, new, f"{path}/s") == [dt.date(2021, 2, 1)]
    assert store.month_versions(spark, f"{path}/f")[jan.replace(day=1)] == before[jan.replace(day=1)]
    got = {(r.country_id, r.date): r.value for r in store.read_store(spark, f"{path}/f", store.RATES).collect()}
    assert got == {("USD", jan): Decimal("1"), ("USD", feb): Decimal("5"), ("GBP", feb): Decimal("7")}
    again = store.upsert(spark, f"{path}/f", store.RATES, new, f"{path}/s2")
    assert again == [dt.date(2021, 2, 1)]
    assert store.read_store(spark, f"{path}/f", store.RATES).count() == 3


def rate_docs(spark, specs):
    # Made-up landed fetches: (fetch_id, feed, day, hours after the day, status, body).
    rows = [(fid, feed, day, dt.datetime.combine(day, dt.time()) + dt.timedelta(hours=h), st, body)
            for fid, feed, day, h, st, body in specs]
    return spark.createDataFrame(rows, RATE_DOCS)


def test_rate_load_stops_each_feed_at_its_first_failed_day(spark):
    d = [dt.date(2022, 12, 1) + dt.timedelta(days=i) for i in range(3)]
    docs = rate_docs(spark, [
        (1, "a", d[0], 5, 200, '{"rates":{"USD":1}}'),
        (2, "a", d[1], 5, 200, '{"error":true}'),
        (3, "a", d[2], 5, 200, '{"rates":{"USD":3}}'),
        (4, "b", d[0], 5, 200, '{"rates":{"GBP":1}}'),
        (5, "b", d[1], 5, 200, '{"rates":{"GBP":2}}'),
        (6, "b", d[1], 9, 200, '{"rates":{"GBP":2.5}}'),
        (7, "b", d[2], 5, 200, '{"rates":{}}'),
    ])
    path = new_work_dir(spark, "test-load")
    store.create_store(facts(spark, []), f"{path}/f", store.RATES)
    loads.load_rate_feed(spark, docs, f"{path}/f", d[0], d[2] + dt.timedelta(days=1),
                         f"{path}/s", f"{path}/failures")
    got = rows_of(store.read_store(spark, f"{path}/f", store.RATES).select("country_id", "value", "date"))
    assert got == [("GBP", Decimal("1"), d[0]), ("GBP", Decimal("2.5"), d[1]), ("USD", Decimal("1"), d[0])]
    failed = [(r.feed, r.day) for r in spark.read.parquet(f"{path}/failures").collect()]
    assert failed == [("a", d[1])]


def test_backfill_resumes_at_the_first_unfinished_month(spark):
    days = [dt.date(2022, 10, 3), dt.date(2022, 11, 3), dt.date(2022, 12, 3)]
    docs = rate_docs(spark, [(i + 1, "a", day, 5, 200, '{"rates":{"USD":%d}}' % (i + 1))
                             for i, day in enumerate(days)])
    path = new_work_dir(spark, "test-backfill")
    store.create_store(facts(spark, []), f"{path}/f", store.RATES)
    first = loads.backfill_rates_from_date(spark, docs, f"{path}/f", "2022-10-01",
                                           f"{path}/progress", f"{path}/s", stop_after=1)
    assert first == [dt.date(2022, 10, 1)]
    rest = loads.backfill_rates_from_date(spark, docs, f"{path}/f", "2022-10-01",
                                          f"{path}/progress", f"{path}/s")
    assert rest == [dt.date(2022, 11, 1), dt.date(2022, 12, 1)]
    assert loads.backfill_rates_from_date(spark, docs, f"{path}/f", "2022-10-01",
                                          f"{path}/progress", f"{path}/s") == []
    values = sorted(r.value for r in store.read_store(spark, f"{path}/f", store.RATES).collect())
    assert values == [Decimal(1), Decimal(2), Decimal(3)]


def test_month_list_covers_year_ends():
    assert loads.month_starts(dt.date(2022, 11, 15), dt.date(2023, 1, 2)) == [
        dt.date(2022, 11, 1), dt.date(2022, 12, 1), dt.date(2023, 1, 1)]
    assert loads.month_starts(dt.date(2023, 2, 1), dt.date(2023, 1, 1)) == []


def test_store_readers_see_only_the_fact_columns_plus_month(spark):
    path = new_work_dir(spark, "test-cols")
    store.create_store(facts(spark, [("USD", Decimal("1"), dt.date(2021, 1, 5), 1, T0)]),
                       f"{path}/f", store.RATES)
    df = store.read_store(spark, f"{path}/f", store.RATES)
    assert df.columns == [f.name for f in FX_RATES.fields] + ["month"]
    assert df.where(F.col("month") == dt.date(2021, 1, 1)).count() == 1


def test_the_first_upsert_creates_the_store(spark):
    ws = new_work_dir(spark, "test-fresh-store")
    rows = spark.createDataFrame(
        [("AAA", Decimal("1.5"), dt.date(2020, 1, 2), 1, dt.datetime(2020, 1, 3)),
         ("AAA", Decimal("1.6"), dt.date(2020, 1, 2), 2, dt.datetime(2020, 1, 4))], FX_RATES)
    assert store.read_store(spark, f"{ws}/facts", store.RATES).count() == 0
    touched = store.upsert(spark, f"{ws}/facts", store.RATES, rows, f"{ws}/staging")
    assert touched == [dt.date(2020, 1, 1)]
    stored = store.read_store(spark, f"{ws}/facts", store.RATES).collect()
    got = [(r.country_id, r.value, r.run_id) for r in stored]
    assert got == [("AAA", Decimal("1.6"), 2)]


def test_a_shared_staging_folder_never_brings_old_months_back(spark):
    path = new_work_dir(spark, "test-staging")
    jan, feb = dt.date(2021, 1, 5), dt.date(2021, 2, 5)
    day = dt.timedelta(days=1)
    for rows, staging in (([("USD", Decimal("1"), jan, 1, T0)], "s"),
                          ([("USD", Decimal("2"), jan, 2, T0 + day), ("GBP", Decimal("9"), jan, 2, T0 + day)], "t"),
                          ([("USD", Decimal("3"), feb, 3, T0 + day)], "s")):
        store.upsert(spark, f"{path}/f", store.RATES, facts(spark, rows), f"{path}/{staging}")
    got = {(r.country_id, r.date): r.value for r in store.read_store(spark, f"{path}/f", store.RATES).collect()}
    assert got == {("USD", jan): Decimal("2"), ("GBP", jan): Decimal("9"), ("USD", feb): Decimal("3")}


def test_an_upsert_that_dies_before_its_snapshot_loses_no_row(spark, monkeypatch):
    path = new_work_dir(spark, "test-crash")
    jan = dt.date(2021, 1, 5)
    store.create_store(facts(spark, [("USD", Decimal("1"), jan, 1, T0)]), f"{path}/f", store.RATES)
    new = facts(spark, [("GBP", Decimal("2"), jan, 2, T0)])
    with monkeypatch.context() as patched:
        # The second look at the snapshots comes after the new version's files are written.
        calls, real = [], store._latest_snapshot

        def stop(*args):
            calls.append(args)
            if len(calls) == 2:
                raise RuntimeError("stopped")
            return real(*args)

        patched.setattr(store, "_latest_snapshot", stop)
        with pytest.raises(RuntimeError):
            store.upsert(spark, f"{path}/f", store.RATES, new, f"{path}/s")
    assert [r.country_id for r in store.read_store(spark, f"{path}/f", store.RATES).collect()] == ["USD"]
    store.upsert(spark, f"{path}/f", store.RATES, new, f"{path}/s")
    assert rows_of(store.read_store(spark, f"{path}/f", store.RATES).select("country_id")) == [("GBP",), ("USD",)]


def test_a_second_nightly_refresh_adds_nothing(spark):
    folder, ws = tables("odd"), new_work_dir(spark, "test-nightly")
    for kind in (store.RATES, store.COUNTS):
        store.create_store(read_table(spark, folder, kind.name), f"{ws}/{kind.name}", kind, reduce=True)
    read_table(spark, folder, "currency_dim").write.parquet(f"{ws}/dim")
    calendar.write_calendar(calendar.build_calendar(spark), f"{ws}/calendar")
    results = []
    for _ in range(2):
        jobs.nightly_refresh(spark, read_table(spark, folder, "rate_docs"), read_table(spark, folder, "case_docs"),
                             f"{ws}/fx_rates", f"{ws}/covid_counts", f"{ws}/dim", f"{ws}/calendar",
                             f"{ws}/monitoring", f"{ws}/steps", f"{ws}/work", jobs.FEED_START, jobs.FEED_AS_OF)
        results.append([spark.read.parquet(f"{ws}/{name}").count() for name in (
            "monitoring", "work/failures", "work/rejects", "dim", "calendar")] + [
            store.read_store(spark, f"{ws}/{kind.name}", kind).count() for kind in (store.RATES, store.COUNTS)])
    assert results[0] == results[1] and results[0][0] == 2
