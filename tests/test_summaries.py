"""Stored summaries must answer like the whole history, and a load must read only its months."""

import datetime as dt
import random
import re
from decimal import Decimal

from ratewise.operators.current import current_rates
from ratewise.operators.fluctuation import weekly_fluctuation
from ratewise.plans import store, summaries
from ratewise.schemas import FX_RATES
from ratewise.session import new_work_dir

DAY = dt.date(2021, 1, 1)


def facts(spark, rng, days, codes, run):
    return spark.createDataFrame(
        [(code, Decimal(rng.randint(50, 99)), DAY + dt.timedelta(days=day), run, dt.datetime(2021, 6, run))
         for day in days for code in codes], FX_RATES)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_weekly_ranking_follows_a_load_without_reading_other_months(spark):
    rng, work = random.Random(6), new_work_dir(spark, "test-summaries")
    path, weekly = f"{work}/facts", f"{work}/weekly"
    store.create_store(facts(spark, rng, range(0, 400, 3), "ABCD", 1), path, store.RATES, reduce=True)
    summaries.refresh_weekly_summary(spark, path, weekly)
    before = weekly_fluctuation(current_rates(store.read_store(spark, path, store.RATES)))
    assert rows(summaries.weekly_ranking(spark, weekly).select(*before.columns)) == rows(before)
    places = {(r.country_id, r.week_num): r.place for r in before.collect()}
    before = spark.createDataFrame(before.collect(), before.schema)

    touched = store.upsert(spark, path, store.RATES, facts(spark, rng, range(33, 40), "BE", 2), f"{work}/staging")
    assert touched == [dt.date(2021, 2, 1)]
    plan = summaries._facts(spark, path, touched)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*month#\d+ = 2021-02-01", plan)
    summaries.refresh_weekly_summary(spark, path, weekly, touched)
    after = weekly_fluctuation(current_rates(store.read_store(spark, path, store.RATES)))
    assert rows(summaries.weekly_ranking(spark, weekly).select(*after.columns)) == rows(after)
    changed = {(r.country_id, r.week_num): (r.place_before, r.place_after)
               for r in summaries.ranking_changes(before, summaries.weekly_ranking(spark, weekly)).collect()}
    assert changed and changed == {
        (r.country_id, r.week_num): (places.get((r.country_id, r.week_num)), r.place)
        for r in after.collect() if places.get((r.country_id, r.week_num)) != r.place}


def test_code_sketches_follow_a_load(spark):
    rng, work = random.Random(7), new_work_dir(spark, "test-sketches")
    path, codes = f"{work}/facts", f"{work}/codes"
    store.create_store(facts(spark, rng, (0, 40, 100), "ABC", 1), path, store.RATES)
    summaries.refresh_code_sketches(spark, path, codes)
    touched = store.upsert(spark, path, store.RATES, facts(spark, rng, [41], "XY", 2), f"{work}/staging")
    summaries.refresh_code_sketches(spark, path, codes, touched)
    day = dt.date
    assert rows(summaries.codes_between_months(spark, codes)) == [
        (day(2021, 1, 1), day(2021, 2, 1), 2, 0), (day(2021, 1, 1), day(2021, 4, 1), 0, 0),
        (day(2021, 2, 1), day(2021, 4, 1), 0, 2)]


def test_a_removed_run_leaves_other_months_and_a_rerun_changes_nothing(spark):
    rng, work = random.Random(8), new_work_dir(spark, "test-removal")
    path = f"{work}/facts"
    store.create_store(facts(spark, rng, (0, 40), "AB", 1).unionByName(facts(spark, rng, (40, 80), "A", 2)), path, store.RATES)
    versions = store.month_versions(spark, path)
    assert store.remove_run(spark, path, store.RATES, 2, f"{work}/removed") == [dt.date(2021, 2, 1), dt.date(2021, 3, 1)]
    left = store.month_versions(spark, path)
    assert left[dt.date(2021, 1, 1)] == versions[dt.date(2021, 1, 1)] and dt.date(2021, 3, 1) not in left
    assert {r.run_id for r in store.read_store(spark, path, store.RATES).collect()} == {1}
    assert store.remove_run(spark, path, store.RATES, 2, f"{work}/removed") == []
    assert spark.read.parquet(f"{work}/removed").count() == 2 and store.month_versions(spark, path) == left
