"""Streams give the batch answer whatever the batching, stops and restarts."""

import datetime as dt

from pyspark.sql import functions as F

from ratewise.operators.current import current_rates
from ratewise.operators.fluctuation import daily_fluctuation
from ratewise.plans import store
from ratewise.session import new_work_dir
from ratewise.sources.documents import as_count_rows, as_fact_rows, case_rows, rate_rows
from ratewise.sources.tables import read_table
from ratewise.streaming import feeds
from tests.conftest import tables


def land_in_parts(docs, folder, parts):
    """Write documents as ``parts`` files, one folder per part, to land them one by one."""
    keyed = docs.withColumn("_part", F.abs(F.hash("fetch_id")) % parts)
    return [keyed.where(F.col("_part") == i).drop("_part") for i in range(parts)]


def rows_of(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda r: tuple((v is None, str(v)) for v in r))


def test_rate_stream_resumes_after_a_stop_and_matches_a_batch_load(spark):
    src = tables("odd")
    ws = new_work_dir(spark, "test-stream-rates")
    docs = read_table(spark, src, "rate_docs")
    parts = land_in_parts(docs, ws, 3)
    facts = f"{ws}/facts"
    store.create_store(read_table(spark, src, "fx_rates"), facts, store.RATES, reduce=True)
    landing = f"{ws}/landing"
    parts[0].write.mode("append").parquet(landing)
    feeds.stream_rate_facts(spark, landing, facts, f"{ws}/ckpt", f"{ws}/staging", 1)
    parts[1].write.mode("append").parquet(landing)
    parts[2].write.mode("append").parquet(landing)
    feeds.stream_rate_facts(spark, landing, facts, f"{ws}/ckpt", f"{ws}/staging", 1)
    feeds.stream_rate_facts(spark, landing, facts, f"{ws}/ckpt", f"{ws}/staging", 1)
    cols = ["country_id", "value", "date", "loaded_at"]
    got = rows_of(store.read_store(spark, facts, store.RATES), cols)
    batch = store.reduce_facts(read_table(spark, src, "fx_rates").unionByName(
        as_fact_rows(rate_rows(docs))), store.RATES)
    assert got == rows_of(batch, cols)


def test_case_stream_takes_late_and_revised_counts(spark):
    src = tables("odd")
    ws = new_work_dir(spark, "test-stream-cases")
    docs = read_table(spark, src, "case_docs")
    facts = f"{ws}/facts"
    store.create_store(read_table(spark, src, "covid_counts"), facts, store.COUNTS, reduce=True)
    landing = f"{ws}/landing"
    for part in land_in_parts(docs, ws, 2):
        part.write.mode("append").parquet(landing)
    feeds.stream_case_facts(spark, landing, facts, f"{ws}/ckpt", f"{ws}/staging", 1)
    cols = ["country_name", "confirmed", "deaths", "recovered", "date", "loaded_at"]
    got = rows_of(store.read_store(spark, facts, store.COUNTS), cols)
    batch = store.reduce_facts(read_table(spark, src, "covid_counts").unionByName(
        as_count_rows(case_rows(docs))), store.COUNTS)
    assert got == rows_of(batch, cols)


def test_volume_monitor_does_not_double_count_after_a_restart(spark):
    src = tables("odd")
    ws = new_work_dir(spark, "test-stream-volume")
    docs = read_table(spark, src, "rate_docs")
    landing = f"{ws}/landing"
    parts = land_in_parts(docs, ws, 2)
    parts[0].write.mode("append").parquet(landing)
    feeds.stream_rows_per_date(spark, landing, f"{ws}/out", f"{ws}/ckpt")
    parts[1].write.mode("append").parquet(landing)
    feeds.stream_rows_per_date(spark, landing, f"{ws}/out", f"{ws}/ckpt")
    feeds.stream_rows_per_date(spark, landing, f"{ws}/out", f"{ws}/ckpt")
    got = {r.feed_date: (r.entries, r.fetches) for r in feeds.read_rows_per_date(spark, f"{ws}/out").collect()}
    rows = rate_rows(docs)
    want_entries = {r.date: r.n for r in rows.groupBy("date").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert {d: e for d, (e, _) in got.items()} == want_entries


def test_failure_stream_lists_each_failed_fetch_once(spark):
    src = tables("odd")
    ws = new_work_dir(spark, "test-stream-failures")
    landing = f"{ws}/landing"
    for part in land_in_parts(read_table(spark, src, "rate_docs"), ws, 2):
        part.write.mode("append").parquet(landing)
    feeds.stream_failures(spark, landing, "rate", f"{ws}/audit", f"{ws}/ckpt", 1)
    feeds.stream_failures(spark, landing, "rate", f"{ws}/audit", f"{ws}/ckpt", 1)
    got = feeds.read_failures(spark, f"{ws}/audit")
    assert got.count() == got.select("fetch_id").distinct().count() > 0


def test_streamed_ranking_equals_the_batch_ranking(spark):
    src = tables("odd")
    ws = new_work_dir(spark, "test-stream-ranking")
    facts = f"{ws}/facts"
    store.create_store(read_table(spark, src, "fx_rates"), facts, store.RATES, reduce=True)
    feeds.build_daily_ranking(spark, facts, f"{ws}/rank")
    landing = f"{ws}/landing"
    for part in land_in_parts(read_table(spark, src, "rate_docs"), ws, 2):
        part.write.mode("append").parquet(landing)
    feeds.stream_daily_fluctuation(spark, landing, facts, f"{ws}/rank", f"{ws}/ckpt",
                                   f"{ws}/staging", 1)
    got = rows_of(feeds.read_daily_ranking(spark, f"{ws}/rank"),
                  ["country_id", "date", "delta_coef", "place"])
    stored = current_rates(store.read_store(spark, facts, store.RATES))
    want = rows_of(daily_fluctuation(stored), ["country_id", "date", "delta_coef", "place"])
    assert got == want


def test_backfill_re_ranks_the_next_observation_in_a_later_month(spark):
    from decimal import Decimal
    from ratewise.schemas import FX_RATES

    def facts(rows, run):
        return spark.createDataFrame(
            [(c, Decimal(v), d, run, dt.datetime(2020, 4, 1, 0, 0, run)) for c, v, d in rows],
            FX_RATES)

    ws = new_work_dir(spark, "test-rerank")
    path = f"{ws}/facts"
    store.create_store(facts([
        ("AAA", "1.0", dt.date(2020, 1, 30)), ("AAA", "1.1", dt.date(2020, 2, 2)),
        ("BBB", "2.0", dt.date(2020, 1, 15)), ("BBB", "2.5", dt.date(2020, 3, 1)),
        ("CCC", "3.0", dt.date(2020, 3, 1)), ("CCC", "3.3", dt.date(2020, 4, 1)),
        ("AAA", "1.2", dt.date(2020, 4, 1)),
    ], 1), path, store.RATES)
    ranking = f"{ws}/rank"
    feeds.build_daily_ranking(spark, path, ranking)
    # A revision of January: BBB's next observation is on March 1st, AAA's in February.
    revised = facts([("AAA", "0.9", dt.date(2020, 1, 30)), ("BBB", "2.4", dt.date(2020, 1, 15))], 2)
    touched = store.upsert(spark, path, store.RATES, revised, f"{ws}/staging")
    rewritten = feeds.update_daily_ranking(spark, path, ranking, touched)
    assert rewritten == [dt.date(2020, 1, 1), dt.date(2020, 2, 1), dt.date(2020, 3, 1)]
    cols = ["country_id", "date", "delta_coef", "place"]
    got = rows_of(feeds.read_daily_ranking(spark, ranking), cols)
    stored = current_rates(store.read_store(spark, path, store.RATES))
    assert got == rows_of(daily_fluctuation(stored), cols)


def test_a_rerank_reads_only_the_months_it_rewrites(spark):
    import contextlib
    import io

    ws = new_work_dir(spark, "test-rerank-plan")
    path = f"{ws}/facts"
    store.create_store(read_table(spark, tables("odd"), "fx_rates"), path, store.RATES, reduce=True)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        feeds.current_rates_of_months(spark, path, [dt.date(2022, 12, 1)]).explain(mode="formatted")
    scan = [line for line in out.getvalue().splitlines() if line.startswith("PartitionFilters")]
    assert scan and "month" in scan[0] and "2022-12-01" in scan[0]


def test_a_table_streams_alike_as_one_file_and_as_a_folder(spark):
    src = tables("odd")
    ws = new_work_dir(spark, "test-stream-folder")
    counts = {}
    for kind, name in (("rate", "rate_docs"), ("case", "case_docs")):
        docs = read_table(spark, src, name)
        folder = f"{ws}/{name}.parquet"
        docs.repartition(3).write.parquet(folder)
        for form, path in (("file", f"{src}/{name}.parquet"), ("folder", folder)):
            seen = f"{ws}/{form}-{name}"
            stream = feeds.document_stream(spark, path, kind)
            feeds.run_available(stream.writeStream.format("parquet").option("path", seen), f"{seen}-checkpoint")
            counts[form, name] = spark.read.parquet(seen).count()
        assert counts["file", name] == counts["folder", name] == docs.count() > 0


def test_the_last_rate_of_a_month_comes_from_its_newest_load(spark):
    day, at = dt.date(2022, 12, 5), dt.datetime(2022, 12, 6)
    rows = [("A", 9, day, 1, at), ("A", 2, day, 2, at + dt.timedelta(1)), ("A", 8, day - dt.timedelta(1), 3, at + dt.timedelta(2)),
            ("B", 5, day, 1, at), ("B", None, day, 2, at)]
    facts = spark.createDataFrame(rows, "country_id string, value int, date date, run_id long, loaded_at timestamp")
    found = {tuple(r) for r in feeds.monthly_last_observations(facts).collect()}
    assert found == {("A", day, 2, dt.date(2022, 12, 1)), ("B", day, None, dt.date(2022, 12, 1))}
