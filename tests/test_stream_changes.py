"""Changes followed by per-code state equal the batch ranking, whatever order rates arrive in."""

import pytest
from pyspark.sql import functions as F

from ratewise.operators.current import current_rates
from ratewise.operators.fluctuation import daily_fluctuation
from ratewise.schemas import FX_RATES
from ratewise.session import new_work_dir
from ratewise.sources.tables import read_table
from ratewise.streaming.changes import read_rate_changes, stream_rate_changes
from ratewise.streaming.feeds import table_stream
from tests.conftest import tables


def test_late_rates_and_restarts_leave_the_batch_ranking(spark):
    ws = new_work_dir(spark, "test-changes")
    rates = read_table(spark, tables("odd"), "fx_rates")
    # Later days land first, so that most rates come late; some loads land twice.
    parts = [rates.where("date >= '2022-01-01'"), rates.where("date < '2022-01-01' and run_id % 2 = 0"),
             rates.where("run_id % 2 = 1 or date is null or run_id is null")]
    for landed, part in enumerate(parts, 1):
        part.coalesce(1).write.mode("append").parquet(f"{ws}/rates")
        stream_rate_changes(table_stream(spark, f"{ws}/rates", FX_RATES, 1), f"{ws}/changes", f"{ws}/checkpoint")
        so_far = parts[0]
        for other in parts[1:landed]:
            so_far = so_far.unionByName(other)
        found = read_rate_changes(spark, f"{ws}/changes")
        expected = daily_fluctuation(current_rates(so_far))
        assert found.count() == expected.count() > 0
        assert found.exceptAll(expected).isEmpty()


def test_a_revised_rate_changes_its_day_and_the_next_only(spark):
    ws = new_work_dir(spark, "test-revision")
    row = lambda value, day, run: ("AAA", value, day, run)
    loads = [[row("1", "2022-01-01", 1), row("2", "2022-01-02", 1), row("2", "2022-01-05", 1), row("3", "2022-01-06", 1)],
             [row("4", "2022-01-02", 2), row("9", "2022-01-06", 0), row("3", "2022-01-06", 1)]]
    for load in loads:
        made = spark.createDataFrame(load, "country_id string, value string, date string, run_id long")
        made.select("country_id", F.col("value").cast("decimal(24,12)"), F.col("date").cast("date"), "run_id",
                    F.lit("2022-02-01").cast("timestamp").alias("loaded_at")
                    ).coalesce(1).write.mode("append").parquet(f"{ws}/rates")
        stream_rate_changes(table_stream(spark, f"{ws}/rates", FX_RATES), f"{ws}/changes", f"{ws}/checkpoint")
    last = spark.read.parquet(f"{ws}/changes").where("batch_id = 1").orderBy("date").collect()
    assert [(str(r.date), int(r.value), int(r.previous)) for r in last] == [("2022-01-02", 4, 1), ("2022-01-05", 2, 4)]
