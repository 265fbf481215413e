"""Daily rate changes as rates arrive, from state kept per currency code.

The state of a code holds the newest load of each of its days, so a late or revised rate
finds the observations around it without a look at the stored facts.  A batch returns
the days it changed and, for each, the code's next observed day, whose change depends on it.

Rates are reduced to the newest load per code and day before the shuffle, so a code that
is quoted all day long costs its task one row a day from each input partition and batch.  A code's
state grows by one entry a day.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ratewise.operators.current import newest_per_key
from ratewise.operators.fluctuation import daily_change, rank_days
from ratewise.schemas import RATE_VALUE
from ratewise.streaming.feeds import run_available

NO_DAY, NO_LOAD = -(1 << 31), -(1 << 63)  # stand for null and sort first, as nulls do
ARRIVAL = f"country_id string, day int, loaded long, run long, value {RATE_VALUE.simpleString()}"
STATE = "days array<int>, loaded array<long>, runs array<long>, amounts array<string>"
CHANGE = "country_id string, day int, value string, previous string"


def newest_arrivals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep each Arrow batch's newest load of every code and day."""
    order = [("loaded", "descending"), ("run", "descending"), ("value", "descending")]
    for batch in batches:
        rows = pa.Table.from_batches([batch]).take(pc.sort_indices(pa.table(batch), order, null_placement="at_end"))
        numbered = rows.append_column("at", pa.array(np.arange(len(rows))))
        first = numbered.group_by(["country_id", "day"]).aggregate([("at", "min")])["at_min"]
        yield from rows.take(first).combine_chunks().to_batches()


def _as_number(amount: str | None) -> tuple:
    return (amount is not None, Decimal(amount or 0))


def follow_code(key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Merge arrivals into one code's state and return the days whose change may be new."""
    days, loaded, runs, amounts = map(list, state.get) if state.exists else ([], [], [], [])
    known = {day: (load, run, amount) for day, load, run, amount in zip(days, loaded, runs, amounts)}
    touched = set()
    for rows in arrivals:
        for day, load, run, amount in zip(rows["day"].tolist(), rows["loaded"].tolist(), rows["run"].tolist(),
                                          rows["value"].where(rows["value"].notna(), None)):
            old = known.get(day)
            if old is None or (load, run, _as_number(amount)) > (old[0], old[1], _as_number(old[2])):
                if old is None:
                    insort(days, day)
                known[day] = (load, run, amount)
                touched.add(day)
    state.update((days, *([known[day][i] for day in days] for i in range(3))))
    places = {bisect_left(days, day) for day in touched}
    places |= {at + 1 for at in places if at + 1 < len(days)}
    yield pd.DataFrame([(key[0], days[at], known[days[at]][2], known[days[at - 1]][2] if at else None)
                        for at in sorted(places)], columns=["country_id", "day", "value", "previous"])


def stream_rate_changes(rates: DataFrame, changes: str, checkpoint: str) -> StreamingQuery:
    """Follow a stream of rate facts and write every changed daily change below ``changes``.

    ``rates`` is a stream in the layout of the rate facts.  Each batch replaces its own folder, so
    one repeated after a failure adds nothing.  Everything available is processed, then the
    query stops; the next call goes on from ``checkpoint``.
    """
    arrivals = rates.select(
        "country_id", F.coalesce(F.unix_date("date"), F.lit(NO_DAY)).alias("day"),
        F.coalesce(F.unix_micros("loaded_at"), F.lit(NO_LOAD)).alias("loaded"),
        F.coalesce("run_id", F.lit(NO_LOAD)).alias("run"), "value")
    newest = arrivals.mapInArrow(newest_arrivals, ARRIVAL).withColumn("value", F.col("value").cast("string"))
    followed = newest.groupBy("country_id").applyInPandasWithState(
        follow_code, CHANGE, STATE, "update", GroupStateTimeout.NoTimeout)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        day = F.when(F.col("day") > NO_DAY, F.date_from_unix_date("day"))
        (batch.select("country_id", day.alias("date"), F.col("value").cast(RATE_VALUE).alias("value"),
                      F.col("previous").cast(RATE_VALUE).alias("previous"))
         .write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}"))

    return run_available(followed.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)


def read_rate_changes(spark: SparkSession, changes: str) -> DataFrame:
    """The latest daily change of every code and day, ranked within the day.

    Columns: ``country_id, delta_coef, date, place``, as the daily fluctuation ranking has them.
    """
    latest = newest_per_key(spark.read.parquet(changes), ["country_id", "date"], ["batch_id"],
                            ["value", "previous"])
    return rank_days(latest.withColumn("raw", daily_change(F.round("previous", 5), F.col("value"))))
