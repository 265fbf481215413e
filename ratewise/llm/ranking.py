"""Running totals over a globally ordered table without a single-task window.

The rows are range-partitioned into sorted runs and stored.  One short table holds
each run's totals; its running sum gives every run the totals of all earlier runs.
Inside a run an ordinary window finishes the sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ratewise.llm.storage import stored


def running_totals(rows: DataFrame, order: list[str], values: list[str],
                   within: list[str] | None = None) -> DataFrame:
    """Add ``before_<value>``: the sum of ``value`` over all rows that sort earlier.

    Totals restart for each key of ``within``.  Rows are ordered by the columns
    ``order``; equal rows may take each other's place, so callers end the order
    with an id.  A hot key is spread over as many runs as its rows need.
    """
    within = within or []
    runs = stored(rows.repartitionByRange(*within, *order)
                  .withColumn("_run", F.spark_partition_id()), "sorted-runs")
    group = [*within, "_run"]
    totals = runs.groupBy(*group).agg(*[F.sum(v).alias(f"_run_{v}") for v in values])
    earlier = Window.partitionBy(*(within or [F.lit(0)])).orderBy("_run").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*group, *[F.coalesce(F.sum(f"_run_{v}").over(earlier), F.lit(0))
                                      .alias(f"_offset_{v}") for v in values])
    inside = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = runs.select("*", *[F.coalesce(F.sum(v).over(inside), F.lit(0)).alias(f"_inside_{v}")
                                for v in values])
    keys = [F.col(f"s.{k}").eqNullSafe(F.col(f"o.{k}")) for k in group]
    return summed.alias("s").join(offsets.alias("o"), keys).select(
        *[F.col(f"s.{c}") for c in rows.columns],
        *[(F.col(f"_inside_{v}") + F.col(f"_offset_{v}")).alias(f"before_{v}") for v in values])
