"""Collapse repeated loads to the current row per key and day.

Daily loads overlap (each run reloads the previous days), some runs are
appended twice and late backfills reload old months.  The current row of a
``(key, date)`` pair is the one with the greatest ``loaded_at``, then the
greatest ``run_id``, then the greatest values, nulls lowest.

This is one grouped aggregation: ``max`` over a struct whose field order is
the tie-break order.  Spark aggregates it partially on the map side, so a key
re-quoted thousands of times a day is collapsed before the shuffle rather
than sent whole to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RATE_VALUE_COLUMNS = ("value",)
COUNT_VALUE_COLUMNS = ("confirmed", "deaths", "recovered")


def newest_per_key(df: DataFrame, keys: list[str], order: list[str],
                   keep: list[str]) -> DataFrame:
    """One row per ``keys``: the greatest by ``order`` (nulls lowest).

    ``keep`` lists the non-key columns to return; columns in ``order`` that
    are also in ``keep`` come from the winning row.
    """
    carried = order + [c for c in keep if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in carried])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col("_best")[c].alias(c) for c in keep])


def current_rates(fx_rates: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Current rates: one row per (country_id, date), newest load winning.

    Returns ``country_id, value, date`` plus any of ``run_id``/``loaded_at``
    requested in ``extra``.
    """
    keep = ["value", *extra]
    out = newest_per_key(fx_rates, ["country_id", "date"], ["loaded_at", "run_id", "value"], keep)
    return out.select("country_id", "value", "date", *extra)


def current_counts(covid_counts: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Current counts: one row per (country_name as stored, date)."""
    keep = [*COUNT_VALUE_COLUMNS, *extra]
    order = ["loaded_at", "run_id", *COUNT_VALUE_COLUMNS]
    out = newest_per_key(covid_counts, ["country_name", "date"], order, keep)
    return out.select("country_name", *COUNT_VALUE_COLUMNS, "date", *extra)
