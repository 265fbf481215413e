"""Rates over time: versions of one rate, implausible values, another base currency.

The windows here run per code over one row a day, or per code and day over one row a
load time, so none grows with how often a rate was loaded by the same run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.numeric import safe_divide
from ratewise.operators.current import newest_per_key

PAIR = ["country_id", "date"]


def rate_versions(fx_rates: DataFrame) -> DataFrame:
    """Every value a code's rate for a day ever had, and from when to when it stood.

    A version begins where the value differs from the one loaded before (null equals
    null); reloads of an unchanged value add none.  Of several rows with one load time
    the greatest ``run_id``, then value, counts.  The version without ``valid_to`` is current.
    """
    loads = newest_per_key(fx_rates, [*PAIR, "loaded_at"], ["run_id", "value"], ["value"])
    by_time = Window.partitionBy(*PAIR).orderBy("loaded_at")
    begins = (F.row_number().over(by_time) == 1) | ~F.col("value").eqNullSafe(F.lag("value").over(by_time))
    return loads.withColumn("_begins", begins).where("_begins").select(
        *PAIR, F.row_number().over(by_time).alias("version"), "value",
        F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(by_time).alias("valid_to"))


def assess_rates(rates: DataFrame, factor: int = 10) -> DataFrame:
    """Current rates with a ``reason`` where they can't be right, null where they can.

    ``missing`` has no value and ``not_positive`` is 0 or less.  A ``spike`` lies more than
    ``factor`` times above, or below, both its neighbours: the code's nearest earlier and
    later values above 0, in ``previous_value`` and ``next_value``.  A lasting change of
    level is near one neighbour and passes.
    """
    def nearest(order):
        before = Window.partitionBy("country_id").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.last(F.when(F.col("value") > 0, F.col("value")), ignorenulls=True).over(before)

    value, before, after = F.col("value"), F.col("previous_value"), F.col("next_value")
    above = (value > before * factor) & (value > after * factor)
    below = (value * factor < before) & (value * factor < after)
    return (rates.withColumn("previous_value", nearest(F.col("date").asc()))
            .withColumn("next_value", nearest(F.col("date").desc()))
            .select(*PAIR, "value", F.when(value.isNull(), "missing").when(value <= 0, "not_positive")
                    .when(above | below, "spike").alias("reason"), "previous_value", "next_value"))


def rebase_rates(rates: DataFrame, base: str) -> DataFrame:
    """Every current rate divided by the base currency's latest rate above 0 up to its date.

    The base's quotes are spread over the days they serve, one row a day, so the rates
    join them on the date alone.  Rates before the first quote have no ``base_date``.
    """
    quotes = rates.where((F.col("country_id") == base) & (F.col("value") > 0))
    following = F.lead("date").over(Window.partitionBy("country_id").orderBy("date"))
    last_day = rates.agg(F.max("date")).scalar()
    served = quotes.select(
        F.col("date").alias("base_date"), F.col("value").alias("_base"),
        F.coalesce(F.date_sub(following, 1), last_day).alias("_until"),
    ).select("base_date", "_base", F.explode(F.sequence("base_date", "_until")).alias("date"))
    return rates.join(served, "date", "left").select(
        *PAIR, "base_date", safe_divide(F.col("value"), F.col("_base")).alias("rebased"))


def run_removal(left: DataFrame, removed: DataFrame) -> DataFrame:
    """What the rates of a removed load run were, and what they are without it.

    ``left`` are the remaining raw facts.  One row per code and day of the run, with
    ``outcome`` 'removed' where no other row is left, else 'changed' or 'same'.
    """
    order = ["loaded_at", "run_id", "value"]
    touched = removed.select(*PAIR).distinct()
    after = newest_per_key(left.join(touched, PAIR, "left_semi"), PAIR, order, order)
    own = newest_per_key(removed, PAIR, order, order)
    best = lambda side: F.when(F.col(f"{side}.loaded_at").isNotNull(), F.struct(*[F.col(f"{side}.{c}") for c in order]))
    before = F.greatest(best("own"), best("after"))["value"]
    value = F.col("after.value")
    return (own.alias("own").join(after.alias("after"), [F.col(f"own.{c}") == F.col(f"after.{c}") for c in PAIR], "left")
            .select(*[F.col(f"own.{c}") for c in PAIR], before.alias("value_before"), value.alias("value_after"),
                    F.when(F.col("after.loaded_at").isNull(), "removed").when(before.eqNullSafe(value), "same")
                    .otherwise("changed").alias("outcome")))
