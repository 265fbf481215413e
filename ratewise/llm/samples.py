"""Samples of labelled rows that stay within a bound however large the corpus is."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, functions as F

SLOTS = 1 << 30


def bounded_sample(rows: DataFrame, key: list[str], most: int) -> pd.DataFrame:
    """At most ``most`` rows on the driver, those with the lowest hash of ``key``; copies count once.

    The hash is cut first to where little more than ``most`` rows are left, so no partition
    sends rows that the sample can't use.
    """
    distinct = rows.dropDuplicates(key).withColumn("_slot", F.pmod(F.xxhash64(*key), F.lit(SLOTS)))
    share = min(1.0, (1.1 * most + 1000) / max(distinct.count(), 1))
    return (distinct.where(F.col("_slot") < int(share * SLOTS)).orderBy("_slot", *key).limit(most)
            .drop("_slot").toPandas())
