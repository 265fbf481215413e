"""Lasting changes of level in a series, by optimal segmentation.

The logarithms of a key's values are split into runs of at least ``least`` observations so
that the squared distances from each run's mean, plus ``penalty`` for every break, are as low
as they can be.  One pass from the end of the series finds the best split of what follows each
observation.  A key has at most one observation a day, so a group stays small.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIE = 1e-9


def best_levels(values: np.ndarray, least: int, penalty: float) -> list[int]:
    """Where each level starts.  Of equally cheap splits the fewest levels count, then the earliest breaks."""
    count = len(values)
    if count < 2 * least:
        return [0]
    centred = values - values.mean()
    total, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred * centred))
    cost, levels, following = np.full(count + 1, np.inf), np.zeros(count + 1, int), np.zeros(count + 1, int)
    cost[count] = -penalty  # the last level has no break behind it
    for start in range(count - least, -1, -1):
        stops = np.arange(start + least, count + 1)
        spread = squares[stops] - squares[start] - (total[stops] - total[start]) ** 2 / (stops - start)
        whole = np.maximum(spread, 0) + penalty + cost[stops]
        cheap = stops[whole <= whole.min() + TIE]
        stop = cheap[np.argmin(levels[cheap])]  # the first of those with the fewest levels
        cost[start], levels[start], following[start] = whole.min(), levels[stop] + 1, stop
    starts = [0]
    while following[starts[-1]] < count:
        starts.append(int(following[starts[-1]]))
    return starts


def level_shifts(rates: DataFrame, least: int = 7, penalty: float = 1.0) -> DataFrame:
    """One row per code and level: ``country_id, level, from_date, to_date, observations, typical_rate``.

    Only values above 0 are observations.  ``typical_rate`` is their geometric mean.
    """
    def split(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date", ignore_index=True)
        logs = rows["log"].to_numpy()
        starts = best_levels(logs, least, penalty)
        stops = [*starts[1:], len(rows)]
        return pd.DataFrame({
            "country_id": rows["country_id"].iloc[0], "level": range(1, len(starts) + 1),
            "from_date": rows["date"].iloc[starts].to_numpy(), "to_date": rows["date"].iloc[[s - 1 for s in stops]].to_numpy(),
            "observations": [b - a for a, b in zip(starts, stops)],
            "typical_rate": [float(np.exp(logs[a:b].mean())) for a, b in zip(starts, stops)]})

    seen = rates.where(F.col("value") > 0).select("country_id", "date", F.ln(F.col("value").cast("double")).alias("log"))
    return seen.groupBy("country_id").applyInPandas(
        split, "country_id string, level int, from_date date, to_date date, observations bigint, typical_rate double")
