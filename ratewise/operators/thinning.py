"""Chart series of any length, thinned to the points that keep the line's shape.

The first and last points stay.  The others fall into buckets, and each bucket keeps the
point that spans the largest triangle with the point kept before it and the next bucket's
mean.  Areas are compared as whole numbers, so equal ones are equal.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 12  # decimal places of a value


def kept_points(days: list[int], values: list[int], most: int) -> list[int]:
    """Positions of at most ``most`` points, the earliest highest and lowest ones among them."""
    count, buckets = len(days), most - 4
    if count <= most:
        return list(range(count))
    cuts = [1 + b * (count - 2) // buckets for b in range(buckets + 1)]
    kept = [0]
    for start, stop, after in zip(cuts, cuts[1:], [*cuts[2:], None]):
        following = range(stop, after) if after else range(count - 1, count)
        size, day_sum, value_sum = len(following), sum(days[i] for i in following), sum(values[i] for i in following)
        day, value = days[kept[-1]], values[kept[-1]]
        across, up = day_sum - size * day, value_sum - size * value
        kept.append(max(range(start, stop), key=lambda i: (
            abs(across * (values[i] - value) - up * (days[i] - day)), -i)))
    extremes = [values.index(max(values)), values.index(min(values))]
    return sorted({*kept, count - 1, *extremes})


def thin_series(rates: DataFrame, most: int = 200) -> DataFrame:
    """Each code's dated values, at most ``most`` of them; null values are no points.

    A code has one row a day, so its group grows with the days covered only.
    """
    def thin(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date", ignore_index=True)
        days = [day.toordinal() for day in rows["date"]]
        return rows.iloc[kept_points(days, [int(value.scaleb(SCALE)) for value in rows["value"]], most)]

    points = rates.where(F.col("value").isNotNull()).select("country_id", "date", "value")
    return points.groupBy("country_id").applyInPandas(thin, points.schema)
