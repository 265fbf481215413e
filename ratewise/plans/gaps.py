"""Gap filling that SQL can call on any keyed daily table.

``fill_days(TABLE(t), 'key', 'day')`` returns the rows of ``t`` and, between each key's first and
last day, a row for every missing day: the key, the day and nulls, with ``filled`` true.  Spark
deals the keys to tasks and sorts them by day, and the rows stream through one at a time::

    SELECT * FROM fill_days(TABLE(SELECT country_id, date, value FROM rates), 'country_id', 'date')
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import Row, SparkSession
from pyspark.sql.types import BooleanType, StructType
from pyspark.sql.udtf import AnalyzeArgument, AnalyzeResult, OrderingColumn, PartitioningColumn


class FillDays:
    """A table function; Spark makes one for each key."""

    def __init__(self) -> None:
        self.last: dt.date | None = None

    @staticmethod
    def analyze(table: AnalyzeArgument, key: AnalyzeArgument, day: AnalyzeArgument) -> AnalyzeResult:
        schema = StructType(list(table.dataType.fields)).add("filled", BooleanType())
        return AnalyzeResult(schema, partitionBy=[PartitioningColumn(key.value)], orderBy=[OrderingColumn(day.value)])

    def eval(self, row: Row, key: str, day: str) -> Iterator[tuple]:
        names, current = row.__fields__, row[day]
        if self.last is not None and current is not None:
            for gap in range(1, (current - self.last).days):
                missing = {key: row[key], day: self.last + dt.timedelta(days=gap)}
                yield (*(missing.get(name) for name in names), True)
        self.last = current or self.last
        yield (*row, False)


def register_gap_filling(spark: SparkSession) -> None:
    """Make ``fill_days`` callable from SQL in this session."""
    from pyspark.sql.functions import udtf

    spark.udtf.register("fill_days", udtf(FillDays))


# Cumulative counts carried over the gaps, and their growth over seven rows, which are seven days.
SEVEN_DAY_CASES_SQL = """
WITH days AS (
    SELECT match_form, date, NOT filled AS reported,
           last_value(confirmed, true) OVER (PARTITION BY match_form ORDER BY date) AS confirmed
    FROM fill_days(TABLE(confirmed_per_country), 'match_form', 'date')
)
SELECT match_form, date, confirmed,
       confirmed - lag(confirmed, 7) OVER (PARTITION BY match_form ORDER BY date) AS new_cases, reported
FROM days
"""
