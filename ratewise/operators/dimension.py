"""Maintenance and audits of the code/country dimension.

The dimension has no key: either side may be null, rows may repeat, and
codes and names are spelled loosely.  All comparisons here use match forms
(``functions.text``).  Facts are reduced to their distinct spellings before
any join, so the joins see one row per spelling, not one per fact row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.text import match_form
from ratewise.schemas import CURRENCY_DIM


def dimension_from_rows(spark: SparkSession, rows: Iterable[tuple[str | None, str | None]]) -> DataFrame:
    """A code/country dimension from literal ``(code, country)`` pairs, repeats kept.

    This seeds a new dimension; the backfills below then add what the facts
    bring.  Write it with ``write.parquet`` to create the stored table.
    """
    return spark.createDataFrame(list(rows), CURRENCY_DIM)


def _unseen(values: DataFrame, column: str, present: DataFrame, present_column: str) -> DataFrame:
    """Least spelling of each match-form group of ``column`` absent from ``present``."""
    groups = (values.where(F.col(column).isNotNull())
              .groupBy(match_form(column).alias("_form"))
              .agg(F.min(column).alias("spelling")))
    seen = (present.select(match_form(present_column).alias("_form"))
            .where(F.col("_form").isNotNull()))
    return groups.join(seen, "_form", "left_anti").select("spelling")


def backfill_codes(currency_dim: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """One (code, null) row per fact code group that no dimension code matches."""
    return _unseen(fx_rates, "country_id", currency_dim, "cur_id").select(
        F.col("spelling").alias("cur_id"), F.lit(None).cast("string").alias("country"))


def backfill_countries(currency_dim: DataFrame, covid_counts: DataFrame) -> DataFrame:
    """One (null, name) row per case country group that no dimension country matches."""
    return _unseen(covid_counts, "country_name", currency_dim, "country").select(
        F.lit(None).cast("string").alias("cur_id"), F.col("spelling").alias("country"))


def dimension_conflicts(currency_dim: DataFrame) -> DataFrame:
    """Codes tied to several countries and countries tied to several codes."""
    both = (currency_dim.where(F.col("cur_id").isNotNull() & F.col("country").isNotNull())
            .select(match_form("cur_id").alias("code"), match_form("country").alias("name")))

    def side(kind: str, own: str, other: str) -> DataFrame:
        g = both.groupBy(own).agg(F.count_distinct(other).alias("partners"),
                                  F.count(F.lit(1)).alias("rows"))
        return g.where(F.col("partners") >= 2).select(
            F.lit(kind).alias("kind"), F.col(own).alias("match_form"),
            F.col("partners").cast("bigint"), F.col("rows").cast("bigint"))

    return side("code", "code", "name").unionByName(side("country", "name", "code"))


def unmapped_series(fx_rates: DataFrame, currency_dim: DataFrame) -> DataFrame:
    """Fact codes that no dimension row maps to a non-null country."""
    per_code = fx_rates.groupBy("country_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))
    mapped = (currency_dim.where(F.col("country").isNotNull())
              .select(match_form("cur_id").alias("_form"))
              .where(F.col("_form").isNotNull()))
    keyed = per_code.withColumn("_form", match_form("country_id"))
    return keyed.join(mapped, "_form", "left_anti").select(
        "country_id", "rows", "first_date", "last_date")


def name_variants(covid_counts: DataFrame, column: str = "country_name") -> DataFrame:
    """Spellings that share a match form with at least one other spelling."""
    spellings = (covid_counts.where(F.col(column).isNotNull())
                 .groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
                 .withColumn("match_form", match_form(column)))
    multi = (spellings.groupBy("match_form").agg(F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") >= 2).select("match_form"))
    return spellings.join(multi, "match_form").select("match_form", column, "rows")
